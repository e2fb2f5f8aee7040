"""DataFrame -> DataFrame steps. Each takes and returns lazy DataFrames; nothing is collected."""
