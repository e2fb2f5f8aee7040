"""Column expressions shared by the operators. All are Spark built-ins, so they run inside
whole-stage code generation (or the interpreted array kernels) without a Python worker."""
