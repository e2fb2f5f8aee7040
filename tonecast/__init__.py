"""tonecast: compare the tone of news coverage with the tone of public reaction to it.

The package is a set of composable Spark DataFrame and Structured Streaming operators:

* ``sources`` reads the landed tables and streams with declared schemas and writes the keyed,
  dated and append-only stores the jobs produce.
* ``functions`` holds column expressions: tokenising, headline cleaning, time parsing, JSON
  decoding and lexicon polarity scoring.
* ``operators`` holds DataFrame -> DataFrame steps: article versions, word ranking and daily
  topics, topic article scoring, post decoding and de-duplication, digests, daily series and
  their correlations, data quality reports.
* ``streaming`` runs the post consumers as checkpointed streaming queries.
* ``plans`` wires the steps into jobs that take a session and a folder of tables.
"""

__version__ = "0.1.0"
