"""Jobs: each takes a session and the folder holding the input tables and returns a DataFrame.

Jobs that keep a store write it under the session's shared storage folder
(``spark.checkpoint.dir``), in a folder of their own per run, and return what they stored."""
