"""DataFrame operators: joins, reports, analytics, quality checks, the SCD2
dimension, sequence numbers, sketches, ingestion planning and landing, and
the fare model.  Each takes DataFrames and returns a DataFrame (or runs a
write), built from Spark's own operators."""
