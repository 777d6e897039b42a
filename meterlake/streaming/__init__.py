"""Structured Streaming jobs over landing files as they arrive.

* ``bronze_stream``  - new landing files appended once each to bronze trips;
* ``totals_stream``  - the monthly fare report kept up to date;
* ``dedup_stream``   - exact repeated trip rows removed across batches;
* ``hourly_stream``  - event-time hourly pickups per zone with a lateness limit.

All jobs keep their progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating input.  Large keyed
state (de-duplication) is best kept in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""
