"""meterlake: a Spark-native lakehouse for monthly trip-record files.

Monthly trip files and dated copies of a zone lookup move through landing,
bronze, silver and gold layers; reports, data-quality checks and a versioned
(SCD2) zone dimension are built on top.  Every operator is a function from
DataFrames to a DataFrame made of Spark's own primitives, so Catalyst plans
the work and it runs unchanged from a laptop to a cluster.

Subpackages:

* ``functions`` - column expressions (text cleaning, fingerprints, months,
  exact money sums, display formats).
* ``sources``   - readers for trip rows, the zone lookup and the landing
  listing; table sinks.
* ``operators`` - joins, aggregations, windows, dimension maintenance,
  quality checks and sketches.
* ``plans``     - end-to-end jobs and reports over a folder of input tables.
* ``streaming`` - Structured Streaming versions of the bronze load, the
  monthly report, de-duplication and hourly counts.
"""

__version__ = "0.1.0"
