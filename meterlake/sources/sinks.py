"""Table sinks over Parquet folders, and SQL names for them.

Layer tables are folders of Parquet files, optionally partitioned.  Three
write modes cover the jobs:

* ``replace_table``       - the folder's whole content is replaced;
* ``overwrite_partitions`` - only the partitions present in the new rows
  are replaced, every other partition is left as it was;
* ``append_rows``         - rows are added, nothing is replaced.

``register_table`` exposes a folder under a ``db.table`` name without
copying.  Writers take the name too, so the catalog sees new files and
partitions right after the write.

A Parquet folder has no multi-writer isolation: one job writes a table at
a time.  Jobs that rewrite a table they also read write a new folder and
switch to it (see the dimension jobs), since Spark refuses, or worse,
truncates, a folder it is reading from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


OPEN_PARTITIONS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_PARTITIONS = 32


@contextmanager
def open_partitions(spark: SparkSession, most: int = OPEN_PARTITIONS) -> Iterator[None]:
    """Let write tasks keep a file open for each of up to ``most`` partitions.

    Rows then go to their files as they come.  Otherwise each task first sorts all its
    rows by partition, which takes memory and disk for every row; now only a task that
    meets more partitions sorts the rest of its rows.
    """
    before = spark.conf.get(OPEN_PARTITIONS_KEY, None)
    spark.conf.set(OPEN_PARTITIONS_KEY, str(most))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_PARTITIONS_KEY)
        else:
            spark.conf.set(OPEN_PARTITIONS_KEY, before)


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str]):
    # Row fingerprints are text of 16 different characters, which zstd halves and Spark's default leaves as it is.
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), table: str | None = None
) -> None:
    """Create or fully replace the table stored at ``path``."""
    with open_partitions(df.sparkSession):
        _writer(df, "overwrite", partition_by).option("partitionOverwriteMode", "static").parquet(path)
    if table:
        register_table(df.sparkSession, table, path, df.schema, partition_by)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), table: str | None = None
) -> None:
    """Replace only the partitions present in ``df``; all rows if unpartitioned.

    Uses dynamic partition overwrite as a writer option, so it does not
    depend on (or change) the session-wide setting.
    """
    overwrite = "dynamic" if partition_by else "static"
    with open_partitions(df.sparkSession):
        _writer(df, "overwrite", partition_by).option("partitionOverwriteMode", overwrite).parquet(path)
    if table:
        register_table(df.sparkSession, table, path, df.schema, partition_by)


def append_rows(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), table: str | None = None
) -> None:
    """Append rows, creating the table on first write; no de-duplication."""
    with open_partitions(df.sparkSession):
        _writer(df, "append", partition_by).parquet(path)
    if table:
        register_table(df.sparkSession, table, path, df.schema, partition_by)


def add_files_once(df: DataFrame, path: str, partition_by: Sequence[str], name: str) -> None:
    """Add the rows once, however often a write of this ``name`` is stopped and repeated.

    Spark first commits all rows to a hidden folder kept for ``name``; only then do
    its files move into the table.  A repeat moves the committed files still left there
    and writes nothing anew, so it may split its rows differently.  The emptied folder
    stays as the record that the rows were added.
    """
    spark = df.sparkSession
    base = f"{path.rstrip('/')}/_staging/{name}"
    if not committed_versions(spark, base):
        with open_partitions(spark):
            _writer(df, "errorifexists", partition_by).parquet(next_version(spark, base))
    fs, root = _fs(spark, committed_versions(spark, base)[0])
    prefix, files = fs.makeQualified(root).toString() + "/", fs.listFiles(root, True)
    while files.hasNext():
        staged = files.next().getPath()
        folder, _, part = staged.toString().removeprefix(prefix).rpartition("/")
        if part.startswith("part-"):
            # Spark's names are unique, so a file in place is a copy of the staged one.
            target = _fs(spark, "/".join(filter(None, [path.rstrip("/"), folder, part])))[1]
            if not fs.exists(target):
                fs.mkdirs(target.getParent())
                if not fs.rename(staged, target):
                    raise RuntimeError(f"could not add {target.toString()}")


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back in ``schema``'s column order.

    Giving the schema keeps partition values such as month '06' as text;
    partitioned folders list their partition columns last, so columns are
    reselected in declared order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Expose the Parquet folder at ``path`` as SQL table ``table``, without copying.

    Re-registering repoints the name.  All partitions on storage are made
    visible, and cached file listings are refreshed.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`")
    if spark.catalog.tableExists(table) and _location(spark, table) == _qualify(spark, path):
        refresh_table(spark, table, partitioned=bool(partition_by))
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    part_cols = [schema[name] for name in partition_by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_cols)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{partitioned} LOCATION '{location}'")
    refresh_table(spark, table, partitioned=bool(partition_by))


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return _qualify(spark, rows[0]["data_type"]) if rows else None


def _qualify(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/")


def refresh_table(spark: SparkSession, table: str, partitioned: bool = False) -> None:
    """Make files and partitions written since registration visible through the name."""
    if partitioned:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Version folders ``base/v<NNNNNN>`` whose write committed, oldest first.

    Spark writes ``_SUCCESS`` only when a write job commits, so a version
    left half-written by a stopped run is never taken for the table.
    """
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return [f"{base.rstrip('/')}/{name}" for name in sorted(found)]


def next_version(spark: SparkSession, base: str) -> str:
    """A new version folder under ``base``, numbered after every existing one."""
    fs, root = _fs(spark, base)
    highest = -1
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                highest = max(highest, int(name[1:]))
    return f"{base.rstrip('/')}/v{highest + 1:06d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))
