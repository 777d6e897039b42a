"""Trip rows under the declared schema.

Published monthly files drift: columns change case, appear and disappear,
and integer columns widen.  ``conform`` lines any of them up with the
declared 20-column schema by name, ignoring case; ``stack_by_name`` unions
files with different layouts into one table aligned by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from meterlake.functions.columns import folder_of
from meterlake.schemas import SOURCE_PATH, TRIP_SCHEMA
from meterlake.session import use_utc


def conform(df: DataFrame, schema: StructType = TRIP_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the schema's columns, in order and type, matched ignoring case.

    A declared column missing from ``df`` is NULL; extra columns are dropped
    unless named in ``keep`` (appended after the declared ones).  Declared
    non-null fields are not enforced.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    cols = []
    for field in schema.fields:
        found = by_lower.get(field.name.lower())
        source = F.col(f"`{found}`") if found is not None else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols, *[F.col(f"`{name}`") for name in keep])


def read_trip_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = TRIP_SCHEMA,
    path_column: str = SOURCE_PATH,
) -> DataFrame:
    """Read landed trip Parquet files under the declared schema.

    The file each row came from is taken from the ``_metadata`` column,
    which unlike ``input_file_name()`` still lets Spark skip files.
    """
    use_utc(spark)
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias(path_column))


def with_folder_partitions(df: DataFrame, path_column: str = SOURCE_PATH) -> DataFrame:
    """Add ``year`` and ``month`` text split from the file's landing folder.

    Characters 1-4 and 6-7 of the folder name, unvalidated: folder '2026-13'
    gives month '13'.  These come from where a file landed, never from the
    trip's own timestamps.
    """
    folder = folder_of(path_column)
    return df.withColumns({"year": F.substring(folder, 1, 4), "month": F.substring(folder, 6, 2)})


_NUMERIC_RANK = {
    ByteType: 1,
    ShortType: 2,
    IntegerType: 3,
    LongType: 4,
    DecimalType: 5,
    FloatType: 6,
    DoubleType: 7,
}


def _wider(a: DataType, b: DataType) -> DataType:
    ra, rb = _NUMERIC_RANK.get(type(a)), _NUMERIC_RANK.get(type(b))
    if ra is None or rb is None:
        if a == b:
            return a
        raise TypeError(f"cannot align column types {a.simpleString()} and {b.simpleString()}")
    if DecimalType in (type(a), type(b)) and ra != rb:
        return DoubleType()
    return a if ra >= rb else b


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of frames aligned by column name, ignoring case.

    Names that differ only in case are merged under the first spelling seen;
    numeric columns widen to the widest type any frame uses; a column some
    frame lacks is NULL there.  Column order follows first appearance.
    """
    if not frames:
        raise ValueError("nothing to stack")
    order: list[str] = []
    types: dict[str, DataType] = {}
    for frame in frames:
        for field in frame.schema.fields:
            key = field.name.lower()
            if key not in types:
                order.append(field.name)
                types[key] = field.dataType
            else:
                types[key] = _wider(types[key], field.dataType)
    aligned = []
    for frame in frames:
        present = {f.name.lower(): f.name for f in frame.schema.fields}
        cols = []
        for name in order:
            key = name.lower()
            src = F.col(f"`{present[key]}`") if key in present else F.lit(None)
            cols.append(src.cast(types[key]).alias(name))
        aligned.append(frame.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def read_month_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files whose layouts drift between months, stacked by name.

    Files are grouped by their own schema (read from the footers), each
    group is one multi-file scan, and the groups are stacked with
    ``stack_by_name``.  Layout changes are rare, so there are few groups
    however many files there are.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        key = schema.json()
        groups.setdefault(key, []).append(path)
        schemas[key] = schema
    frames = [spark.read.schema(schemas[key]).parquet(*files) for key, files in groups.items()]
    return stack_by_name(frames)
