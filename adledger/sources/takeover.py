"""Take over an event dataset that pandas has written, so that Spark loads can go on from it.

Such a dataset has one folder per ``event_date`` too, but its event times are nanoseconds, and
its column types follow from what each write held: counts may be doubles, and codes made of
digits may be whole numbers.  Files are read in groups whose types agree.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.schema import EVENT_SCHEMA, PARTITION_COLUMN, DataNotReadyError
from adledger.session import setting
from adledger.sources.dataset import date_folders, read_dataset, write_events

# Event times by how the files hold them: nanoseconds, whose digits below the microsecond are
# cut, or times without a zone, which are UTC.
_INSTANTS = {
    T.LongType: "timestamp_micros((event_timestamp - pmod(event_timestamp, 1000)) div 1000)",
    T.TimestampNTZType: "timestamp_micros(timestampdiff(MICROSECOND, "
    "timestamp_ntz'1970-01-01 00:00:00', event_timestamp))",
}


def _alike(spark: SparkSession, root: str, folders: list[str]) -> list[DataFrame]:
    """The folders' rows, in as few frames as their column types allow."""
    reader = spark.read.option("basePath", root).option("mergeSchema", "true")
    try:
        return [reader.parquet(*folders)]
    except (PySparkException, Py4JJavaError) as error:
        if len(folders) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    half = len(folders) // 2
    return [*_alike(spark, root, folders[:half]), *_alike(spark, root, folders[half:])]


def _text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.FloatType, T.DoubleType)):  # whole numbers beside missing ones
        whole = value.try_cast("decimal(38,0)")
        return F.when(whole == value, whole.cast("string")).otherwise(value.cast("string"))
    return value.cast("string")


def _typed(rows: DataFrame) -> DataFrame:
    """Known columns in the dataset's types, other columns as they are."""
    kinds = {field.name: field.dataType for field in rows.schema}
    columns = []
    for field in EVENT_SCHEMA:
        name = field.name
        if name not in kinds:
            value = F.lit(None).cast(field.dataType)
        elif isinstance(kinds[name], (T.FloatType, T.DoubleType)) and name != "cost":
            present = F.when(~F.isnan(name), F.col(name))
            value = _text(present, kinds[name]) if field.dataType == T.StringType() else present
        elif name == "event_timestamp":
            value = F.expr(_INSTANTS.get(type(kinds[name]), name))
        else:
            value = F.col(name)
        columns.append(value.cast(field.dataType).alias(name))
    known = {field.name for field in EVENT_SCHEMA}
    return rows.select(*columns, *[F.col(f"`{c}`") for c in rows.columns if c not in known])


def take_over_dataset(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the dataset at ``source`` anew at ``target`` and return it, read back.

    Rows and values stay: ids and dimensions are exact text, with codes stored as whole
    numbers in decimal digits, and event times are cut to microseconds.  ``source`` is only
    read.  Raises :class:`DataNotReadyError` when it has no date folders.
    """
    folders = [f"{source.rstrip('/')}/{PARTITION_COLUMN}={date}" for date in date_folders(spark, source)]
    if not folders:
        raise DataNotReadyError(f"data not ready: no processed events at {source}")
    with setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        groups = [_typed(rows) for rows in _alike(spark, source, folders)]
        write_events(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups), target)
    return read_dataset(spark, target)
