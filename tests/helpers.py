"""Small landed-line frames built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from adledger.schema import LANDED_FIELDS

LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in LANDED_FIELDS]
    + [T.StructField("malformed", T.BooleanType()), T.StructField("line", T.StringType())]
)

RECEIVED = dt.datetime(2025, 3, 1, 12, 0, 0)


def landed(spark: SparkSession, rows, batch_id: int = 1, received=RECEIVED):
    """Landed lines from rows of the nine contract fields (tracking_url optional)."""
    data = []
    for i, row in enumerate(rows, start=1):
        fields = list(row) + [None] * (10 - len(row))
        data.append((batch_id, i, received, *fields, False, None))
    return spark.createDataFrame(data, LINE_SCHEMA)
