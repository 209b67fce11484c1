"""Column contracts, result schemas and the errors the library raises."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns every landed event file must carry, in contract order.
REQUIRED_COLUMNS = [
    "event_id",
    "entity_id",
    "source",
    "event_type",
    "country",
    "impressions",
    "clicks",
    "cost",
    "event_timestamp",
]

# Optional column some exporters add; carried through to the dataset.
EXTRA_COLUMN = "tracking_url"

# The ten text fields of a landed line.
LANDED_FIELDS = REQUIRED_COLUMNS + [EXTRA_COLUMN]

DIMENSIONS = ["entity_id", "source", "event_type", "country"]
MEASURES = ["impressions", "clicks", "cost"]

# The processed event dataset, in the order queries return it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("cpc", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("tracking_url", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
PARTITION_COLUMN = "event_date"

ENTITY_METRICS_COLUMNS = [
    "entity_id",
    "source",
    "total_impressions",
    "total_clicks",
    "total_cost",
    "ctr",
    "cpc",
]

SUMMARY_COLUMNS = [
    "total_entities",
    "total_sources",
    "total_impressions",
    "total_clicks",
    "total_cost",
    "overall_ctr",
    "overall_cpc",
    "top_source_by_cost",
]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("records_read", T.LongType()),
        T.StructField("records_valid", T.LongType()),
        T.StructField("records_invalid", T.LongType()),
        T.StructField("records_after_deduplication", T.LongType()),
        T.StructField("duplicates_removed", T.LongType()),
        T.StructField("records_existing", T.LongType()),
        T.StructField("records_inserted", T.LongType()),
        T.StructField("records_written", T.LongType()),
        T.StructField("total_impressions", T.LongType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("min_event_timestamp", T.StringType()),
        T.StructField("max_event_timestamp", T.StringType()),
        T.StructField("generated_at", T.StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

QUARANTINE_COLUMNS = ["batch_id", "line_no"] + LANDED_FIELDS + ["rejection_reason"]
# A load also keeps the raw text of rejected CSV lines, surplus fields included.
LOAD_QUARANTINE_COLUMNS = QUARANTINE_COLUMNS + ["line"]


class DataNotReadyError(RuntimeError):
    """The processed dataset path is missing or holds no data files."""


class NoValidEventsError(ValueError):
    """A load would leave the processed dataset empty."""

    def __init__(self, message: str = "No valid events to write") -> None:
        super().__init__(message)
