"""adledger: advertising event ingestion and spend analytics on Spark.

Landed exporter files are checked against the event contract, bad lines are
quarantined with their reasons, the first valid line per event id wins, and new
events are merged insert-only into a date-partitioned Parquet dataset.  On that
dataset the library answers campaign/channel metrics, top spenders and the
dataset overview.  Every step is a Spark DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

from adledger.schema import DataNotReadyError, NoValidEventsError

__all__ = ["DataNotReadyError", "NoValidEventsError"]
__version__ = "0.1.0"
