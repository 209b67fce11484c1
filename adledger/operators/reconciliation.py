"""What became of every landed line, and of the spend on it.

Exporters' totals rarely equal the growth of the dataset: files are refused, lines are
rejected or repeated, and events may be stored already.  Giving each line exactly one
outcome settles the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.money import cost_sum
from adledger.functions.numbers import cost_value
from adledger.operators.contract import missing_columns
from adledger.operators.dedup import first_valid
from adledger.operators.quality import flag_stored, stored_ids
from adledger.operators.validation import tag_lines
from adledger.session import written
from adledger.sources.csv_text import file_headers, parse_lines

LINE = ["batch_id", "line_no"]


def refused_lines(raw_events: DataFrame, export_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """batch_id, line_no and cost text of the lines in files that loads refuse.

    The cost is null where the file has no column of that name.
    """
    lacking = F.size(missing_columns(F.col("header"))) > 0
    parsed = batches.filter((F.col("stored_as") == "fields") & lacking).select("batch_id")
    texts = batches.filter(F.col("stored_as") == "lines").select("batch_id")
    headers = file_headers(export_lines).filter(F.size("missing_columns") > 0).join(texts, "batch_id")
    split = parse_lines(export_lines, written(headers, "refused-headers"))
    return (
        raw_events.join(parsed, "batch_id")
        .select(*LINE, "cost")
        .unionByName(split.select(*LINE, "cost"))
        .dropDuplicates(LINE)
    )


def line_outcomes(lines: DataFrame, refused: DataFrame, stored: DataFrame) -> DataFrame:
    """batch_id, line_no, outcome and cost of every landed line, copies of a line once.

    ``lines`` are those of accepted files, ``refused`` comes from :func:`refused_lines`, and
    ``stored`` is the dataset before the load.  Outcomes: ``refused``, ``rejected``,
    ``duplicate`` (an earlier valid line has its event id), ``already stored``, ``inserted``.
    """
    tagged = tag_lines(lines).select(
        *LINE,
        "received_at",
        "event_id",
        F.col("cost_value").alias("cost"),
        (F.col("rejection_reason") == "").alias("valid"),
    )
    landed = written(tagged.dropDuplicates(LINE), "landed-lines")
    firsts = written(first_valid(landed.filter("valid")), "first-valid-lines")
    stored_or_new = F.when(F.col("_stored"), "already stored").otherwise("inserted")
    won = flag_stored(firsts, stored_ids(firsts, stored)).select(*LINE, stored_or_new.alias("won"))
    outcome = F.when(~F.col("valid"), "rejected").otherwise(F.coalesce("won", F.lit("duplicate")))
    return (
        landed.join(won, LINE, "left")
        .select(*LINE, outcome.alias("outcome"), "cost")
        .unionByName(
            refused.select(*LINE, F.lit("refused").alias("outcome"), cost_value(F.col("cost")).alias("cost"))
        )
    )


def spend_by_outcome(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines and their exact cost per landed file and outcome; costs that are no numbers are 0.

    A sum of more than 20 digits is one of doubles.
    """
    cost = F.coalesce(cost_sum(F.col("cost")).cast("double"), F.sum("cost"), F.lit(0.0))
    sums = outcomes.groupBy("batch_id", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), cost.alias("cost")
    )
    return sums.join(batches.select("batch_id", "exporter"), "batch_id").select(
        "batch_id", "outcome", "exporter", "lines", "cost"
    )
