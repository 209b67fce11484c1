"""Read a folder of CSV export files, each bound by its own header.

Files are read as plain lines, so one large file is shared among tasks.  A quoted field may
hold line breaks; whether a line continues the record above follows from the quotes before
it.  Each task works out what its part of a file does to an open quote, these results are
chained over the parts of the file, and lines that belong together are then joined.  Only
files with such fields are shuffled for this.

The lines are numbered in the one read that stores them, so results do not depend on how
Spark deals files to tasks.  Files arrive in order of their names, and a file's records in
order of position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from adledger.session import measured, written
from adledger.sources.csv_text import file_headers, parse_lines
from adledger.sources.landing import LINE_COLUMNS

_QUOTED_RUN = r'"[^"]*+(?:""[^"]*+)*+'
# A line that ends inside a quoted field: whole fields, then a quote that is not closed.
# A field is quoted only if it starts with a quote.
ENDS_OPEN = rf'^(?:(?:{_QUOTED_RUN}"[^,]*+|[^",][^,]*+)?,)*+{_QUOTED_RUN}\z'


def csv_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """(path, name, block, line): the lines of every file and where their part of it begins.

    ``reader`` is ``spark.read`` or ``spark.readStream``.
    """
    return reader.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def csv_records(text: DataFrame) -> DataFrame:
    """(path, name, position, line): the records of every file, its header at position 0.

    ``text`` comes from :func:`csv_text`.  A quote that is never closed takes the rest of its
    file into one record.
    """
    line, quoted = F.col("line"), F.col("line").contains('"')
    lines = written(
        text.select(
            "*",
            F.monotonically_increasing_id().alias("at"),
            (quoted & line.rlike(ENDS_OPEN)).alias("opens"),
            (~quoted | F.concat(F.lit('"'), line).rlike(ENDS_OPEN)).alias("stays_open"),
        ),
        "csv-lines",
    )
    parts = lines.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.min("at").alias("first"), F.max("opens").alias("spans")
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("path")
    parts = measured(
        parts.select(
            "path",
            "block",
            (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.max("spans").over(whole_file).alias("spans"),
        )
    )
    placed = lines.join(parts, ["path", "block"])
    single = placed.where(~F.col("spans")).select(
        "path", "name", (F.col("at") + F.col("shift")).alias("position"), "line"
    )
    positions = _record_positions(placed.where("spans").select("path", "block", "at", "opens", "stays_open"))
    pieces = F.sort_array(F.collect_list(F.struct("block", "at", "line")))
    joined = (
        lines.join(positions, ["path", "at"])
        .groupBy("path", "name", "position")
        .agg(F.array_join(F.transform(pieces, lambda p: p["line"]), "\n").alias("line"))
    )
    records = written(single.unionByName(joined), "csv-records")
    parts.unpersist()
    return records


def _after(start: Column | str, switches: Column) -> Column:
    """Whether a quote is open (1) after ``switches`` changes of the state ``start``."""
    return F.pmod(start + switches, F.lit(2))


def _record_positions(lines: DataFrame) -> DataFrame:
    """(path, at, position): the record that each line belongs to.

    Each line either switches an open quote, leaves it, or ends in a state of its own.  So
    the state after it follows from the last line of the third kind and the switches since.
    """
    opens, stays = F.col("opens"), F.col("stays_open")
    inside = Window.partitionBy("path", "block").orderBy("at")
    switches = F.sum((opens & ~stays).cast("int")).over(inside)
    lines = lines.withColumn("switches", switches)
    fixed = F.when(opens == stays, _after(opens.cast("int"), F.col("switches")))
    lines = lines.withColumn("fixed", F.last(fixed, ignorenulls=True).over(inside))

    parts = lines.groupBy("path", "block").agg(
        F.max_by("switches", "at").alias("switches"), F.max_by("fixed", "at").alias("fixed")
    )
    along = Window.partitionBy("path").orderBy("block")
    parts = parts.withColumn("total", F.sum("switches").over(along))
    own = _after(F.col("fixed"), F.col("switches") + F.col("total"))
    open_after = _after(F.coalesce(F.last(own, ignorenulls=True).over(along), F.lit(0)), F.col("total"))
    parts = parts.withColumn("open_after", open_after).select(
        "path", "block", F.lag("open_after", 1, 0).over(along).alias("open_at_start")
    )
    lines = lines.join(parts, ["path", "block"])
    state = _after(F.coalesce("fixed", "open_at_start"), F.col("switches"))
    lines = lines.withColumn("state", state)
    continues = F.coalesce(F.lag("state").over(inside), "open_at_start")
    lines = lines.withColumn("begun", F.sum(1 - continues).over(inside))

    counts = lines.groupBy("path", "block").agg(F.max("begun").alias("records"))
    earlier = F.sum("records").over(along) - F.col("records")
    counts = counts.select("path", "block", earlier.alias("earlier"))
    return lines.join(counts, ["path", "block"]).select(
        "path", "at", (F.col("earlier") + F.col("begun") - 1).alias("position")
    )


def csv_files(records: DataFrame) -> DataFrame:
    """One cached row per file: its number in arrival order as ``batch_id``, name and header.

    Files with ``missing_columns`` are refused by :func:`csv_folder_lines`.
    """
    files = records.where("position = 0").withColumn(
        "batch_id", F.row_number().over(Window.orderBy("name", "path")).cast("long")
    )
    headers = file_headers(files.withColumn("line_no", F.lit(0)))
    return measured(files.drop("line", "position").join(headers, "batch_id"))


def csv_folder_lines(records: DataFrame, files: DataFrame) -> DataFrame:
    """Landed lines of the files whose header names every required column.

    ``line_no`` counts records, the header being 0; blank lines count, as they do in landed
    CSV text.  There is no receipt time: the file
    number alone gives the arrival order.
    """
    accepted = files.filter(F.size("missing_columns") == 0)
    numbered = records.join(accepted.select("path", "batch_id"), "path")
    lines = numbered.select("batch_id", F.col("position").alias("line_no"), "line")
    headers = accepted.drop("path", "name")
    received = F.lit(None).cast("timestamp")
    return parse_lines(lines, headers).withColumn("received_at", received).select(*LINE_COLUMNS)
