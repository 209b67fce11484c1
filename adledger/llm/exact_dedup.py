"""Exact dedup by grouping equal texts; the groups are kept in an extendible-hash index.

Grouping finds the copies, and the index in shared files holds one entry per group.
Texts are hashed to 64 bits.  A directory over the first bits of the hash names the
bucket of every text.  It starts with one bucket and doubles while any is overfull;
each doubling splits only the overfull ones.  Each bucket is one folder of the index,
written by the task that owns its range of hashes.  Different texts with the same hash
have an entry each, told apart by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.texts import free_name, stored
from adledger.session import new_run_folder
from adledger.sources.landing import read_table

# Texts that a bucket holds before it splits, and the most bits the directory uses.
BUCKET_TEXTS = 50_000
DIRECTORY_BITS = 14


def _prefix(depth: int) -> Column:
    return F.shiftright("slot", DIRECTORY_BITS - depth)


def bucket_directory(entries: DataFrame, capacity: int) -> DataFrame:
    """(slot, bucket) for every slot (first bits of a hash) that ``entries`` use.

    A bucket that is overfull at the last depth stays so: it takes longer to write,
    but nothing is lost.
    """
    slots = stored(entries.groupBy("slot").agg(F.count("*").alias("texts")), "slots")
    depth = 0
    while depth < DIRECTORY_BITS:
        held = slots.groupBy(_prefix(depth)).agg(F.sum("texts").alias("held"))
        if held.where(F.col("held") > capacity).isEmpty():
            break
        depth += 1
    own_depth = F.lit(depth)
    for d in reversed(range(depth)):
        held = F.sum("texts").over(Window.partitionBy(_prefix(d)))
        own_depth = F.when(held <= capacity, d).otherwise(own_depth)
    return slots.select("slot", own_depth.alias("depth")).select(
        "slot",
        F.format_string(
            "d%d_%d",
            "depth",
            F.floor(F.col("slot") / F.pow(F.lit(2), F.lit(DIRECTORY_BITS) - F.col("depth"))),
        ).alias("bucket"),
    )


def write_index(documents: DataFrame, path: str, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """Write the index of all distinct texts to ``path`` and return it, read back.

    One entry per distinct text: its hash, SHA-256 (which tells apart the texts
    chained at one hash), the largest doc_id that has it and how many rows have it.
    Copies are combined before they are shuffled, so a text on a third of all rows
    is no burden.
    """
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .groupBy(F.xxhash64("text").alias("hash"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    entries = stored(
        texts.select(
            "hash",
            F.sha2("text", 256).alias("text_sha256"),
            "keep_id",
            "group_size",
            F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS).cast("int").alias("slot"),
        ),
        "index-entries",
    )
    placed = entries.join(bucket_directory(entries, capacity), "slot").drop("slot")
    owned = placed.repartition("bucket").sortWithinPartitions("bucket", "hash", "text_sha256")
    owned.write.partitionBy("bucket").parquet(path)
    return documents.sparkSession.read.schema(placed.schema).parquet(path)


def _hashed(documents: DataFrame, *keep: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        *keep, F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256")
    )


def duplicate_groups(documents: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """Every row's doc_id with the row that stays for its text, group size and SHA-256.

    Null texts count as empty.  Of equal texts the largest doc_id stays; rows that
    share it stay together.  ``keep_id`` is null where no row of the text has an id.
    """
    path = new_run_folder(documents.sparkSession, "text-index")
    index = write_index(documents, path, capacity).drop("bucket")
    return _hashed(documents, "doc_id").join(index, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(documents: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """One row of ``documents`` per distinct text, with all its columns.

    The row with the largest doc_id stays, and one of them if several share it.
    Null and empty texts are one text.
    """
    path = new_run_folder(documents.sparkSession, "text-index")
    index = write_index(documents, path, capacity)
    key = free_name(documents.columns, "row_key")
    text = F.coalesce("text", F.lit(""))
    # Equal structs may hold nulls, so rows without doc_id find their entry too.
    rows = documents.withColumn(
        key, F.struct("doc_id", F.xxhash64(text), F.sha2(text, 256).alias("sha"))
    )
    winners = index.select(F.struct("keep_id", "hash", "text_sha256").alias("winner"))
    kept = rows.join(winners, rows[key] == winners["winner"], "left_semi")
    return kept.dropDuplicates([key]).drop(key)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents of a tables folder."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
