"""SimHash near-duplicates: fingerprints a few bits apart, found through shared blocks.

A fingerprint is cut into four blocks.  Two fingerprints that differ in at most two
bits have at least two whole blocks in common, so they meet in one of the six pairs
of blocks, where their bits are compared.  A pair of blocks shared by very many
different fingerprints would need too many comparisons.  There every fingerprint
also names the values one bit away from it: two that are at most two bits apart
name a common value, and all that name a value are linked to the smallest of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.links import linked_groups
from adledger.llm.texts import free_name, map_texts, stored, windows
from adledger.sources.landing import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
# Fingerprints in one pair of blocks that are still compared with each other.
COMPARED = 64


def fingerprints(
    documents: DataFrame,
    shingle: int = SHINGLE_WORDS,
    keep: tuple[str, ...] = ("doc_id",),
    name: str = "fingerprint",
) -> DataFrame:
    """``keep`` columns plus the 64-bit SimHash of every whole text, as a long.

    A bit is set when it is set in over half of the text's shingle hashes.  Texts
    shorter than a shingle have one, all their words; texts without words get zero.
    """

    def prepare():
        from xxhash import xxh64_intdigest

        powers = np.uint64(1) << np.arange(64, dtype=np.uint64)

        def measure(texts: list[bytes], _):
            for text in texts:
                words = text.lower().split()
                parts = windows(words, shingle) or ([b" ".join(words)] if words else [])
                hashes = np.array([xxh64_intdigest(p, HASH_SEED) for p in parts], "<u8")
                ones = np.zeros(64, np.int64)
                for i in range(0, len(parts), 1 << 16):
                    part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
                    ones += np.unpackbits(part, 1, bitorder="little").sum(0, dtype=np.int64)
                often = 2 * ones > len(parts)
                yield (int(powers[often].sum(dtype=np.uint64).astype(np.int64)),)

        return measure

    return map_texts(documents, prepare, [T.StructField(name, T.LongType())], keep)


def _block_keys(value: Column) -> Column:
    """The six pairs of blocks of a fingerprint, each masked in place and numbered."""
    block = (1 << BLOCK_BITS) - 1
    keys = []
    for number, pair in enumerate(combinations(range(BLOCKS), 2)):
        mask = sum(block << (BLOCK_BITS * i) for i in pair)
        mask -= (mask >> 63) << 64
        keys.append(
            F.struct(
                F.lit(number).alias("pair"),
                value.bitwiseAND(F.lit(mask)).alias("shared"),
                F.lit(~mask).alias("rest"),
            )
        )
    return F.array(*keys)


def close_fingerprints(prints: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``value``s at most two bits apart.

    Values that are linked directly or through others at that distance end up in one
    group; values further apart than that are never linked.
    """
    keyed = prints.select("value", F.inline(_block_keys(F.col("value"))))
    crowded = stored(
        keyed.groupBy("pair", "shared").count().where(F.col("count") > compared).drop("count"),
        "crowded-blocks",
    )
    on = ["pair", "shared"]
    quiet = keyed.join(crowded, on, "left_anti").drop("rest")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = (
        quiet.withColumnRenamed("value", "a")
        .join(quiet.withColumnRenamed("value", "b"), on)
        .where((F.col("a") < F.col("b")) & (apart <= MAX_BITS))
        .select("a", "b")
    )
    one_bit = F.array(F.lit(0), *(F.lit((1 << i) - ((i == 63) << 64)) for i in range(64)))
    busy = keyed.join(crowded, on, "left_semi").select(
        "pair", "value", "rest", F.explode(one_bit).alias("bit")
    )
    named = busy.where(F.col("bit").bitwiseAND(F.col("rest")) == F.col("bit")).select(
        F.col("value").bitwiseXOR(F.col("bit")).alias("named"), "value"
    )
    least = named.groupBy("named").agg(F.min("value").alias("a"), F.max("value").alias("most"))
    met = named.join(least.where("a < most"), "named").where("a < value")
    return near.union(met.select("a", F.col("value").alias("b"))).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every document.

    component_id is the smallest doc_id reachable over links of at most two bits,
    the document's own included.  Equal texts share a fingerprint and so a group.
    Rows without doc_id take part; a group of such rows alone has a null id.
    """
    marked = stored(fingerprints(documents, shingle), "fingerprints")
    return _with_component(marked, "fingerprint", "component_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _with_component(marked: DataFrame, fingerprint: str, component: str) -> DataFrame:
    prints = stored(
        marked.groupBy(F.col(fingerprint).alias("value")).agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    groups = linked_groups(close_fingerprints(prints.select("value")))
    owner = prints.join(groups, prints["value"] == groups["node"], "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("root")
    )
    least = owner.groupBy("root").agg(F.min("first_id").alias(component))
    named = owner.join(least, "root").select(F.col("value").alias("print_value"), component)
    return marked.join(named, marked[fingerprint] == named["print_value"]).drop("print_value")


def without_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``documents`` that stay: of each group, the one with the smallest doc_id.

    All columns are kept.  Rows that share a doc_id are decided together: they stay if
    one of them does.  A group without any doc_id stays whole.
    """
    fingerprint = free_name(documents.columns, "simhash")
    component = free_name([*documents.columns, fingerprint], "component")
    marked = stored(
        fingerprints(documents, shingle, ("doc_id",), fingerprint), "fingerprints"
    )
    first = _with_component(marked, fingerprint, component).where(
        F.col("doc_id").eqNullSafe(F.col(component))
    )
    kept = first.select("doc_id").distinct()
    same = documents["doc_id"].eqNullSafe(kept["doc_id"])
    return documents.join(kept, same, "left_semi")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents of a tables folder."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
