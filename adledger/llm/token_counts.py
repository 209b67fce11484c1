"""Exact token counts without shuffling words: a broadcast table, then worker caches.

Byte-level BPE never merges across the start of a white-space run, so a text's
count is the sum over its pieces (white space plus the word after it).  A few
thousand pieces make up most text: their counts are worked out once and broadcast.
Rare pieces are encoded where they occur and remembered by the worker.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adledger.llm.bpe import encoder
from adledger.llm.texts import Remembered, map_texts, vocabulary_path
from adledger.sources.landing import read_table

# Unicode white space, as regular expressions of byte-level BPE vocabularies see it.
WHITE = r"\t-\r \x85\xa0  -     　"
PIECE = re.compile(f"[{WHITE}]*+[^{WHITE}]+|[{WHITE}]+")
FREQUENT_PIECES = 20_000
# A task forgets its rare pieces when it holds this many.
COUNTED_PIECES = 500_000
TOKEN_LIMIT = 512
# Summaries merged in one group, and rounds: enough for 64 ** 4 tasks.
MERGED = 64
MERGE_ROUNDS = 4


def _top(counts: Counter, size: int) -> dict:
    best = counts.most_common(size)
    return {"piece": [p for p, _ in best], "n": [n for _, n in best]}


def frequent_pieces(documents: DataFrame, size: int = FREQUENT_PIECES) -> list[str]:
    """About the ``size`` most frequent pieces of all texts.

    Each task counts its own texts and hands on one bounded summary row; summaries
    are merged a few dozen at a time, round by round.  The result only decides what is looked up fastest.
    """
    summary = "part int, piece array<string>, n array<bigint>"

    def summarise(batches):
        import pyarrow as pa

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(PIECE.findall(text.as_py() or ""))
                if len(counts) > COUNTED_PIECES:
                    counts = Counter(dict(counts.most_common(COUNTED_PIECES // 2)))
        best = _top(counts, size)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([TaskContext.get().partitionId() // MERGED], pa.int32()),
                pa.array([best["piece"]], pa.list_(pa.string())),
                pa.array([best["n"]], pa.list_(pa.int64())),
            ],
            names=["part", "piece", "n"],
        )

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        counts: Counter = Counter()
        for pieces, n in zip(rows["piece"], rows["n"]):
            for piece, times in zip(pieces, n):
                counts[piece] += int(times)
        best = _top(counts, size)
        above = int(rows["part"].iloc[0]) // MERGED
        return pd.DataFrame({"part": [above], "piece": [best["piece"]], "n": [best["n"]]})

    parts = documents.select("text").mapInArrow(summarise, summary)
    for _ in range(MERGE_ROUNDS):
        parts = parts.groupBy("part").applyInPandas(merge, summary)
    final = parts.select("piece").first()
    return list(final[0]) if final else []


@lru_cache(maxsize=2)
def rare_piece_counts(path: str) -> Remembered:
    """This worker's remembered token counts of pieces outside the broadcast table."""
    ids = encoder(path).ids
    return Remembered(lambda pieces: [len(ids(piece)) for piece in pieces])


def token_counts(documents: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, UTF-8 bytes, tokens and whether they exceed ``limit``, for every row.

    Counts equal the tokenizers library's for the whole text, special strings in a
    text included as one token.  Null texts count as empty.
    """
    ids = encoder(path).ids
    table = {piece: len(ids(piece)) for piece in frequent_pieces(documents)}
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def prepare():
        frequent, rare = shared.value, rare_piece_counts(path)

        def measure(texts: list[bytes], _):
            for text in texts:
                pieces = PIECE.findall(text.decode("utf-8", "replace"))
                found = list(map(frequent.get, pieces))
                missed = [p for p, n in zip(pieces, found) if n is None]
                with rare.having([missed]) as count:
                    tokens = sum(filter(None, found)) + sum(map(count, missed))
                yield len(text), tokens, tokens > limit

        return measure

    fields = [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    ]
    return map_texts(documents, prepare, fields)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents of a tables folder under a byte-level vocabulary."""
    return token_counts(
        read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json")
    )
