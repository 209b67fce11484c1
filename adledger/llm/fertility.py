"""Quality rules by tokeniser fertility: how well public vocabularies fit a text.

Text that a vocabulary was made for packs many characters into a token, rarely
falls back to single bytes and has varied tokens.  Shouted, symbol-ridden, garbled
or endlessly repeated text does not.  What is normal differs by language and by
length, so each measure is held against a band learned from the distinct texts of the
same language and length class.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.bpe import word_ids
from adledger.llm.texts import (
    SPACES,
    Remembered,
    map_texts,
    stored,
    vocabulary_path,
    windows,
)
from adledger.sources.landing import read_table

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A measure is odd when it leaves the middle half of its group by this many
# times the half's width, and by no less than the floor beside its name.
FENCE = 2.0
MEASURES = {"chars_per_token": 0.05, "byte_share": 0.02, "token_entropy": 0.02}
# Quartiles of fewer distinct texts than this are unsure: a broader group sets the band.
ENOUGH_TEXTS = 50
LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first included."""
    found = windows(words, size)
    if len(set(found)) == len(found):
        return 0
    counts = Counter(found)
    again = np.fromiter((counts[w] > 1 for w in found), np.int64, len(found))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(again)] += again
    edges[size : size + len(again)] -= again
    return int((np.cumsum(edges) > 0).sum())


@lru_cache(maxsize=2)
def fallback_counts(path: str) -> Remembered:
    """Word to its byte-fallback tokens and all its tokens, as one complex number to sum."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    single = [pieces.is_byte(i) for i in range(len(pieces))]

    def count(words: list[bytes]) -> list[complex]:
        found = pieces.encode([w.decode("utf-8", "replace") for w in words], num_threads=1)
        return [complex(sum(map(single.__getitem__, ids)), len(ids)) for ids in found]

    return Remembered(count)


def fertility(documents: DataFrame, bpe_path: str, piece_path: str, keep=("doc_id",)) -> DataFrame:
    """Base counts and the three fertility measures of every whole text.

    Null and empty texts count zero words and have null measures.
    """
    fields = [T.StructField(name, T.LongType()) for name in LONGS]
    fields += [T.StructField(name, T.DoubleType()) for name in MEASURES]

    def prepare():
        codes, fallback = word_ids(bpe_path), fallback_counts(piece_path)

        def measure(text: bytes, words: list[bytes], ids_of, single_of) -> tuple:
            lines = [line for line in text.split(b"\n") if line.strip()]
            chars = len(text.translate(None, SPACES + CONTINUATION))
            ids = np.frombuffer(b"".join(map(ids_of, words)), "<u4")
            base = (
                len(words),
                chars,
                len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words),
                len(ids),
            )
            if not len(ids):
                return (*base, None, None, None)
            shares = np.unique(ids, return_counts=True)[1] / len(ids)
            single = sum(map(single_of, words))
            entropy = float(-(shares * np.log2(shares)).sum()) / max(1.0, np.log2(len(ids)))
            return (*base, chars / len(ids), single.real / max(1.0, single.imag), entropy)

        def measure_all(texts: list[bytes], _):
            words = [text.split() for text in texts]
            with codes.having(words) as ids_of, fallback.having(words) as single_of:
                return [measure(t, w, ids_of, single_of) for t, w in zip(texts, words)]

        return measure_all

    return map_texts(documents, prepare, fields, keep)


def fertility_bands(measured: DataFrame, fence: float = FENCE) -> DataFrame:
    """The accepted range of each measure per language and length class.

    It comes from the distinct texts (by ``text_hash``) of the first of these groups
    that has ENOUGH_TEXTS: the class itself, it and its two neighbours, the language,
    all texts.  The last one serves however few it has.
    """
    measured = measured.where(F.col("n_tokens") > 0)
    texts = measured.select("lang", "length_class", "text_hash", *MEASURES).distinct()

    def group(breadth: int, lang: Column, length_class: Column) -> Column:
        return F.struct(
            F.lit(breadth).alias("breadth"),
            lang.cast("string").alias("of_lang"),
            length_class.cast("long").alias("of_class"),
        )

    lang, own, none = F.col("lang"), F.col("length_class"), F.lit(None)
    broader = [group(2, lang, none), group(3, none, none)]
    groups = [group(0, lang, own), *(group(1, lang, own + step) for step in (-1, 0, 1)), *broader]
    quartiles = (
        texts.select(F.explode(F.array(*groups)).alias("group"), *MEASURES)
        .groupBy("group")
        .agg(
            F.count("*").alias("texts"),
            *(F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES),
        )
        .where((F.col("texts") >= ENOUGH_TEXTS) | (F.col("group.breadth") == 3))
    )
    wanted = [group(0, lang, own), group(1, lang, own), *broader]
    first = F.min_by(F.struct(*MEASURES), "group.breadth").alias("first")
    chosen = (
        measured.select("lang", "length_class")
        .distinct()
        .select("lang", "length_class", F.explode(F.array(*wanted)).alias("group"))
        .join(quartiles, "group")
        .groupBy("lang", "length_class")
        .agg(first)
    )
    bands = []
    for name, floor in MEASURES.items():
        low, high = F.col(f"first.{name}")[0], F.col(f"first.{name}")[1]
        reach = F.greatest(fence * (high - low), F.lit(floor))
        bands += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return chosen.select("lang", "length_class", *bands)


def quality_rules(
    documents: DataFrame, bpe_path: str, piece_path: str, fence: float = FENCE
) -> DataFrame:
    """One row per document with its counts, measures and whether the rules keep it.

    ``base_failed`` marks short texts (under 20 words) and texts with over 30 % of
    words in repeated 8-word windows.  The others are kept when every measure lies
    in the band of their language and length class (powers of two of the token
    count), or of a broader group where that class has few texts.  A null language is
    a group of its own.  Repeated rows are judged each.
    """
    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    measured = stored(
        fertility(hashed, bpe_path, piece_path, ["doc_id", "lang", "text_hash"]).withColumn(
            "length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))
        ),
        "fertility",
    )
    by = ["lang", "length_class"]
    bands = stored(fertility_bands(measured, fence), "fertility-bands")
    bands = bands.withColumnsRenamed({c: f"band_{c}" for c in by})
    same = F.lit(True)
    for name in by:
        same = same & F.col(name).eqNullSafe(F.col(f"band_{name}"))
    inside = F.lit(True)
    for name in MEASURES:
        inside = inside & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.join(bands, same, "left").select(
        "doc_id",
        *LONGS,
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & F.coalesce(inside, F.lit(False))).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents of a tables folder by length, repetition and fertility."""
    return quality_rules(
        read_table(spark, tables_dir, "documents"),
        vocabulary_path("byte_bpe_50k.json"),
        vocabulary_path("piece_bpe_32k.model"),
    )
