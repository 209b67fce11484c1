"""Passages of a given length in bytes that occur more than once, cut out of documents.

1. Equal texts become one row with a count.
2. In every window of ``length`` bytes the run of ANCHOR_BYTES with the smallest hash is its
   anchor.  Equal windows have equal anchors, so neighbouring windows with one anchor travel
   together as a piece of text.  Only pieces whose anchor recurs are read.  An anchor that
   always follows the same other one stays in that one's piece.
3. Equal pieces become one with a count.  Pieces with equal anchors meet in one task, which
   sorts their suffixes and finds the windows that recur (see :mod:`adledger.llm.suffixes`).
   A crowded anchor, such as a notice in every other document, is first split by longer and
   longer runs of what its windows hold.
4. The windows' places are joined into spans and cut out of the texts.

Each window belongs to exactly one piece, so repeats inside one text count like any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.suffixes import repeated_windows
from adledger.llm.texts import stored
from adledger.sources.landing import read_table

LENGTH = 400
ANCHOR_BYTES = 100
# Different pieces that may meet at one anchor before it is split.
CROWD = 1500
# Anchors with more occurrences than this start a piece of their own, as does the anchor
# after them and, whatever surrounds it, one anchor in CHAIN.  That bounds what meets.
RARE = 20
CHAIN = 16
# Text whose suffixes are sorted at a time, and bytes hashed at a time.
BLOCK_BYTES = 250_000
SEGMENT_BYTES = 1 << 20

_PLACE_BITS = np.uint64(21)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
ANCHORS = (
    "id bigint, copies bigint, core bigint, follows bigint, at int, windows int, core_at int"
)


class Anchors:
    """Finds the anchor of every window of a text."""

    def __init__(self, length: int, run: int):
        self.length, self.run = length, run
        size = SEGMENT_BYTES + length
        inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
        self.powers = np.cumprod(np.full(size, _FACTOR), dtype=np.uint64)
        self.inverses = np.cumprod(np.full(size, inverse), dtype=np.uint64)

    def segment(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """(core, follows, at, windows, core_at) of each run of windows with the same anchor.

        ``follows`` tells which anchor comes before and how far away; it is 0 if there is none
        or if the anchor is to start a piece anyway.
        """
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        hashes = (sums[self.run :] - sums[: -self.run]) * self.inverses[: len(data) - self.run + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        hashes ^= hashes >> np.uint64(29)
        # The leftmost of equal hashes is smallest, since the low bits hold the place.
        places = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places
        reach, width = 1, self.length - self.run + 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach :])
        anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        at = np.flatnonzero(np.diff(anchor, prepend=-1))
        windows = np.diff(np.append(at, len(anchor)))
        core, place = hashes[anchor[at]], anchor[at]
        follows = np.zeros(len(core), np.uint64)
        follows[1:] = (core[:-1] ^ np.diff(place).astype(np.uint64)) | np.uint64(1)
        follows[core % np.uint64(CHAIN) == 0] = 0
        return core.view(np.int64), follows.view(np.int64), at, windows, place - at

    def text(self, text: bytes) -> list[tuple[np.ndarray, ...]]:
        data = np.frombuffer(text, np.uint8)
        found = []
        for start in range(0, len(data) - self.length + 1, SEGMENT_BYTES):
            part = data[start : start + SEGMENT_BYTES + self.length - 1]
            core, follows, at, *rest = self.segment(part)
            found.append((core, follows, at + start, *rest))
        return found


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(id, key, copies, text): one row per different text, as bytes; null counts as empty."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.groupBy("text").agg(F.count("*").alias("copies"))
    return counted.select(
        F.monotonically_increasing_id().alias("id"),
        text_key(F.col("text")).alias("key"),
        "copies",
        F.col("text").cast("binary").alias("text"),
    )


def text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def anchored(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of all windows of all texts, one row per run of windows that share one."""

    def run(batches):
        find = Anchors(length, min(ANCHOR_BYTES, length))
        for batch in batches:
            rows = []
            for key, copies, text in zip(*(column.to_pylist() for column in batch.columns)):
                for found in find.text(text):
                    same = np.full(len(found[0]), key), np.full(len(found[0]), copies)
                    rows.append((*same, *found))
            if rows:
                columns = [np.concatenate(column) for column in zip(*rows)]
                kinds = [pa.int64()] * 4 + [pa.int32()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c).cast(k) for c, k in zip(columns, kinds)],
                    names=["id", "copies", "core", "follows", "at", "windows", "core_at"],
                )

    return texts.where(F.length("text") >= length).select("id", "copies", "text").mapInArrow(run, ANCHORS)


def recurring_pieces(texts: DataFrame, length: int) -> DataFrame:
    """The text under every run of windows whose anchor occurs more than once.

    Columns: id and ``at`` (where it is), ``copies``, core, digest, piece, and the place and
    size of the core in the piece.
    """
    anchors = stored(anchored(texts, length), "anchors")
    cores = anchors.groupBy("core").agg(
        F.sum("copies").alias("n"),
        F.count("*").alias("occurrences"),
        ((F.min("follows") == F.max("follows")) & (F.min("follows") != 0)).alias("bound"),
    )
    along = Window.partitionBy("id").orderBy("at")
    begins = ~F.col("bound") | (F.lag("occurrences").over(along) > RARE)
    runs = anchors.join(cores.where("n > 1"), "core").withColumn("begins", begins.cast("int"))
    chained = runs.withColumn("chain", F.sum("begins").over(along)).groupBy("id", "chain").agg(
        F.min("at").alias("at"),
        F.sum("windows").cast("int").alias("windows"),
        F.min_by("core", "at").alias("core"),
        F.min_by("core_at", "at").alias("core_at"),
    )
    wanted = chained.groupBy("id").agg(
        F.collect_list(F.struct("core", "at", "windows", "core_at")).alias("runs")
    )
    piece = F.transform(
        "runs",
        lambda run: run.withField(
            "piece", F.substring(F.col("text"), run["at"] + 1, run["windows"] + (length - 1))
        ),
    )
    found = texts.join(wanted, "id").select("id", "copies", F.explode(piece).alias("run"))
    core_bytes = F.lit(min(ANCHOR_BYTES, length)).alias("core_bytes")
    return _digested(
        found.select("id", "copies", "run.core", "run.at", "run.core_at", core_bytes, "run.piece")
    )


def _digested(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("digest", F.xxhash64("piece", "core_at"))


def different_pieces(pieces: DataFrame) -> DataFrame:
    """One row per different piece of each core, with the number of its copies."""
    same = ["core", "digest", "core_at", "core_bytes", "piece"]
    return stored(pieces.groupBy(*same).agg(F.sum("copies").alias("copies")), "different-pieces")


def halved(pieces: DataFrame, length: int) -> DataFrame:
    """Pieces split into windows that begin well before their core and the others.

    The windows of each half share a longer core, and the halves are grouped by that one.
    The last step has whole windows for cores, so only equal ones are left together.
    ``whole`` names the piece that a half starts ``skip`` bytes into.
    """
    half = F.floor((F.lit(length) - F.col("core_bytes")) / 2).cast("int")
    windows = F.length("piece") - (length - 1)
    edge = F.greatest(F.least(F.col("core_at") - half, windows), F.lit(0))
    parts = F.array(
        F.struct(
            F.lit(0).alias("skip"),
            edge.alias("windows"),
            (F.col("core_at") - half - 1).alias("core_at"),
            (F.col("core_bytes") + half + 1).alias("core_bytes"),
        ),
        F.struct(
            edge.alias("skip"),
            (windows - edge).alias("windows"),
            (F.col("core_at") - edge).alias("core_at"),
            (F.lit(length) - half).alias("core_bytes"),
        ),
    )
    whole = F.struct("core", "digest").alias("whole")
    split = pieces.select("copies", whole, "piece", F.posexplode(parts).alias("side", "part"))
    cut = split.where("part.windows > 0").select(
        "copies",
        "whole",
        "part.skip",
        "part.core_at",
        "part.core_bytes",
        F.substring("piece", F.col("part.skip") + 1, F.col("part.windows") + (length - 1)).alias("piece"),
        "side",
    )
    core = F.substring("piece", F.col("core_at") + 1, F.col("core_bytes"))
    return _digested(cut.withColumn("core", F.xxhash64(core, "core_bytes", "side")).drop("side"))


def repeated_runs(pieces: DataFrame, length: int, crowd: int) -> DataFrame:
    """(core, digest, first, last): runs of windows in a piece that occur elsewhere too.

    ``pieces`` come from :func:`different_pieces`.  Those of crowded cores are halved, and
    what is found in the halves is told of the whole.
    """
    sizes = pieces.groupBy("core").count()
    crowded = stored(sizes.where(F.col("count") > crowd).select("core"), "crowded")
    if crowded.isEmpty():
        return _runs_by_core(pieces, length)
    calm = _runs_by_core(pieces.join(crowded, "core", "left_anti"), length)
    halves = stored(halved(pieces.join(crowded, "core", "left_semi"), length), "halves")
    inside = repeated_runs(different_pieces(halves), length, crowd)
    wholes = halves.select("core", "digest", "whole", "skip")
    return calm.unionByName(
        inside.join(wholes, ["core", "digest"]).select(
            "whole.core",
            "whole.digest",
            (F.col("first") + F.col("skip")).alias("first"),
            (F.col("last") + F.col("skip")).alias("last"),
        )
    )


def _runs_by_core(pieces: DataFrame, length: int) -> DataFrame:
    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= BLOCK_BYTES and row[0] != last:
                    yield _runs(held, length)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[2]), row[0]
        if held:
            yield _runs(held, length)

    together = pieces.select("core", "digest", "piece", "copies").repartition("core")
    return together.sortWithinPartitions("core").mapInArrow(
        run, "core bigint, digest bigint, first int, last int"
    )


def _runs(rows: list[tuple], length: int) -> pa.RecordBatch:
    found = []
    windows = repeated_windows([r[2] for r in rows], [r[3] for r in rows], length)
    for (core, digest, *_), often in zip(rows, windows):
        edges = np.flatnonzero(np.diff(often, prepend=False, append=False))
        found += [(core, digest, *edge) for edge in edges.reshape(-1, 2).tolist()]
    columns = list(zip(*found)) or [()] * 4
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["core", "digest", "first", "last"]
    )


def without_repeats(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(key, text, spans, kept) of every different text.

    ``spans`` are the (start, end) byte ranges covered by strings of ``length`` bytes that
    start anywhere else too, in any document; touching ranges are one.  ``kept`` is the text
    without them.  Both are bytes, and :func:`text_key` of a document's text gives ``key``.
    Null texts count as empty, repeated rows as repeats.
    """
    texts = stored(distinct_texts(documents), "distinct-texts")
    pieces = stored(recurring_pieces(texts, length), "pieces")
    runs = stored(repeated_runs(different_pieces(pieces), length, crowd), "repeated-runs")
    places = runs.join(pieces.select("core", "digest", "id", "at"), ["core", "digest"]).select(
        "id",
        F.struct(
            (F.col("at") + F.col("first")).alias("start"),
            (F.col("at") + F.col("last") + (length - 1)).alias("end"),
        ).alias("span"),
    )
    ranges = stored(places.groupBy("id").agg(F.collect_list("span").alias("ranges")), "ranges")

    def cut(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                joined = []
                for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                    if joined and start <= joined[-1]["end"]:
                        joined[-1]["end"] = max(end, joined[-1]["end"])
                    else:
                        joined.append({"start": start, "end": end})
                edges = [0, *(edge for span in joined for edge in span.values()), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(joined)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text"), pa.array(spans, kind), pa.array(kept, pa.binary())],
                names=["key", "text", "spans", "kept"],
            )

    fields = "key binary, text binary, spans array<struct<start: int, end: int>>, kept binary"
    return texts.join(ranges, "id", "left").select("key", "text", "ranges").mapInArrow(cut, fields)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    documents = read_table(spark, tables_dir, "documents")
    removed = without_repeats(documents).select(
        "key",
        F.length("text").cast("bigint").alias("n_bytes"),
        (F.length("text") - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    keyed = documents.select("doc_id", text_key(F.coalesce("text", F.lit(""))).alias("key"))
    return keyed.join(stored(removed, "cut-texts"), "key").drop("key")
