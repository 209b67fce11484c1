"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Entries are found through pivots.  The distances from every part to a few fixed pivots are
worked out once and stored.  In each round the distances from pivots to the (moved) entries
are added: the difference of the two is a lower bound for the distance from part to entry.
The entries with the lowest bounds are tried first, and any entry whose bound exceeds the
best distance so far is left out.  Distances that decide are exact whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.texts import stored
from adledger.llm.vectors import DIMENSIONS, integer_vectors, lists, matrix, numbers_sha256
from adledger.sources.landing import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 8
# Entries tried first for each part.
TRIED_FIRST = 4
# Vectors compared with a codebook at a time.
BLOCK = 2048
# More than the rounding error of a distance, relative to the distances it comes from.
MARGIN = 1e-12


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """(part, entry, component): the parts of the vectors with the smallest vec_ids.

    Ties go to the smaller vector; rows without vec_id come last.
    """
    picked = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    rows = np.array([row.vector for row in picked], np.int64)
    return rows.reshape(len(picked), parts, rows.shape[-1] // parts).transpose(1, 0, 2)


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` entries far from each other: each is the farthest from those before it."""
    chosen = [0]
    apart = squared(entries, entries[0])
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squared(entries, entries[chosen[-1]]))
    return entries[chosen]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the lower index."""
    between = np.sqrt(squared(pivots[:, None], entries[None]).astype(float))
    bounds = np.zeros((len(parts), len(entries)))
    for pivot, row in enumerate(between):
        away = to_pivots[:, pivot, None]
        error = MARGIN * (away + row)
        np.maximum(bounds, np.abs(away - row) - error, out=bounds)
    found = np.full(bounds.shape, np.iinfo(np.int64).max)
    rows = np.arange(len(parts))[:, None]
    first = min(TRIED_FIRST, len(entries))
    likely = np.argpartition(bounds, first - 1, axis=1)[:, :first]
    found[rows, likely] = squared(parts[:, None], entries[likely])
    reach = np.sqrt(found[rows, likely].min(1).astype(float)) * (1 + MARGIN)
    bounds[rows, likely] = np.inf
    row, entry = np.nonzero(bounds <= reach[:, None])
    found[row, entry] = squared(parts[row], entries[entry])
    best = found.argmin(1)
    return best, found[rows[:, 0], best]


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` and ``to_pivots``: the distances of each part to the pivots of its position."""
    parts, count, _ = pivots.shape

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("vector"), pivots.size // count).reshape(-1, parts, 1, pivots.shape[2])
                away = np.sqrt(squared(x, pivots).astype(float)).reshape(len(x), -1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists(away, pa.list_(pa.float64()))],
                    names=[*batch.schema.names, "to_pivots"],
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}, to_pivots array<double>")


def _coded(batches, codebooks: np.ndarray, pivots: np.ndarray):
    """(batch, parts, codes, errors) for up to BLOCK vectors at a time."""
    parts, _, width = codebooks.shape
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(start, BLOCK)
            x = matrix(batch.column("vector"), parts * width).reshape(-1, parts, width)
            away = matrix(batch.column("to_pivots"), parts * pivots.shape[1])
            away = away.reshape(len(x), parts, -1)
            found = [
                nearest_entries(x[:, p], away[:, p], codebooks[p], pivots[p]) for p in range(parts)
            ]
            codes, errors = (np.stack(values, 1) for values in zip(*found))
            yield batch, x, codes, errors


def moved_codebooks(prepared: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every entry moved to the floor of the mean of its parts; unused entries stay.

    Each task adds up its own parts, so a codebook's worth of rows per task is shuffled.
    """
    parts, entries, width = codebooks.shape

    def run(batches):
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for _, x, codes, _ in _coded(batches, codebooks, pivots):
            place = (codes + np.arange(parts) * entries).ravel()
            np.add.at(sums[:, :width], place, x.reshape(-1, width))
            sums[:, width] += np.bincount(place, minlength=len(sums))
        used = np.flatnonzero(sums[:, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), lists(sums[used], pa.list_(pa.int64()))], names=["place", "sums"]
        )

    partial = prepared.select("vector", "to_pivots").mapInArrow(run, "place bigint, sums array<bigint>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width + 1)]
    new = codebooks.reshape(-1, width).copy()
    for place, *sums, count in partial.groupBy("place").agg(*totals).collect():
        new[place] = [int(total) // int(count) for total in sums]
    return new.reshape(codebooks.shape)


def coded_vectors(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    pivots: int = PIVOTS,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without their components but with ``code`` and ``error``, and the codebooks.

    ``vectors`` has vec_id, ``vector`` and any other columns.  ``code`` has two hex digits per
    part (so at most 256 entries) and ``error`` is the squared distance to the entries it
    names.  Repeated rows count each time.  With fewer rows than ``entries`` the codebooks are
    as short; an empty table gives no rows.
    """
    codebooks = first_codebooks(vectors, parts, entries)
    if not codebooks.size:
        return vectors.drop("vector").selectExpr("*", "'' code", "0L error"), codebooks
    fixed = np.stack([spread_pivots(book, pivots) for book in codebooks])
    prepared = stored(with_pivot_distances(vectors, fixed), "pivot-distances")
    for _ in range(rounds):
        codebooks = moved_codebooks(prepared, codebooks, fixed)
    kept = [f for f in prepared.schema if f.name not in ("vector", "to_pivots")]

    def run(batches):
        for batch, _, codes, errors in _coded(batches, codebooks, fixed):
            code = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(code), pa.array(errors.sum(1))],
                names=[*(f.name for f in kept), "code", "error"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return prepared.mapInArrow(run, f"{fields}, code string, error bigint"), codebooks


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable vector of ``embeddings``, with the error summed per label."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = integer_vectors(embeddings, "vec_id", "label", dimensions=DIMENSIONS)
    codes, codebooks = coded_vectors(vectors)
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(stored(labels, "label-errors"), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(numbers_sha256(codebooks.ravel().tolist())).alias("codebooks_sha256"),
    )
