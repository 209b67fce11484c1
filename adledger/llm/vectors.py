"""Whole-number vectors, and their passage between Spark and numpy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
DIMENSIONS = 64
# Components are held within this range, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def integer_vectors(
    embeddings: DataFrame, *keep: str, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> DataFrame:
    """``keep`` columns and ``vector``, each component x of ``embedding`` as floor(scale * x).

    Rows are left out if their vector is null, has another length, or holds a null, NaN or
    infinite component.  Repeated rows stay.  Values beyond LARGEST become that bound.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce((F.size("embedding") == dimensions) & finite, F.lit(False))

    def whole(x):
        held = F.greatest(F.least(x.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
        return F.floor(held).cast("bigint")

    vector = F.transform("embedding", whole).alias("vector")
    return embeddings.where(usable).select(*keep, vector)


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel())).cast(kind)


def numbers_sha256(numbers: Iterable[int]) -> str:
    """SHA-256 of whole numbers in decimal, joined with commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
