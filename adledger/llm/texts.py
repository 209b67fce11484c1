"""Shared helpers: whole texts through Arrow batches, word windows, cached word codes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adledger.session import new_run_folder

# Words are runs of anything but the ASCII white space that bytes.split() splits on.
SPACES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Text handed to a function at a time.
SLICE_BYTES = 2_000_000


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def map_texts(
    documents: DataFrame,
    prepare: Callable[[], Callable[[list[bytes], list], Iterable[tuple]]],
    fields: Sequence[T.StructField],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """``keep`` columns of every row plus new ``fields`` computed from its whole text.

    ``prepare()`` runs once per task and returns a function that takes some texts
    (UTF-8 bytes; null counts as empty) with their first kept column and yields one
    tuple per text.  It gets texts in slices of a few megabytes, so memory stays
    bounded.  Only the kept columns and the text leave the JVM.
    """
    kept = len(keep)
    text = list(keep).index("text") if "text" in keep else kept
    source = documents.select(*keep, *["text"][: text == kept])
    schema = T.StructType([*source.schema.fields[:kept], *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            for part in slices(batch, text):
                texts = [t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()]
                made = zip(*measure(texts, part.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.cast(f.type) for c, f in zip(part.columns[:kept], arrow)),
                        *(pa.array(v, f.type) for v, f in zip(made, list(arrow)[kept:])),
                    ],
                    schema=arrow,
                )

    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about SLICE_BYTES of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def windows(words: list[bytes], size: int) -> list[bytes]:
    """Every run of ``size`` neighbouring words, joined with one space, repeats included."""
    if len(words) < size:
        return []
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    return [joined[a:b] for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())]


class Remembered(dict):
    """Values worked out once per worker for keys that recur, such as words.

    ``compute`` turns a list of new keys into their values.  Keys seen first are
    kept up to ``limit``: frequent ones come early, so most look-ups hit.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 350_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    @contextmanager
    def having(self, groups: Iterable[list]) -> Iterator[Callable]:
        """Look-up that knows every key of ``groups`` while the context is open."""
        new = [key for key in set().union(*groups) if key not in self]
        self.update(zip(new, self.compute(new)))
        yield self.__getitem__
        while len(self) > self.limit:
            self.popitem()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder, and read back.

    Later steps read the columns they need instead of computing them again, a lost
    executor costs no recomputation, and Spark plans joins by the size of the files.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run made with :func:`new_run_folder` and has finished with."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores added until no column of the frame is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
