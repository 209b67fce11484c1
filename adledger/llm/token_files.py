"""Token ids in compressed files from which single documents can be read.

A token folder holds ``dictionary`` (one row: a zstandard dictionary trained on
serialised id arrays, and its hash) and ``blocks``.  A block is a run of documents in
doc_id order: each document's ids compressed by itself with the shared dictionary, one
after another in ``frames``, and beside it the doc_ids, token counts and end offsets.
``starts`` says how many ids come before each block.
A reader finds a document by the offsets and unpacks nothing else.  Short documents
compress well because the dictionary already holds their common runs of ids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from adledger.llm.bpe import encoder
from adledger.llm.texts import map_texts, slices, vocabulary_path
from adledger.session import new_run_folder
from adledger.sources.landing import read_table

# Documents, and ids of each, that the dictionary learns from; they only affect sizes.
SAMPLED_DOCUMENTS = 2000
SAMPLED_IDS = 4096
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1 << 20
END_ID = 1
BLOCKS = (
    "part int, block int, dictionary string, doc_ids array<bigint>, "
    "n_tokens array<bigint>, ends array<bigint>, frames binary"
)
STARTS = "part int, block int, start bigint"


def _encode(path: str):
    """A function from texts to their ids as little-endian 32-bit integers."""
    ids = encoder(path).text_ids
    return lambda texts: [ids(text.decode("utf-8", "replace")).astype("<u4").tobytes() for text in texts]


def id_width(path: str) -> str:
    """Two bytes an id where the vocabulary allows it, else four."""
    return "<u2" if encoder(path).library.get_vocab_size() <= 1 << 16 else "<u4"


def train_dictionary(documents: DataFrame, path: str, size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for the serialised ids of documents like these.

    It learns from about SAMPLED_DOCUMENTS documents picked by a hash of doc_id.  Too
    little text for training gives a plain dictionary of what there is.
    """
    import zstandard

    width = id_width(path)
    every = max(1, documents.count() // SAMPLED_DOCUMENTS)
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def prepare():
        encode = _encode(path)
        return lambda texts, _: (
            (np.frombuffer(ids, "<u4")[:SAMPLED_IDS].astype(width).tobytes(),)
            for ids in encode(texts)
        )

    fields = [T.StructField("ids", T.BinaryType())]
    rows = map_texts(picked, prepare, fields).select("ids").collect()
    samples = [bytes(row.ids) for row in rows if row.ids]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_token_files(
    documents: DataFrame,
    folder: str,
    path: str,
    end_id: int = END_ID,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write the ids of every whole text, ``end_id`` after each, in doc_id order.

    Null texts have only the end id; rows without doc_id come first.  The vocabulary
    must drop white space, as word vocabularies do.
    """
    import zstandard

    spark, width = documents.sparkSession, id_width(path)
    dictionary = train_dictionary(documents, path)
    name = hashlib.sha256(dictionary).hexdigest()
    made = spark.createDataFrame(
        [(name, width, dictionary)], "hash string, width string, data binary"
    )
    made.write.parquet(f"{folder}/dictionary")
    arrow = to_arrow_schema(T.StructType.fromDDL(BLOCKS))

    def pack(batches):
        encode = _encode(path)
        shared = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        end = np.array([end_id], width).tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, counts, ends, frames, size = [], [], [], [], 0

        def block():
            row = {
                "part": part,
                "block": number,
                "dictionary": name,
                "doc_ids": doc_ids,
                "n_tokens": counts,
                "ends": ends,
                "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for piece in slices(batch, 1):
                texts = [text or b"" for text in piece.column(1).cast(pa.binary()).to_pylist()]
                for key, packed in zip(piece.column(0).to_pylist(), encode(texts)):
                    ids = np.frombuffer(packed, "<u4")
                    frame = compress(ids.astype(width).tobytes() + end)
                    size += len(frame)
                    doc_ids.append(key)
                    counts.append(len(ids) + 1)
                    ends.append(size)
                    frames.append(frame)
                    if size >= block_bytes:
                        yield block()
                        number += 1
                        doc_ids, counts, ends, frames, size = [], [], [], [], 0
        if frames:
            yield block()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id")
    packed = ordered.sortWithinPartitions("doc_id").mapInArrow(pack, BLOCKS)
    packed.write.parquet(f"{folder}/blocks")
    _block_starts(spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")).write.parquet(
        f"{folder}/starts"
    )


def _block_starts(blocks: DataFrame) -> DataFrame:
    """The number of ids before each block: those of earlier parts, then of earlier blocks."""
    ids = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = blocks.select("part", "block", ids.alias("ids"))
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    upto = F.sum("ids").over(Window.orderBy("part"))
    before = parts.select("part", (upto - F.col("ids")).alias("before"))
    own = F.sum("ids").over(Window.partitionBy("part").orderBy("block"))
    return sizes.join(before, "part").select(
        "part", "block", (F.col("before") + own - F.col("ids")).alias("start")
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """(doc_id, start, ids) of all documents, or of ``doc_ids`` only.

    ``start`` is the number of ids of all documents before it.  Only blocks that hold
    a wanted document are read, and only its own frame is unpacked.
    """
    import zstandard

    rows = spark.read.parquet(f"{folder}/dictionary").collect()
    kept = {row.hash: (row.width, bytes(row.data)) for row in rows}
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    starts = spark.read.schema(STARTS).parquet(f"{folder}/starts")
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids))))
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches):
        readers = {}
        for name, (width, data) in kept.items():
            shared = zstandard.ZstdCompressionDict(data)
            readers[name] = width, zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for row in batch.to_pylist():
                width, decompress = readers[row["dictionary"]]
                start, at, found = row["start"], 0, []
                for key, count, end in zip(row["doc_ids"], row["n_tokens"], row["ends"]):
                    if wanted is None or key in wanted:
                        ids = np.frombuffer(decompress(row["frames"][at:end]), width)
                        found.append((key, start, ids.astype("<u4").tobytes()))
                    start, at = start + count, end
                keys, begins, ids = zip(*found) if found else ((), (), ())
                columns = (keys, pa.int64()), (begins, pa.int64()), (ids, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in columns],
                    names=["doc_id", "start", "ids"],
                )

    located = blocks.join(starts, ["part", "block"])
    return located.mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and digest each document.

    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers.
    """
    folder = new_run_folder(spark, "tokens")
    path = vocabulary_path("word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, path)
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
