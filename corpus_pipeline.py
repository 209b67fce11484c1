"""Turn raw documents into sampled training tokens: filter, dedup twice, mix, encode.

Every stage takes the documents that the one before kept and returns those that it
keeps; the last returns token ids.  Stages hand over through Parquet in the session's
shared checkpoint folder, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.llm.exact_dedup import without_exact_duplicates
from adledger.llm.mixing import mixed
from adledger.llm.quality_model import accepted_documents
from adledger.llm.simhash import without_near_duplicates
from adledger.llm.subwords import sampled_pieces
from adledger.llm.texts import stored, vocabulary_path
from adledger.sources.landing import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the ``labels`` table rejects."""
    return accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per distinct text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are a few bits apart."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target shares."""
    return mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw one subword segmentation of every document."""
    return sampled_pieces(docs, vocabulary_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("subword encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
