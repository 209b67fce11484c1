"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a dozen shares and means.  Each feature has a look-up table
from its bins to log-odds, and a few pairs of features have one for both.  Training
goes round the features again and again, each time fitting a shallow tree to what the
tables so far leave unexplained and adding a little of it to the feature's table.
Scoring adds up table entries, so every part of a score can be read off.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.llm.texts import SPACES, free_name, map_texts
from adledger.sources.landing import read_table

FEATURES = (
    "log_words",
    "word_length",
    "long_words",
    "capitals",
    "symbols",
    "bars",
    "exclamations",
    "punctuation",
    "digits",
    "not_ascii",
    "distinct_words",
    "top_word",
    "repeats_previous",
    "repeated_lines",
    "line_words",
)
# Labelled rows that training uses at most, picked by a hash of doc_id.
TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.7
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.15


def text_features(text: bytes) -> list[float]:
    """The features of one whole text; all but its length are zero without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    letters = size - len(text.translate(None, bytes(range(65, 91)) + bytes(range(97, 123))))

    def share(marks: bytes, of: int = size) -> float:
        return (size - len(text.translate(None, marks))) / max(1, of)

    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)),
        len(text.translate(None, SPACES)) / n,
        sum(len(w) > 20 for w in words) / n,
        share(bytes(range(65, 91)), letters),
        share(b"#*$%&<>"),
        share(b"|"),
        share(b"!"),
        share(b".,;:?'\"()-"),
        share(b"0123456789"),
        share(bytes(range(128, 256))),
        len(counts) / n**0.9,
        max(counts.values()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))),
    ]


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the tree that best explains ``gradient`` by splitting bins."""
    total, mass = gradient.sum(), weight.sum()
    leaf = np.full(len(gradient), total / (mass + 1.0))
    if depth == 0 or len(gradient) < 2:
        return leaf
    left, under = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (under + 1.0) + (total - left) ** 2 / (mass - under + 1.0)
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= total**2 / (mass + 1.0) + 1e-9:
        return leaf
    return np.concatenate(
        [
            _tree(gradient[:cut], weight[:cut], depth - 1),
            _tree(gradient[cut:], weight[cut:], depth - 1),
        ]
    )


@dataclass
class AdditiveModel:
    """Look-up tables over binned features; ``score`` gives probabilities of label 1."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    @staticmethod
    def _binned(values: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, v, side="right") for e, v in zip(edges, values.T)]

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.base)
        for table, bins in zip(self.tables, self._binned(values, self.edges)):
            total += table[bins]
        coarse = self._binned(values, self.coarse)
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> AdditiveModel:
        """Train on rows of features and 0/1 labels; without both labels the score is constant."""
        mean = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(base=float(np.log(mean / (1 - mean))))
        if len(set(labels.tolist())) < 2:
            return model

        def cuts(bins: int) -> list[np.ndarray]:
            quantiles = np.linspace(0, 1, bins + 1)[1:-1]
            return [np.unique(np.quantile(v, quantiles)) for v in values.T]

        model.edges, model.coarse = cuts(BINS), cuts(PAIR_BINS)
        fine, coarse = cls._binned(values, model.edges), cls._binned(values, model.coarse)
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        total = np.full(len(labels), model.base)

        def residual() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(rounds):
            for bins, table in zip(fine, model.tables):
                left, weight = residual()
                step = RATE * _tree(
                    np.bincount(bins, left, len(table)), np.bincount(bins, weight, len(table))
                )
                table += step
                total += step[bins]
        # Pairs whose joint bins explain most of what single features leave.
        left, weight = residual()
        shapes = [len(e) + 1 for e in model.coarse]
        cells = {
            (a, b): coarse[a] * shapes[b] + coarse[b] for a, b in combinations(range(len(shapes)), 2)
        }

        def explained(pair: tuple[int, int]) -> float:
            size = shapes[pair[0]] * shapes[pair[1]]
            sums = np.bincount(cells[pair], left, size)
            return float((sums**2 / (np.bincount(cells[pair], weight, size) + 1.0)).sum())

        for pair in sorted(cells, key=explained, reverse=True)[:PAIRS]:
            model.pairs[pair] = np.zeros((shapes[pair[0]], shapes[pair[1]]))
        for _ in range(rounds // 4):
            for (a, b), table in model.pairs.items():
                left, weight = residual()
                sums = np.bincount(cells[a, b], left, table.size).reshape(table.shape)
                mass = np.bincount(cells[a, b], weight, table.size).reshape(table.shape)
                # A tree of two levels: the first splits one feature, the second the other.
                rows = _tree(sums.sum(1), mass.sum(1), 1)
                step = np.empty_like(table)
                for value in np.unique(rows):
                    part = rows == value
                    step[part] = RATE * _tree(sums[part].sum(0), mass[part].sum(0), 1)
                table += step
                total += step.ravel()[cells[a, b]]
        return model


def held_out() -> Column:
    """Whether a document's label is kept from training: one in four, by CRC-32 of its id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return F.coalesce(part == 2, F.lit(False))


def train(
    documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, rounds: int = ROUNDS
) -> AdditiveModel:
    """Fit the model to about ``rows`` labelled documents that are not held out.

    Rows with a null label or without a document are left out.
    """
    usable = labels.where("quality is not null").where(~held_out()).select("doc_id", "quality")
    every = max(1, -(-usable.count() // rows))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    known = documents.select("doc_id", "text").join(picked, "doc_id")
    fields = [T.StructField("features", T.ArrayType(T.DoubleType()))]
    found = map_texts(
        known, lambda: lambda texts, _: ((text_features(t),) for t in texts), fields, ("quality",)
    ).toPandas()
    if found.empty:
        return AdditiveModel()
    return AdditiveModel.fit(np.stack(found["features"]), found["quality"].to_numpy(float), rounds)


def scored(
    documents: DataFrame, model: AdditiveModel, keep: list[str], name: str = "score"
) -> DataFrame:
    """``keep`` columns of every row plus the probability that its text is of good quality."""

    def prepare():
        def measure(texts: list[bytes], _):
            values = np.array([text_features(t) for t in texts])
            return ((s,) for s in model.score(values).tolist())

        return measure

    return map_texts(documents, prepare, [T.StructField(name, T.DoubleType())], keep)


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the classifier accepts, with all their columns."""
    name = free_name(documents.columns, "quality_score")
    model = train(documents, labels)
    judged = scored(documents, model, documents.columns, name)
    return judged.where(F.col(name) >= ACCEPTED_SCORE).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents of a tables folder by a model of its ``labels``.

    Null and empty texts are scored like any other.
    """
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels"))
    return scored(documents, model, ["doc_id"]).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )
