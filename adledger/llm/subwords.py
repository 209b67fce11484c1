"""Sampled subword segmentations that can be repeated and decoded without loss.

A text splits into units (spaces with the word after them) that no piece spans.  Each unit has a lattice of the pieces
that can spell it.  Filtering forward gives every lattice node the probability of
its incoming pieces; sampling backward from the unit's end with random numbers
seeded by the row's key draws one segmentation in proportion to its probability.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adledger.llm.texts import free_name, map_texts, vocabulary_path
from adledger.sources.landing import read_table

SHARPNESS = 1.5
# Lattice edges a worker remembers; later units are forgotten after their slice of texts.
REMEMBERED_EDGES = 3_000_000
CHARACTER = 1 << 21


def units_of(text: str) -> list[str]:
    """``text`` after one leading space, cut before every run of spaces."""
    if not text:
        return []
    if text[0] == " " or "  " in text or text[-1] == " ":
        return re.findall(" *[^ ]+| +", " " + text)
    return [" " + word for word in text.split(" ")]


class PieceTable:
    """A sentencepiece vocabulary as a trie of code points, with a score per piece."""

    def __init__(self, path: str, sharpness: float):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = len(pieces)
        self.bytes_of = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int32)
        self.score = np.zeros(self.size)
        steps: dict[int, int] = {}
        ends = {}
        for i in range(self.size):
            name = pieces.id_to_piece(i)
            # Merge order stands in for frequency, which falls off as one over rank.
            self.score[i] = -sharpness * math.log(2 - min(0.0, pieces.get_score(i)))
            if pieces.is_byte(i):
                value = int(name[3:5], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                text = name.replace("▁", " ")
                self.bytes_of[i] = text.encode()
                state = 0
                for letter in text:
                    state = steps.setdefault(state * CHARACTER + ord(letter), len(steps) + 1)
                ends[state] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[s] for s in self.steps.tolist()], np.int64)
        self.piece_at = np.full(len(steps) + 1, -1, np.int64)
        self.piece_at[list(ends)] = list(ends.values())
        self.fallback_score = -sharpness * math.log(self.size)

    def spellings(self, letters: np.ndarray, left: np.ndarray):
        """(start, length, piece) of every piece found in the letters of some units.

        ``left`` is how many letters the unit has from each position on.  A letter
        outside the vocabulary is spelled by its bytes: piece ``size`` + code point.
        """
        start, state, found = np.arange(len(letters)), np.zeros(len(letters), np.int64), []
        length = 0
        while len(start):
            step = state * CHARACTER + letters[start + length]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            length += 1
            piece = np.where(known, self.piece_at[self.next[at]], -1)
            if length == 1:
                piece = np.where(piece < 0, self.size + letters, piece)
            hit = piece >= 0
            found.append((start[hit], np.full(int(hit.sum()), length), piece[hit]))
            on = known & (left[start] > length)
            start, state = start[on], self.next[at[on]]
        return [np.concatenate(part) for part in zip(*found)]


class Lattices:
    """The lattices of all units seen by a worker, side by side in flat arrays.

    A node is a position in a unit.  Its incoming edges are one run of the arrays,
    likeliest first, with running probabilities up to 1; ``before`` is an edge's
    other node, -1 at the unit's start.
    """

    def __init__(self, path: str, sharpness: float):
        self.table = PieceTable(path, sharpness)
        self.ends: dict[str, int] = {}
        self.first = np.empty(0, np.int64)
        self.running, self.piece = np.empty(0), np.empty(0, np.int64)
        self.before = np.empty(0, np.int64)

    def add(self, units: list[str]) -> None:
        """Build the lattices of new units together, filtering forward by position."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        letters = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.int64)
        last = np.cumsum(lengths) - 1
        begin = np.repeat(last + 1 - lengths, lengths)
        place = np.arange(len(letters)) - begin
        start, length, piece = self.table.spellings(letters, np.repeat(lengths, lengths) - place)
        to = start + length - 1
        order = np.lexsort((to, place[to]))
        start, to, piece = start[order], to[order], piece[order]
        score = np.where(
            piece < self.table.size,
            self.table.score[np.minimum(piece, self.table.size - 1)],
            self.table.fallback_score,
        )
        before = np.where(place[start] > 0, start - 1, -1)
        total = np.zeros(len(letters) + 1)  # the last one stands for a unit's start
        weight = np.empty(len(to))
        column = np.searchsorted(place[to], np.arange(int(lengths.max()) + 1))
        for a, b in zip(column[:-1].tolist(), column[1:].tolist()):
            paths = total[before[a:b]] + score[a:b]
            heads = np.flatnonzero(np.diff(to[a:b], prepend=-1))
            top = np.maximum.reduceat(paths, heads)
            runs = np.diff(np.append(heads, b - a))
            mass = np.add.reduceat(np.exp(paths - np.repeat(top, runs)), heads)
            total[to[a:b][heads]] = top + np.log(mass)
            weight[a:b] = np.exp(paths - total[to[a:b]])
        order = np.lexsort((-weight, to))
        to, weight = to[order], weight[order]
        heads = np.flatnonzero(np.diff(to, prepend=-1))
        upto = np.cumsum(weight)
        running = upto - np.repeat(upto[heads] - weight[heads], np.diff(np.append(heads, len(to))))
        running[np.append(heads[1:], len(to)) - 1] = 2.0  # no draw gets past the last edge
        nodes, edges = len(self.first), len(self.piece)
        before = before[order]
        self.ends.update(zip(units, (last + nodes).tolist()))
        self.first = np.concatenate([self.first, heads + edges])
        self.running = np.concatenate([self.running, running])
        self.piece = np.concatenate([self.piece, piece[order]])
        self.before = np.concatenate([self.before, np.where(before < 0, -1, before + nodes)])

    def sample(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """One segmentation of each text, drawn backward with numbers from its seed."""
        units = [units_of(text) for text in texts]
        old = len(self.ends), len(self.first), len(self.piece)
        new = list(dict.fromkeys(u for us in units for u in us if u not in self.ends))
        if new:
            self.add(new)
        counts = np.fromiter(map(len, units), np.int64, len(units))
        every = int(counts.sum())
        at = np.fromiter((self.ends[u] for us in units for u in us), np.int64, every)
        within = np.arange(every) - np.repeat(np.cumsum(counts) - counts, counts)
        key = _mixed(np.repeat(np.array(seeds, np.uint64), counts) + within.astype(np.uint64))
        unit, steps, lengths = np.arange(every), [], np.zeros(every, np.int64)
        while len(at):
            key = _mixed(key)
            draw = (key >> np.uint64(11)) * 2.0**-53
            edge = self.first[at]
            later = np.flatnonzero(draw >= self.running[edge])
            while len(later):
                edge[later] += 1
                later = later[draw[later] >= self.running[edge[later]]]
            steps.append((unit, self.piece[edge]))
            lengths[unit] += 1
            at = self.before[edge]
            on = at >= 0
            at, unit, key = at[on], unit[on], key[on]
        upto = np.cumsum(lengths)
        ids = np.empty(int(lengths.sum()), np.int64)
        for back, (unit, found) in enumerate(steps):
            ids[upto[unit] - 1 - back] = found
        if len(self.piece) > REMEMBERED_EDGES:
            while len(self.ends) > old[0]:
                self.ends.popitem()
            self.first = self.first[: old[1]]
            for name in ("running", "piece", "before"):
                setattr(self, name, getattr(self, name)[: old[2]])
        bounds = np.append(0, upto)[np.cumsum(counts)[:-1]]
        return [self.spelled(part) for part in np.split(ids, bounds)]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with letters outside the vocabulary replaced by their byte pieces."""
        rare = np.flatnonzero(ids >= self.table.size)
        if not len(rare):
            return ids.astype(np.int32)
        parts, done = [], 0
        for i in rare.tolist():
            letter = chr(ids[i] - self.table.size).encode()
            parts += [ids[done:i], self.table.byte_ids[list(letter)]]
            done = i + 1
        return np.concatenate([*parts, ids[done:]]).astype(np.int32)

    def decode(self, ids) -> bytes:
        """The UTF-8 bytes that the pieces spell, without the leading space."""
        return b"".join(map(self.table.bytes_of.__getitem__, ids))[1:]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from counters (the splitmix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def lattices(path: str, sharpness: float) -> Lattices:
    """The worker's lattices for one vocabulary file."""
    return Lattices(path, sharpness)


def sampled_pieces(
    documents: DataFrame, path: str, seed: int = 0, sharpness: float = SHARPNESS
) -> DataFrame:
    """doc_id, sampled piece ids, their number, and whether decoding gives the text back.

    The draw depends on ``seed``, doc_id and the text alone, not on how rows are
    spread, so reruns and retried tasks agree; another seed gives another
    segmentation for the next epoch.  Null and empty texts have no pieces.  Higher
    ``sharpness`` favours frequent pieces.  Repeated rows get the same pieces.
    """

    def prepare():
        table = lattices(path, sharpness)

        def measure(texts: list[bytes], keys: list):
            seeds = [zlib.crc32(f"{seed}:{k}".encode()) << 32 for k in keys]
            drawn = table.sample([t.decode("utf-8", "replace") for t in texts], seeds)
            for text, ids in zip(texts, drawn):
                yield ids, len(ids), table.decode(ids.tolist()) == text

        return measure

    columns = [
        T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_pieces", T.LongType()),
        T.StructField("lossless", T.BooleanType()),
    ]
    return map_texts(documents, prepare, columns)


def decoded_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (with a ``piece_ids`` column) plus the text those pieces spell."""
    name = free_name(encoded.columns, "text")
    schema = T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())])

    def run(frames):
        table = lattices(path, SHARPNESS)
        for frame in frames:
            texts = [table.decode(() if ids is None else ids) for ids in frame["piece_ids"]]
            yield frame.assign(**{name: [t.decode("utf-8", "replace") for t in texts]})

    return encoded.mapInPandas(run, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sampled segmentation of every document of a tables folder."""
    return sampled_pieces(
        read_table(spark, tables_dir, "documents"), vocabulary_path("piece_bpe_32k.model")
    )
