"""Repeated passages against a plain count of all strings of the length."""

import hashlib
import random
from collections import Counter

import pytest

from adledger.llm import repeated_passages as passages
from adledger.llm import suffixes

COLUMNS = "doc_id bigint, text string, id int, core string"


def _plain(texts, length):
    """(bytes removed, spans, remaining bytes) of each text."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def _texts(draw):
    """Invented texts: shared passages in new surroundings, copies, runs, null and empty ones."""
    words = ["mill", "river", "stone", "é", "☃", "town", "bridge", "a", "\n"]

    def prose(count):
        return " ".join(draw.choices(words, k=count))

    notice, part = prose(40), prose(14)
    texts = [f"{prose(9)} {notice} {prose(draw.randint(0, 30))}" for _ in range(60)]
    texts += [f"{prose(draw.randint(1, 9))}{part}{prose(draw.randint(1, 9))}" for _ in range(60)]
    return [*texts, texts[0], texts[0], None, None, "", "x" * 300, "ab" * 150, notice[:59], f"{prose(50)}\n" * 4]


@pytest.mark.parametrize("crowd", [10_000, 3])
def test_removes_what_a_plain_count_finds(spark, monkeypatch, crowd):
    texts = _texts(random.Random(crowd))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(passages, "ANCHOR_BYTES", 12)
    found = {bytes(r.text): r for r in passages.without_repeats(documents, 60, crowd).collect()}
    data = [(t or "").encode() for t in texts]
    assert len(found) == len(set(data))
    for text, (removed, spans, kept) in zip(data, _plain(data, 60)):
        row = found[text]
        assert (len(text) - len(row.kept), len(row.spans), bytes(row.kept)) == (removed, spans, kept)


@pytest.mark.parametrize("packed_bits", [63, 0])
def test_windows_of_one_block(monkeypatch, packed_bits):
    monkeypatch.setattr(suffixes, "PACKED_BITS", packed_bits)
    draw = random.Random(1)
    for letters in [b"a", b"ab", b"abc", bytes(range(250))] * 50:
        pieces = list({bytes(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(6)})
        copies, length = [draw.choice([1, 1, 2]) for _ in pieces], draw.randint(1, 20)
        count = Counter()
        for piece, n in zip(pieces, copies):
            for i in range(len(piece) - length + 1):
                count[piece[i : i + length]] += n
        for piece, found in zip(pieces, suffixes.repeated_windows(pieces, copies, length)):
            windows = range(len(piece) - length + 1)
            assert found.tolist() == [count[piece[i : i + length]] > 1 for i in windows]


def test_long_texts_are_read_in_segments(monkeypatch):
    monkeypatch.setattr(passages, "SEGMENT_BYTES", 500)
    text = random.Random(2).randbytes(5000)
    covered = [
        (start, count)
        for _, _, at, windows, _ in passages.Anchors(60, 20).text(text)
        for start, count in zip(at.tolist(), windows.tolist())
    ]
    assert [w for start, count in covered for w in range(start, start + count)] == list(range(4941))


def test_digests_of_documents(spark, scratch):
    same = "the mill by the river " * 30
    rows = [(1, f"one {same}", 1, "x"), (2, f"two {same}", 1, "x"), (2, None, 1, "x"), (None, "", 1, "x")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(r) for r in passages.document_repeats(spark, scratch).collect()}
    data = [(r[1] or "").encode() for r in rows]
    assert found == {
        (row[0], len(text), removed, spans, hashlib.sha256(kept).hexdigest())
        for row, text, (removed, spans, kept) in zip(rows, data, _plain(data, 400))
    }
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/none/documents.parquet")
    assert passages.document_repeats(spark, f"{scratch}/none").collect() == []
