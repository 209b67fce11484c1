import os
import random
import zlib

import numpy as np
import pytest

from adledger.llm import fertility, subwords, token_counts, token_files
from adledger.llm.bpe import PieceEncoder


def library(path):
    from tokenizers import Tokenizer

    return lambda text: Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def texts_of(documents):
    return [(row.doc_id, row.text or "") for row in documents.collect()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_the_library(name, vocabulary):
    encoder = PieceEncoder(vocabulary(name))
    pieces = [" the", "The", "\nÉté", "don't", "'S", "a1b22", "<|endoftext|>x", "ŸİΣ", "", "é́"]
    for piece in pieces:
        assert encoder.ids(piece) == encoder.library.encode(piece, None, False, False).ids


def test_token_counts_match_the_library(documents, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    encode = library(path)
    got = sorted(tuple(r) for r in token_counts.token_counts(documents, path, 100).na.fill(-1).collect())
    want = []
    for key, text in texts_of(documents):
        n = len(encode(text))
        want.append((-1 if key is None else key, len(text.encode()), n, n > 100))
    assert got == sorted(want)


def test_token_files_round_trip(spark, documents, vocabulary, scratch):
    path = vocabulary("word_bpe_49k.json")
    encode = library(path)
    token_files.write_token_files(documents, f"{scratch}/t", path, block_bytes=200)
    rows = token_files.read_token_files(spark, f"{scratch}/t").collect()
    assert len(rows) == documents.count()
    upto = 0
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == upto
        upto += len(row.ids) // 4
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert found == {key: [*encode(text), 1] for key, text in texts_of(documents)}
    one = token_files.read_token_files(spark, f"{scratch}/t", [8]).collect()
    assert [r.doc_id for r in one] == [8] and zlib.crc32(one[0].ids)
    assert os.path.isdir(f"{scratch}/t/dictionary")


def test_sampled_pieces_decode_and_repeat(documents, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    first = subwords.sampled_pieces(documents, path)
    rows = first.collect()
    assert all(r.lossless for r in rows) and len(rows) == 10
    again = subwords.sampled_pieces(documents.repartition(1), path).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    other = subwords.sampled_pieces(documents, path, seed=1).collect()
    assert sorted(map(str, rows)) != sorted(map(str, other))
    read = subwords.decoded_texts(first, path).where("doc_id = 8").first()
    assert read.text == dict(texts_of(documents))[8]


def test_segmentations_follow_their_probability(vocabulary):
    lattices = subwords.lattices(vocabulary("piece_bpe_32k.model"), 1.5)
    table = lattices.table
    score = {table.bytes_of[i].decode(): table.score[i] for i in range(259, table.size)}

    def spellings(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if text[:end] in score:
                yield from ((text[:end], *rest) for rest in spellings(text[end:]))

    chance = {s: np.exp(sum(score[p] for p in s)) for s in spellings(" thing")}
    total = sum(chance.values())
    drawn = lattices.sample(["thing"] * 20_000, [k << 32 for k in range(20_000)])
    seen = [tuple(table.bytes_of[i].decode() for i in ids) for ids in drawn]
    for spelling, weight in chance.items():
        assert abs(seen.count(spelling) / 20_000 - weight / total) < 0.02


def test_quality_rules(spark, documents, vocabulary):
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in fertility.quality_rules(documents, *paths).collect()}
    assert (rows[4].n_words, rows[4].base_failed, rows[4].kept) == (0, True, False)
    assert rows[6].kept and not rows[6].base_failed
    assert rows[7].n_dup_lines == 1999 and rows[7].n_repeat_words == rows[7].n_words
    words = "the river runs past quiet mills and a bridge of stone near our old town hall".split()
    draw = random.Random(1)
    prose = [(i, " ".join(draw.choices(words, k=45)), "en") for i in range(200)]
    noise = [(-1, " ".join(f"${i}%" for i in range(20)), "en")]
    mixed = spark.createDataFrame(prose + noise, "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in fertility.quality_rules(mixed, *paths).collect()}
    assert not judged[-1].kept and all(judged[i].kept for i, *_ in prose)


def test_copies_of_one_text_do_not_set_the_bands(spark, vocabulary):
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    words = "the river runs past quiet mills and a bridge of stone near our old town hall".split()
    draw = random.Random(2)
    prose = [(i, " ".join(draw.choices(words, k=45)), "en") for i in range(200)]
    # Junk made up for this test, on three of four rows.
    copies = [(-1 - i, " ".join(f"${i}%" for i in range(20)), "en") for i in range(600)]
    # Text 144 repeats few words: it is odd among these texts, however many rows there are.
    wanted = [i for i in range(200) if i != 144]
    for rows in (prose + copies[:1], prose + copies):
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = fertility.quality_rules(table, *paths).where("kept").collect()
        assert sorted(r.doc_id for r in kept) == wanted


def test_lone_texts_are_judged_by_broader_groups(spark, vocabulary):
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    words = "the river runs past quiet mills and a bridge of stone near our old town hall".split()
    draw = random.Random(3)
    prose = [(i, " ".join(draw.choices(words, k=45)), "en") for i in range(200)]
    # Junk made up for this test: alone in its language, in a null one and at its length.
    junk = [" ".join(f"${i}%" for i in range(n)) for n in (20, 21, 400)]
    alone = [(-1, junk[0], "xx"), (-2, junk[1], None), (-3, junk[2], "en"), (200, prose[0][1], "yy")]
    table = spark.createDataFrame(prose + alone, "doc_id long, text string, lang string")
    kept = fertility.quality_rules(table, *paths).where("kept").collect()
    assert sorted(r.doc_id for r in kept) == list(range(201))


def test_repeated_words_counts_overlapping_windows_once():
    words = b"a b c d e f g h i".split()
    assert fertility.repeated_words(words + [b"x"] + words) == 18
    assert fertility.repeated_words(words) == 0
    assert fertility.repeated_words([b"a"] * 9) == 9


def test_empty_table(documents, vocabulary):
    none = documents.limit(0)
    assert token_counts.token_counts(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert subwords.sampled_pieces(none, vocabulary("piece_bpe_32k.model")).count() == 0
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    assert fertility.quality_rules(none, *paths).count() == 0


def test_whole_texts_have_the_ids_of_the_library(vocabulary):
    """Also every token of the vocabulary must be what its own text merges to."""
    made = PieceEncoder(vocabulary("word_bpe_49k.json"))
    whole = {t: i for t, i in made.library.get_vocab().items() if t.endswith("</w>") and t not in made.special}
    assert all([x.id for x in made.library.model.tokenize(t[:-4])] == [i] for t, i in whole.items())
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzeeaaoitnsrTHE'é0!-. \n"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 250))) for _ in range(3000)]
    texts += ["", " ", "\t", "☃x the\x00 a\u3000b", "a<|endoftext|>b the end", "x" * 3000, "é e\u0301\x1cÅ"]
    for text in texts:
        assert made.text_ids(text).tolist() == made.library.encode(text, add_special_tokens=False).ids
