import pytest

from adledger.llm.texts import vocabulary_path

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
PROSE = "the old river runs past seven quiet mills and a bridge of grey stone near our town"


@pytest.fixture(scope="session")
def documents(spark):
    """Invented documents with nulls, ties, repeated rows, a long text and a clashing column."""
    other = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, PROSE, "en", "a", 10, "x"),
        (2, PROSE, "en", "b", 10, "x"),
        (3, f"{PROSE}.", None, None, None, None),
        (4, None, None, "a", None, None),
        (5, "", "en", "a", 0, "x"),
        (6, other, "en", "b", 5, "x"),
        (6, other, "en", "b", 5, "x"),
        (None, f"{other} end", "de", "c", 5, "x"),
        (7, f"{PROSE}\n" * 2000, "en", "c", 5, "x"),
        (8, "  é☃ ▁\t<|endoftext|>  'S　x\r\n\x00 ", "fr", "c", 5, "x"),
    ]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def vocabulary():
    return vocabulary_path
