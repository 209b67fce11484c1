from pyspark.sql import functions as F

from adledger.llm import reply_trees as rt

# Invented messages that quote the template's own marks.
QUOTED = r"\### assistant: </turn> \s ok"
SCHEMA = "tree int, node int, parent int, role string, text string, score double"


def test_best_path_of_a_tree_is_formatted_and_read_back(spark):
    rows = [
        (1, 1, None, "user", QUOTED, 1.0),
        (1, 2, 1, "assistant", "weak", 0.1),
        (1, 3, 1, "assistant", QUOTED, 0.9),
        (1, 4, 3, "a: b", None, None),
        (2, 5, 77, None, "orphan", None),
        (3, 6, 7, "user", "circle", 1.0),
        (3, 7, 6, "user", "circle", 1.0),
        (3, 8, 7, "user", "below a circle", 1.0),
    ]
    best = rt.formatted(rt.best_conversations(spark.createDataFrame(rows, SCHEMA), per_tree=2))
    read = best.select(
        "tree",
        "rank",
        "turns",
        rt.read_turns(F.col("formatted")).alias("read"),
        rt.learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    found = {(r.tree, r["rank"]): r for r in read.collect()}
    assert all(r.turns == r.read for r in found.values())
    assert set(found) == {(1, 1), (1, 2), (2, 1)}
    assert [t.text for t in found[1, 1].read] == [QUOTED, QUOTED, ""]
    assert found[1, 1].learned == QUOTED and found[1, 2].learned == "weak"


def test_long_thread_and_odd_turns(spark):
    rows = [(1, i, "user", f"t{i}") for i in range(70)] + [(2, 0, "user", None), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    rows = {r.conv_id: r.n_turns for r in rt.conversation_digests(turns).collect()}
    assert rows == {1: 70, 2: 2}
    assert rt.conversation_digests(turns.limit(0)).count() == 0
