import random
import re

import numpy as np

from adledger.llm import exact_dedup, mixing, personal_data, quality_model, simhash
from adledger.llm.links import linked_groups


def test_duplicate_groups(documents):
    rows = {r.doc_id: r for r in exact_dedup.duplicate_groups(documents, 2).collect()}
    assert (rows[1].keep_id, rows[1].group_size, rows[1].kept) == (2, 2, False)
    assert (rows[4].keep_id, rows[4].group_size) == (5, 2)  # null counts as empty
    assert (rows[6].keep_id, rows[6].group_size, rows[6].kept) == (6, 2, True)
    assert rows[None].kept and rows[3].kept
    kept = exact_dedup.without_exact_duplicates(documents, 2)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8]


def test_directory_doubles_until_buckets_fit(spark):
    slots = spark.range(1000).selectExpr("cast(id % 16 * 1024 as int) as slot")
    rows = exact_dedup.bucket_directory(slots, 130).collect()
    assert len(rows) == 16 and len({r.bucket for r in rows}) == 8


def test_linked_groups_follow_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95)]
    rows = {r.node: r.root for r in linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert rows == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}


def test_close_fingerprints_match_brute_force(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values)[:8]:  # families of near values, some in crowded blocks
        values |= {value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(25)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[i + 1 :]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    want = {v: find(v) for v in signed if any(find(w) == find(v) for w in signed if w != v)}
    prints = spark.createDataFrame([(v,) for v in signed], "value long")
    for compared in (2, 64):
        links = simhash.close_fingerprints(prints, compared)
        assert {r.node: r.root for r in linked_groups(links).collect()} == want


def test_near_duplicates(documents):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert rows[1].component_id == rows[2].component_id == 1
    assert rows[4].fingerprint == "0" * 16 and rows[5].component_id == 4
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {1, 4, 7} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (2, 5)").isEmpty()


def test_mix_comes_near_its_targets(spark, documents):
    rows = [(i, "w " * (1 + i % 9), "abc"[0 if i < 900 else 1 + i % 2]) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(frame).join(frame.select("doc_id", "source"), "doc_id").toPandas()
    for _, part in plan.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 9
        assert part.source_size.iloc[0] == part["size"].sum()
    assert (plan.taken <= 3 * plan["size"]).all()
    assert abs(plan.groupby("source").target.first().sum() - plan["size"].sum()) < 1e-6
    copies = mixing.mixed(frame).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    wanted = (plan.set_index("doc_id").taken / plan.set_index("doc_id")["size"]).astype(int)
    assert copies.to_dict() == wanted[wanted > 0].to_dict()
    assert mixing.mix_plan(documents).count() == 10
    assert mixing.mixed(documents).columns == documents.columns
    assert mixing.mix_plan(documents.limit(0)).count() == 0


def test_documents_are_drawn_as_often_as_their_inclusion_says(spark):
    rows = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 20 < 10, null, 'b') as source", "cast(pow(2, id % 10) as long) as size")
    frame = rows.selectExpr("doc_id", "source", "repeat('w ', cast(size as int)) as text")
    for seed in (1, 2):
        plan = mixing.mix_plan(frame, seed).toPandas()
        for _, part in plan.groupby("target"):
            copies = part.target.iloc[0] // part.source_size.iloc[0]
            extra = part.taken / part["size"] - copies
            missing = part.target.iloc[0] - copies * part.source_size.iloc[0]
            assert set(extra) == {0, 1}
            assert abs((part.inclusion * part["size"]).sum() - missing) < 1e-6 * missing
            by_size = part.assign(extra=extra).groupby("size")[["extra", "inclusion"]].mean()
            assert by_size.inclusion.is_monotonic_increasing and by_size.inclusion.nunique() == len(by_size)
            assert (by_size.extra - by_size.inclusion).abs().max() < 0.06


def test_patterns_match_plain_regular_expressions():
    naive = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(4)
    for _ in range(5000):
        text = "".join(draw.choices("@@..a-+ 0123()x%\n", k=25))
        want = [
            (*m.span(), kind)
            for kind, pattern in naive.items()
            for m in re.finditer(pattern, text)
            if kind == "email" or 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15
        ]
        found = personal_data.pattern_spans(text)
        assert [s for s in found if s[2] in naive] == want


def test_tagger_finds_numbers_by_context(spark):
    # Invented numbers in sentences that training has not seen.
    text = "Please call me at (303) 555-0199 or write; her ssn 123-45-6789 was filed on 2023-11-30."
    frame = spark.createDataFrame([(1, text), (2, None), (3, "a@b.co 10.0.0.1, 4111 1111 1111 1111")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data(frame).collect()}
    found = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in rows[1].spans.split(","))]
    assert found == [("contact", "(303) 555-0199"), ("identity", "123-45-6789")]
    assert rows[2].spans == "" and rows[3].spans == "email:0:6,ip:7:15,card:17:36"


def test_tagger_finds_numbers_with_spaced_dashes():
    # Invented numbers in sentences that training has not seen.
    text = "Please call me at (303) 555 - 0199 or write; her ssn 123 - 45 - 6789 was filed, pages 10 - 12."
    found = personal_data.train_tagger().spans([text])[0]
    wanted = [("(303) 555 - 0199", "contact"), ("123 - 45 - 6789", "identity")]
    assert [(text[a:b], kind) for a, b, kind in found] == wanted


def test_classifier_learns_shares_and_pairs():
    draw = np.random.default_rng(5)
    values = draw.random((4000, 4))
    labels = ((values[:, 0] > 0.5) != (values[:, 1] > 0.5)).astype(float)
    model = quality_model.AdditiveModel.fit(values[:3000], labels[:3000])
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert quality_model.AdditiveModel().score(np.empty((0, 4))).size == 0


def test_classifier_on_documents(spark, documents):
    good = [(i, f"a calm text about river {i} and its many small boats at dawn", 1) for i in range(100)]
    bad = [(100 + i, f"BUY!! NOW!! {i}$$ ||| CHEAP!!", 0) for i in range(100)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    kept = quality_model.accepted_documents(table, table.select("doc_id", "quality"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100))
    none = quality_model.train(documents.limit(0), table.select("doc_id", "quality"))
    assert quality_model.scored(documents, none, documents.columns, "chance").count() == 10
