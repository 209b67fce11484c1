"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words.  A source that must grow takes whole copies of
every document first; the rest of its share is a sample.  Longer documents are likelier
to be in it: inclusion odds grow with the number of binary digits of a document's words,
scaled so that the expected words are those missing.  Documents are ranked by their random
odds over their inclusion odds (Pareto order sampling), and the sample is the front of that
order, cut where its words come nearest to what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.texts import WORD_PATTERN, free_name, stored
from adledger.sources.landing import read_table

MOST_COPIES = 3
SEED = 20
# Steps of the rank by which a source's words are summed before its cut is
# looked for inside one step.
STEPS = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): each source's share of all words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ...  A target stops at
    three times its source's words; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limited = totals.select(
        "source",
        "source_size",
        ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"),
        (MOST_COPIES * F.col("source_size")).alias("most"),
    )
    # Sources reach their limit in order of limit over weight.  A source that does not
    # gets its weight's part of what those before it leave.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(Window.partitionBy())
    level = (everything - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(
        after
    )
    levelled = limited.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") <= F.col("most")
    )
    common = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(
        Window.partitionBy()
    )["level"]
    return levelled.select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), common * F.col("weight")).alias("target"),
    )


def random_number(doc_id: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the document and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + 0.5) / float(1 << 52)


def length_weight(size: Column) -> Column:
    """What a document's inclusion odds are proportional to: the binary digits of its words."""
    return F.length(F.bin(size)).cast("double")


def pareto_rank(random: Column, odds: Column) -> Column:
    """Random odds over inclusion odds; the lowest ranks are taken first."""
    return random / (1 - random) / odds


def odds_scale(classes: Column, missing: Column) -> Column:
    """The factor of the length weights that makes a sample's expected words ``missing``.

    ``classes`` holds the words of a source by length weight, some 60 entries at most.  The
    factor's logarithm is found by halving a range.
    """

    def expected(log: Column) -> Column:
        def add(total: Column, part: Column) -> Column:
            odds = F.exp(log) * part["weight"]
            return total + part["words"] * odds / (1 + odds)

        return F.aggregate(classes, F.lit(0.0), add)

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        few = expected(middle) < missing
        return F.struct(
            F.when(few, middle).otherwise(bounds["low"]).alias("low"),
            F.when(few, bounds["high"]).otherwise(middle).alias("high"),
        )

    widest = F.struct(F.lit(-50.0).alias("low"), F.lit(50.0).alias("high"))
    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(50)), widest, halve)["low"])


def sampling_plan(sizes: DataFrame, seed: int = SEED) -> DataFrame:
    """Per source (``of``): its words and target, whole copies for all, and the cut.

    A document is taken ``copies`` times, and once more if its rank is at most ``cut``.
    ``sizes`` has doc_id, source and size (words).  A source's words are summed in steps of
    the rank, and only the step with the cut is sorted.
    """
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    copies = F.floor(ratio + 1e-9)
    by_length = (
        sizes.groupBy("source", length_weight(F.col("size")).alias("weight"))
        .agg(F.sum("size").cast("double").alias("words"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.collect_list(F.struct("weight", "words")).alias("classes"))
    )
    targets = source_targets(sizes).select(
        "*",
        copies.alias("copies"),
        (F.col("target") - copies * F.col("source_size")).alias("missing"),
        (ratio > copies).alias("sampled"),
    )
    scale = F.when(F.col("sampled"), odds_scale(F.col("classes"), F.col("missing")))
    plan = stored(
        targets.join(by_length, F.col("source").eqNullSafe(F.col("of"))).select(
            "of", "source_size", "target", "copies", "missing", scale.alias("scale")
        ),
        "source-targets",
    )
    rank = pareto_rank(random_number(F.col("doc_id"), seed), F.col("scale") * length_weight(F.col("size")))
    drawn = (
        sizes.join(plan.where("scale is not null"), F.col("source").eqNullSafe(F.col("of")))
        .select("of", "size", "missing", rank.alias("rank"))
        .withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS))
    )
    steps = drawn.groupBy("of", "missing", "step").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("step"))
    crossed = (
        steps.withColumn("before", upto - F.col("words"))
        .where(F.col("before") < F.col("missing"))
        .where(F.col("before") + F.col("words") >= F.col("missing"))
        .select(F.col("of").alias("crossed"), "before", F.col("step").alias("at"))
    )
    inside = drawn.join(
        crossed, F.col("of").eqNullSafe(F.col("crossed")) & (F.col("step") == F.col("at"))
    )
    ahead = Window.partitionBy("of").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    off = F.abs(F.col("before") + F.sum("size").over(ahead) - F.col("missing"))
    # The cut is the rank whose words come nearest, or the start of the step.
    start = F.col("at") / (STEPS - F.col("at"))
    cuts = (
        inside.withColumn("off", off)
        .groupBy(F.col("of").alias("cut_of"))
        .agg(
            F.min(F.struct("off", "rank")).alias("nearest"),
            F.min(
                F.struct((F.col("missing") - F.col("before")).alias("off"), start.alias("rank"))
            ).alias("none"),
        )
        .select("cut_of", F.least("nearest", "none")["rank"].alias("cut"))
    )
    joined = plan.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of")
    return stored(joined, "sampling-plan")


def copies_taken(doc_id: Column, size: Column, plan: Column, seed: int = SEED) -> Column:
    """How often the mix takes a document of ``size`` words, by its source's ``plan``."""
    rank = pareto_rank(random_number(doc_id, seed), plan["scale"] * length_weight(size))
    extra = F.coalesce(rank <= plan["cut"], F.lit(False))
    return F.least(plan["copies"] + extra.cast("int"), F.lit(MOST_COPIES)).cast("int")


def _planned(documents: DataFrame, sizes: DataFrame, name: str, seed: int) -> DataFrame:
    """``documents`` with their source's sampling plan as one column called ``name``."""
    plan = sampling_plan(sizes, seed).select(F.struct("*").alias(name))
    return documents.join(plan, documents["source"].eqNullSafe(plan[name]["of"]))


def word_count(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every row."""
    sizes = documents.select("doc_id", "source", word_count(documents["text"]).alias("size"))
    return stored(sizes, "sizes")


def mix_plan(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, size, source_size, target, the words taken and ``inclusion`` of every document.

    ``inclusion`` is the probability of one copy beyond those that all documents of the
    source get; users of the mix can weigh documents by it.
    Rows that share a doc_id are drawn together.  With no words at all nothing is taken.
    """
    sizes = word_sizes(documents)
    taken = copies_taken(F.col("doc_id"), F.col("size"), F.col("plan"), seed) * F.col("size")
    odds = F.col("plan.scale") * length_weight(F.col("size"))
    inclusion = F.coalesce(odds / (1 + odds), F.lit(0.0))
    return _planned(sizes, sizes, "plan", seed).select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        taken.cast("long").alias("taken"),
        inclusion.alias("inclusion"),
    )


def mixed(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """``documents`` with each row repeated as often as the mix takes it, perhaps never."""
    name = free_name(documents.columns, "mix")
    planned = _planned(documents, word_sizes(documents), name, seed)
    taken = copies_taken(planned["doc_id"], word_count(planned["text"]), planned[name], seed)
    copies = F.array_repeat(F.lit(0), taken)
    return planned.withColumn(name, F.explode(copies)).drop(name)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents of a tables folder."""
    return mix_plan(read_table(spark, tables_dir, "documents"))
