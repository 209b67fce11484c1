"""Results that are cached to be measured."""

from adledger.session import COMPILED_METHOD_BYTES, measured


def test_a_measured_plan_keeps_the_settings_it_is_compiled_with(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    cached = measured(spark.range(5).selectExpr("id", "id * 2 as twice"))
    try:
        plan = cached._jdf.queryExecution().withCachedData().cacheBuilder().cachedPlan()
        assert plan.conf().hugeMethodLimit() == COMPILED_METHOD_BYTES
        assert spark.conf.get(limit) == before
        assert sorted(cached.collect()) == [(n, 2 * n) for n in range(5)]
    finally:
        cached.unpersist()
