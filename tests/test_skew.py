"""Joins stay exact whether hot keys are split by adaptive execution or spread explicitly."""

from pyspark.sql import functions as F

from listenlake import jobs
from listenlake.operators.skew import attach_by_spread
from tests.conftest import data_dir


def test_spread_join_equals_plain_join(spark):
    # Made-up facts: one key holds most rows, one fact has a NULL key, one key has no dimension row.
    facts = spark.createDataFrame(
        [("hot", f"2023-01-{d:02d}", i) for d in range(1, 29) for i in range(20)]
        + [("cold", "2023-01-01", 1), (None, "2023-01-02", 2), ("orphan", "2023-01-03", 3)],
        "k string, day string, v int",
    )
    dim = spark.createDataFrame([("hot", "H"), ("cold", "C")], "k string, name string")
    for how in ("inner", "left"):
        want = sorted(map(tuple, facts.join(dim, "k", how).select("k", "day", "v", "name").collect()),
                      key=lambda r: tuple(str(x) for x in r))
        got = sorted(map(tuple, attach_by_spread(facts, dim, "k", "day", how).select("k", "day", "v", "name").collect()),
                     key=lambda r: tuple(str(x) for x in r))
        assert got == want


def test_loads_equal_without_adaptive_skew_handling(spark):
    d = data_dir("odd")
    want = sorted(map(tuple, jobs.load_listens(spark, d).collect()))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        got = sorted(map(tuple, jobs.load_listens(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    assert got == want


def test_the_join_of_a_hot_listener_is_split(spark):
    # Limits as small as the test tables, and no broadcasts, as with tables of full size.
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40",
        "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "1k",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        listens = jobs.load_listens(spark, data_dir("sf0.01"))
        listens.collect()
        plan = listens._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true) [user_id" in plan
