from pyspark.sql import functions as F

from ordertide.functions.running import rank_rows, running_sum


def test_running_sum_matches_a_brute_force_prefix_sum(spark):
    rows = [(i, (i * 7919) % 13 - 4) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = {r["k"]: r["total"] for r in running_sum(df, ["k"], "v", "total", partitions=7).collect()}
    acc = 0
    for k, v in rows:
        acc += v
        assert got[k] == acc
    before = {r["k"]: r["b"] for r in running_sum(df, ["k"], "v", "b", partitions=3, inclusive=False).collect()}
    assert before[1] == 0 and before[2000] == acc - rows[-1][1]


def test_rank_rows_gives_distinct_ranks_with_ties_broken_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "name string, n long")
    ranked = rank_rows(df, [F.desc("n"), F.asc("name")])
    assert [(r["name"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [("c", 1), ("a", 2), ("b", 3), ("d", 4)]


def test_running_sum_is_exact_when_range_boundaries_are_sampled(spark):
    # Many more rows than range partitioning samples, so two cuts would differ.
    df = spark.range(300_000).select("id", (F.col("id") % 7).alias("v")).repartition(16)
    totals = running_sum(df, ["id"], "v", "total", partitions=40)
    # Whole weeks of 0..6 sum to 21; the rest is a triangle number.
    expected = F.expr("21 * (id div 7) + v * (v + 1) / 2")
    assert totals.where(F.col("total") != expected).count() == 0


def test_ranks_of_very_many_groups_are_distinct(spark):
    df = spark.range(30_000).select(F.concat(F.lit("p"), "id").alias("name"), (F.col("id") % 50).alias("n")).repartition(9)
    ranks = rank_rows(df, [F.desc("n"), F.asc("name")]).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (30_000, 1, 30_000)
