"""Keyed tables that rewrite only what changed."""

from staysense.sources.buckets import BucketTable

SCHEMA = "id string, room string, n int"


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_only_changed_buckets_are_written(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), ["id"], buckets=8)
    rows = [(f"k{i}", None if i % 3 else "Suite", i) for i in range(100)]
    assert table.replace(spark.createDataFrame(rows, SCHEMA)) == list(range(8))
    assert table.replace(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)) == []

    new = spark.createDataFrame([("k5", 500), ("new", 7)], "id string, n int")
    assert 1 <= len(table.upsert(new)) <= 2
    assert table.upsert(new) == []
    want = [r for r in rows if r[0] != "k5"] + [("k5", None, 500), ("new", None, 7)]
    assert content(table) == sorted(want, key=str)

    # A bucket that loses all its rows is empty afterwards, not back at an older state.
    assert table.replace(spark.createDataFrame(rows[:1], SCHEMA)) and content(table) == [rows[0]]


def test_a_run_that_stopped_before_its_listing_is_passed_over(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), ["id"], buckets=2)
    table.replace(spark.createDataFrame([("a", "x", 1)], SCHEMA))
    spark.createDataFrame([("a", "y", 2, 0), ("a", "y", 2, 1)], SCHEMA + ", bucket int").write.partitionBy("bucket").parquet(f"{tmp_path}/runs/stopped")
    assert content(BucketTable(spark, str(tmp_path), ["id"], buckets=2)) == [("a", "x", 1)]
