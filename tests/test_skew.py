"""Tests for skew handling and scalability with broadcast joins and AQE skew handling disabled."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.joins import skew_aware_join
from marquee.operators.positions import add_global_index
from marquee.session import overridden
from marquee.sources.stored import VersionedTable
from tests.comparison import assert_same_rows, collect_rows
from tests.task_log import logged_tasks

NUM_PEOPLE = 40_000

NO_SKEW_MITIGATION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def unaided(spark):
    with overridden(spark, NO_SKEW_MITIGATION_SETTINGS):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_standard_join(spark, how):
    key_expr = "CASE WHEN id < 12000 THEN id % 2 WHEN id > 12005 THEN id % 9 END AS key"
    skewed_df = spark.range(12_100).selectExpr(key_expr, "id")
    lookup_df = spark.range(1, 9).selectExpr("nullif(id % 5, 0) AS key", "id AS value")
    expected = collect_rows(skewed_df.join(lookup_df, "key", how))
    assert_same_rows(
        collect_rows(skew_aware_join(skewed_df, lookup_df, "key", how)), expected
    )


def test_global_index_is_contiguous_across_partitions(spark):
    indexed_df, row_count = add_global_index(spark.range(999), [F.desc("id")])
    assert row_count == 999 and sorted(collect_rows(indexed_df)) == [
        (n, 998 - n) for n in range(999)
    ]


def test_small_lookup_avoids_full_table_scan(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "table"), "key long, value long", ["key"], ["key"]
    )
    table.replace(spark.range(1_000_000).selectExpr("id AS key", "id AS value"))
    table.upsert(spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value"))
    with logged_tasks(spark, tmp_path) as log:
        actual = collect_rows(
            table.lookup(spark.range(1, 4).selectExpr("int(id) AS key"))
        )
    assert sorted(actual) == [(1, 1), (2, -2), (3, 3)]
    assert log.scanned < 100_000
