"""Tests for temporary config overrides and shuffle partition counts."""

from marquee.session import SHUFFLE_PARTITIONS_KEY, overridden, get_shuffle_partitions


def test_overridden_settings_are_restored_or_unset(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", "spark.sql.files.minPartitionNum": "5"}
    ):
        assert get_shuffle_partitions(spark) == 3
    assert spark.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_row_count_within_bounds(spark):
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "20000"}):
        assert (
            get_shuffle_partitions(spark, rows=10)
            == spark.sparkContext.defaultParallelism
        )
        assert get_shuffle_partitions(spark, rows=10**9) == 4000
        assert get_shuffle_partitions(spark, rows=10**12) == 20000
