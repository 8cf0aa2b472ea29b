"""Report operators applied to non-catalogue tables such as orders, events and documents."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.pairs import count_cooccurrences
from marquee.operators.ranking import best_per_key, top_per_group
from marquee.operators.statistics import group_profile
from marquee.operators.terms import top_terms
from marquee.sources.tables import read_table


def query_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders shared by each pair of suppliers."""
    return count_cooccurrences(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_suppkey"
    )


def query_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words across all documents."""
    return top_terms(read_table(spark, data_dir, "documents", spread=True), "text")


def query_top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most expensive parts of each type."""
    price = F.col("p_retailprice")
    parts = read_table(spark, data_dir, "part").filter(
        price.isNotNull() & ~F.isnan(price)
    )
    ranked = top_per_group(parts, ["p_type"], [price.desc(), "p_partkey"], 10)
    return ranked.select("p_type", "rank", "p_partkey", price)


def query_best_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-value event for each user and event type."""
    keys = ["user_id", "event_type"]
    events = read_table(spark, data_dir, "events").select(
        *keys, "event_id", "value", "ts", "props"
    )
    order = [
        F.desc_nulls_last("value"),
        *map(F.asc_nulls_last, ["event_id", "ts", "props"]),
    ]
    return best_per_key(events, keys, order)


def query_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order price statistics by status and year, for groups of more than five orders."""
    price = F.col("o_totalprice")
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(F.abs(price) < math.inf)
        .select(
            "o_orderstatus", F.year("o_orderdate").alias("year"), price.alias("price")
        )
    )
    measures = {
        "avg_price": ("avg", "price"),
        "stddev_price": ("stddev", "price"),
        "min_price": ("min", "price"),
        "max_price": ("max", "price"),
        "price_range": ("range", "price"),
        "total_price": ("sum", "price"),
    }
    return group_profile(orders, ["o_orderstatus", "year"], measures, min_rows=6)
