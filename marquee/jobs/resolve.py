"""Entity resolution: build a master table of works across spelling, year and type variants.

An *entry* is a distinct title, type and year. Entries match if their titles are nearly identical
and their casts overlap, which separates unrelated works with the same title. A work is a connected
component of the match graph.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import normalize_text
from marquee.graph.components import connected_components
from marquee.graph.network import Network
from marquee.operators.edits import find_one_edit_pairs
from marquee.operators.joins import (
    find_hot_keys_from_counts,
    skew_aware_join,
    salted_join,
)
from marquee.operators.pairs import tiled_join
from marquee.operators.positions import add_global_index
from marquee.operators.ranking import best_per_key
from marquee.plans.listings import explode_actors, filter_not_null, read_listings
from marquee.schema import WORK_KEY
from marquee.sources.scratch import materialize, new_scratch_path
from marquee.sources.tables import write_table

_CANONICAL_COLUMNS = (*WORK_KEY, "rating", "votes")


def resolve_works(
    listings: DataFrame, output_dir: str, min_shared: int = 2
) -> DataFrame:
    """Write ``works`` (the top-rated listing of each work) and ``entries``; return ``entries``.

    Every entry includes its work's columns, prefixed ``work_``, and that work's ``entry_count``.
    Two entries match if they share at least ``min_shared`` actors and their titles differ only in
    case, whitespace and one edit that preserves the digits, so a sequel is never treated as a typo.
    """
    rank_order = [F.desc("rating"), F.desc("votes"), *map(F.asc_nulls_last, WORK_KEY)]
    titled_df = filter_not_null(listings, "title")
    # With this ordering, the lowest entry id in each work is its canonical entry.
    entries, _ = add_global_index(
        best_per_key(titled_df.select(*_CANONICAL_COLUMNS), WORK_KEY, rank_order[:2]),
        rank_order,
        "entry",
    )
    matches = materialize(_match_entries(titled_df, entries, min_shared))
    edges = matches.select(
        F.struct("*").alias("link"), F.explode(F.array("*")).alias("entry")
    )
    network = Network.build(edges, "entry", "link")
    components = network.named(connected_components(network), "entry")
    members = materialize(
        entries.join(components, "entry", "left").select(
            *entries.columns,
            F.coalesce("component", "entry").alias("work"),
            F.coalesce("component_size", F.lit(1)).alias("entry_count"),
        )
    )

    canonical_df = members.filter("entry = work")
    write_table(
        canonical_df.select(*_CANONICAL_COLUMNS, "entry_count"), f"{output_dir}/works"
    )
    work_columns = [f"work_{name}" for name in _CANONICAL_COLUMNS]
    mapping = skew_aware_join(
        members,
        canonical_df.select("work", *_CANONICAL_COLUMNS).toDF("work", *work_columns),
        "work",
    )
    return write_table(
        mapping.select(*WORK_KEY, *work_columns, "entry_count"), f"{output_dir}/entries"
    )


def _match_entries(
    listings: DataFrame, entries: DataFrame, min_shared: int
) -> DataFrame:
    """Return matching ``entry1``, ``entry2`` pairs, blocking on normalized title and actor."""
    normalized_df = entries.select(
        "entry", *WORK_KEY, normalize_text(F.col("title")).alias("plain")
    )
    title_counts = materialize(normalized_df.groupBy("plain").count())
    title_counts = title_counts.withColumn(
        "digits", F.regexp_replace("plain", "[^0-9]", "")
    )
    fuzzy_pairs = materialize(
        find_one_edit_pairs(title_counts, ["digits"], "plain", "plain")
    )

    # An entry with no identical or similar title cannot match, so skip its cast.
    candidate_titles = fuzzy_pairs.select(
        F.explode(F.array("plain1", "plain2")).alias("plain")
    )
    candidate_titles = candidate_titles.union(
        title_counts.filter(F.col("count") > 1).select("plain")
    ).distinct()
    keyed_df = normalized_df.select(F.struct(*WORK_KEY).alias("key"), "entry", "plain")
    keyed_df = salted_join(
        keyed_df,
        candidate_titles,
        ["plain"],
        find_hot_keys_from_counts(title_counts, ["plain"], "count"),
        "semi",
    )
    casts = filter_not_null(listings, "stars").select(
        F.struct(*WORK_KEY).alias("key"), "stars"
    )
    credits = explode_actors(skew_aware_join(casts, keyed_df, "key")).select(
        "actor", "entry", "plain"
    )
    credits = materialize(credits.distinct())

    fuzzy_credits = skew_aware_join(
        credits, fuzzy_pairs.select(F.col("plain1").alias("plain"), "plain2"), "plain"
    )
    probe_df = credits.select("plain", "actor", "entry", F.lit(False)).union(
        fuzzy_credits.select("plain2", "actor", "entry", F.lit(True))
    )
    probe_df = materialize(probe_df.toDF("plain", "actor", "entry1", "is_respelled"))
    return (
        tiled_join(
            probe_df, credits.withColumnRenamed("entry", "entry2"), ["plain", "actor"]
        )
        .filter("is_respelled OR entry1 < entry2")
        .groupBy("entry1", "entry2")
        .count()
        .filter(F.col("count") >= min_shared)
        .drop("count")
    )


def query_resolved_works(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve listings across spellings, years and types, and map each entry to its work."""
    return resolve_works(
        read_listings(spark, data_dir), output_dir or new_scratch_path(spark, "master")
    )
