"""Analyses of recurring collaborations.

These analyses take *credits*: materialized, distinct (``title``, ``actor``) pairs. They only need
pairs that co-occur more than once, so none of them enumerates all pairs in the largest cast. The
rankings also group people with identical title sets into one *team*, to handle casts shared
across titles.

The person-level analyses first encode names and titles as integer IDs and shuffle only the IDs.
That step drops duplicates and nulls, so their credits need not be distinct or materialized.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.graph.network import Network
from marquee.operators.joins import (
    find_hot_keys,
    find_hot_keys_from_counts,
    skew_aware_join,
    salted_join,
)
from marquee.operators.overlap import set_similarity_join, find_shared_elements
from marquee.operators.pairs import (
    symmetrize_pairs,
    count_cooccurrences,
    tiled_self_join,
)
from marquee.operators.ranking import top_per_group
from marquee.operators.twins import find_twins
from marquee.plans.listings import explode_actors, filter_not_null, title_actors
from marquee.sources.scratch import materialize
from marquee.sources.tables import read_table

# Enumerating all pairs is cheap enough for casts up to this size.
MAX_SMALL_CAST_SIZE = 64


def materialize_credits(df: DataFrame) -> DataFrame:
    """Materialize the credits of all listings with a non-null title."""
    return materialize(title_actors(filter_not_null(df, "title")))


def top_collaborators(
    credits: DataFrame, limit: int = 3, small_cast: int = MAX_SMALL_CAST_SIZE
) -> DataFrame:
    """Return each person's most frequent partners and the ``share`` of their titles with each.

    People with the same large-cast titles form a team. A partner who shares no small-cast title
    can only reach the top ``limit`` by being among the team's top partners on large-cast titles
    alone, so all other such candidates are pruned.
    """
    count_col = F.col("collaboration_count")
    network = Network.build(credits, "actor", "title")
    shared_credits = _get_shared_credits(network)
    large_cast_credits = shared_credits.filter(F.col("count") > small_cast).drop(
        "count"
    )
    teams = find_twins(
        large_cast_credits, "actor", "title", F.count("*").alias("titles")
    )
    team_titles = _get_team_titles(large_cast_credits, teams)
    teams = teams.select("actor", "team")

    small_cast_pairs = materialize(
        count_cooccurrences(
            shared_credits.filter(F.col("count") <= small_cast), "title", "actor"
        )
    )
    pairs_with_teams = small_cast_pairs
    for side in "12":
        team_lookup = teams.toDF(f"member{side}", f"owner{side}")
        pairs_with_teams = materialize(
            skew_aware_join(pairs_with_teams, team_lookup, f"member{side}")
        )
    large_cast_overlap = find_shared_elements(
        pairs_with_teams, team_titles, "team", "title"
    )
    partial_counts = pairs_with_teams.select(small_cast_pairs.columns).union(
        large_cast_overlap.select("member1", "member2", F.lit(1))
    )
    total_counts = partial_counts.groupBy("member1", "member2").sum("shared_groups")
    order = [count_col.desc(), "partner"]

    # Partial counts never exceed the true totals, so an overall top-N partner also ranks in the
    # top N of the candidate set that has their full count.
    def rank_partners(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("actor", "partner", "collaboration_count")
        return top_per_group(
            symmetrize_pairs(pairs, "actor", "partner"), ["actor"], order, limit
        )

    top_team_partners = _get_top_partners_per_team(
        large_cast_credits, teams, team_titles, limit + 1
    )
    candidates = skew_aware_join(teams, top_team_partners, "team").select(
        "actor", "partner", count_col
    )
    partners = (
        candidates.filter(F.col("actor") != F.col("partner"))
        .union(
            rank_partners(small_cast_pairs)
            .union(rank_partners(total_counts))
            .drop("rank")
        )
        .groupBy("actor", "partner")
        .agg(F.max(count_col).alias("collaboration_count"))
    )
    ranked = _resolve_person_names(
        network, top_per_group(partners, ["actor"], order, limit), "partner"
    )
    return ranked.join(network.names, F.col("actor") == F.col("node")).select(
        F.col("name").alias("actor"),
        *("rank", "partner", count_col),
        (count_col / F.col("groups")).alias("share"),
    )


def _get_shared_credits(network: Network, min_titles: int = 1) -> DataFrame:
    """Return ID-encoded credits for titles with at least two people, with cast size as ``count``.

    People with fewer than ``min_titles`` titles are excluded.
    """
    memberships = network.memberships.filter(F.col("groups") >= min_titles)
    return memberships.select("group", "node", "size").toDF("title", "actor", "count")


def _resolve_person_names(
    network: Network, df: DataFrame, *id_columns: str
) -> DataFrame:
    """Replace the person IDs in ``id_columns`` with names."""
    resolved = df = materialize(df)
    for column in id_columns:
        names = network.names.select(F.col("node").alias(column), "name")
        hot_keys = find_hot_keys(df, [column])
        if hot_keys is None:
            resolved = resolved.join(names, column)
        else:
            # Broadcast the names of the few hot keys to avoid shuffling their rows.
            hot_names = F.broadcast(names.join(F.broadcast(hot_keys), column, "semi"))
            non_hot_rows = resolved.join(F.broadcast(hot_keys), column, "anti").join(
                names, column
            )
            resolved = non_hot_rows.unionByName(resolved.join(hot_names, column))
        resolved = resolved.drop(column).withColumnRenamed("name", column)
    return resolved.select(df.columns)


def _get_team_titles(credits: DataFrame, teams: DataFrame) -> DataFrame:
    """Materialize (``team``, ``title``) pairs from the credits of each team's representative.

    The ``titles`` column of ``teams`` already has each person's title count, so hot keys can be
    detected without counting the credits.
    """
    representatives = teams.filter("actor = team").select("actor", "team")
    hot_keys = find_hot_keys_from_counts(teams, ["actor"], "titles")
    return materialize(
        salted_join(credits, representatives, ["actor"], hot_keys).select(
            "team", "title"
        )
    )


def _find_frequent_partners(
    team_titles: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Materialize the (``team``, ``partner``) pairs that share at least two titles.

    Each row includes the team's largest-cast title (``home``) and the partner's size (``weight``).
    """
    pairs = set_similarity_join(team_titles, "team", "title", 2, compare_sizes=False)
    pairs = materialize(pairs.selectExpr("owner1 AS team", "owner2 AS partner"))
    symmetric_pairs = symmetrize_pairs(pairs, "team", "partner")
    # The pairs are symmetric, so both columns have the same hot keys and can be swapped.
    hot_keys = find_hot_keys(symmetric_pairs, ["team"])
    weighted = salted_join(
        symmetric_pairs, representatives.select("team", "weight"), ["team"], hot_keys
    )
    weighted = weighted.selectExpr("partner AS team", "team AS partner", "weight")
    return materialize(
        salted_join(
            weighted, representatives.select("team", "home"), ["team"], hot_keys
        )
    )


def _limit_partners_by_name(df: DataFrame, group_key: str, limit: int) -> DataFrame:
    """Return the first ``limit`` actors of each group in name order, as ``partner``."""
    ranked = top_per_group(df, [group_key], ["actor"], limit)
    return ranked.select(group_key, F.col("actor").alias("partner"))


def _get_top_partners_per_team(
    credits: DataFrame, teams: DataFrame, team_titles: DataFrame, limit: int
) -> DataFrame:
    """Return the people sharing the most titles with each ``team``, including its own members."""
    cross_team_pairs = symmetrize_pairs(
        set_similarity_join(team_titles, "team", "title", 2), "owner1", "owner2"
    )
    self_pairs = team_titles.groupBy("team").count().select("team", "team", "count")
    pairs = materialize(
        cross_team_pairs.drop("jaccard")
        .union(self_pairs)
        .toDF("team", "other", "shared")
    )
    team_members = _limit_partners_by_name(teams, "team", limit).toDF(
        "other", "partner"
    )
    frequent_partners = skew_aware_join(pairs, team_members, "other")
    # Partners with one shared title are ranked by name, so only the first few per cast can qualify.
    fallback_partners = skew_aware_join(
        team_titles, _limit_partners_by_name(credits, "title", limit), "title"
    )
    counts = (
        frequent_partners.select("team", "partner", "shared")
        .union(fallback_partners.select("team", "partner", F.lit(1)))
        .groupBy("team", "partner")
        .agg(F.max("shared").alias("collaboration_count"))
    )
    order = [F.desc("collaboration_count"), "partner"]
    return top_per_group(counts, ["team"], order, limit).drop("rank")


def recurring_trios(credits: DataFrame, min_titles: int = 3) -> DataFrame:
    """Find all groups of three people who appear together in at least ``min_titles`` titles.

    Every pair within a frequent trio is also frequent, so trios are built from frequent pairs,
    anchored on the member with the fewest titles.
    """
    network = Network.build(credits, "actor", "title")
    credits = _get_shared_credits(network, min_titles).filter("count > 2")
    pairs = set_similarity_join(credits, "actor", "title", min_titles).select(
        "owner1", "owner2"
    )
    cooccurrences = find_shared_elements(
        materialize(pairs), credits, "actor", "title"
    ).select("title", F.col("owner1").alias("anchor"), F.col("owner2").alias("partner"))
    actor_ids = F.sort_array(F.array("anchor", "partner1", "partner2"))
    trios = (
        tiled_self_join(materialize(cooccurrences), ["title", "anchor"])
        .filter(F.col("partner1") < F.col("partner2"))
        .groupBy("anchor", "partner1", "partner2")
        .agg(F.count("*").alias("title_count"))
        .filter(F.col("title_count") >= min_titles)
        .select(
            *(actor_ids[index].alias(f"actor{index + 1}") for index in range(3)),
            "title_count",
        )
    )
    return _resolve_person_names(network, trios, "actor1", "actor2", "actor3")


def similar_casts(
    credits: DataFrame, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of titles with largely overlapping casts, with their Jaccard ``similarity``."""
    return set_similarity_join(
        credits, "title", "actor", min_shared, min_similarity
    ).select(
        F.least("owner1", "owner2").alias("title1"),
        F.greatest("owner1", "owner2").alias("title2"),
        F.col("shared").alias("shared_names"),
        F.col("jaccard").alias("similarity"),
    )


def suggested_collaborators(
    credits: DataFrame, limit: int = 3, min_common: int = 2
) -> DataFrame:
    """Suggest new collaborators for each person, ranked by frequent partners in common.

    Frequent partners share at least two titles; suggested pairs share none. People with the same
    largest-cast title have already collaborated, so they are never paired. This avoids generating
    the many candidate pairs linked through the high-degree actors of a very large cast.
    """
    pair_keys = ["owner1", "owner2"]
    network = Network.build(credits, "actor", "title", ordered_groups=False)
    shared_credits = _get_shared_credits(network, 2)
    largest_title = F.max(F.struct("count", "title"))["title"].alias("home")
    teams = find_twins(
        shared_credits, "actor", "title", F.count("*").alias("titles"), largest_title
    )
    team_titles = _get_team_titles(shared_credits, teams)
    representatives = teams.filter("actor = team")
    partners = _find_frequent_partners(team_titles, representatives)

    # Expand each partner team into one token (``seat``) per member. At most ``min_common`` tokens
    # per team are needed to test the overlap threshold.
    max_tokens = max(min_common, 1)
    token_index = F.explode(F.sequence(F.lit(1), F.least("weight", F.lit(max_tokens))))
    token_id = (F.col("partner") * max_tokens + F.col("seat")).alias("seat")
    tokens = partners.withColumn("seat", token_index).select("team", "home", token_id)
    candidate_pairs = set_similarity_join(
        tokens, "team", "seat", max_tokens, apart_in="home"
    )
    candidate_pairs = materialize(candidate_pairs.select(*pair_keys, "shared"))
    existing_pairs = find_shared_elements(
        candidate_pairs.select(*pair_keys), team_titles, "team", "title"
    ).select(*pair_keys)
    new_pairs = materialize(candidate_pairs.join(existing_pairs, pair_keys, "anti"))

    # Shared tokens count all common partners except team members beyond the cap, so add those back.
    excess_weight = (F.col("weight") - max_tokens).alias("unseated")
    capped_partners = materialize(
        partners.filter(excess_weight > 0).select("team", "partner")
    )
    weights = representatives.filter(excess_weight > 0).select(
        F.col("team").alias("partner"), excess_weight
    )
    excess_overlap = find_shared_elements(
        new_pairs.select(*pair_keys), capped_partners, "team", "partner"
    )
    excess_overlap = skew_aware_join(
        materialize(excess_overlap), weights, "partner"
    ).select(*pair_keys, "unseated")
    common_counts = (
        new_pairs.union(excess_overlap)
        .groupBy(*pair_keys)
        .agg(F.sum("shared").alias("common_partners"))
    )
    common_counts = symmetrize_pairs(materialize(common_counts), *pair_keys)

    team_members = _limit_partners_by_name(teams, "team", limit).toDF(
        "owner2", "candidate"
    )
    candidates = skew_aware_join(
        common_counts, team_members, "owner2"
    ).withColumnRenamed("owner1", "team")
    ranked = top_per_group(
        candidates, ["team"], [F.desc("common_partners"), "candidate"], limit
    )
    suggestions = skew_aware_join(teams.select("actor", "team"), ranked, "team")
    suggestions = suggestions.select("actor", "rank", "candidate", "common_partners")
    return _resolve_person_names(network, suggestions, "candidate", "actor")


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "catalogue", spread=True)
    return explode_actors(raw_df).select("title", "actor")


def query_top_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's three most frequent partners."""
    return top_collaborators(_read_credits(spark, data_dir))


def query_recurring_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trios that share at least three titles."""
    return recurring_trios(_read_credits(spark, data_dir))


def query_similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with similar casts, such as sequels, spin-offs and renamed listings."""
    return similar_casts(
        materialize_credits(read_table(spark, data_dir, "catalogue", spread=True))
    )


def query_suggested_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three new collaborators for each person."""
    return suggested_collaborators(_read_credits(spark, data_dir))
