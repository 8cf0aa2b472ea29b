"""Tests comparing the generic operators with brute-force results, using hot keys and small bands."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.edits import find_one_edit_pairs
from marquee.operators.joins import null_safe_join
from marquee.operators.overlap import set_similarity_join, find_shared_elements
from marquee.operators.pairs import (
    generate_incremental_pairs,
    count_cooccurrences,
    tiled_join,
    tiled_self_join,
)
from marquee.operators.pooling import collect_sets_by_key
from marquee.operators.ranking import top_per_group
from marquee.operators.runs import find_consecutive_runs
from marquee.operators.statistics import (
    group_profile,
    interpolated_quantile,
    compute_rank_ranges,
)
from tests.brute_force import jaccard
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df


def make_skewed_sets(seed):
    """Generate skewed sets: a third contain element 0, and one contains nearly all shared elements."""
    rng = random.Random(seed)
    sets = {0: set(range(1, 60))}
    for set_id in range(1, 120):
        start = rng.randrange(1, 50)
        sets[set_id] = set(rng.sample(range(start, start + 9), rng.randint(1, 8)))
        sets[set_id] |= {0} if set_id % 3 == 0 else {1000 + set_id}
    return sets


def make_members_df(spark, sets):
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return make_df(spark, rows, "basket int, item int")


@pytest.mark.parametrize("band_rows", [4, 1024])
def test_cooccurrence_counts_match_brute_force(spark, band_rows):
    sets = make_skewed_sets(1)
    edge_case_df = make_df(
        spark, [(None, 1), (None, 2), (5, None), (0, 1)], "basket int, item int"
    )
    pairs_df = count_cooccurrences(
        make_members_df(spark, sets).union(edge_case_df), "basket", "item", band_rows
    )
    expected = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        collect_rows(pairs_df), [(*pair, count) for pair, count in expected.items()]
    )


def test_tiled_self_join_spreads_hot_key_across_partitions(spark):
    pairs_df = tiled_self_join(
        spark.range(1000).withColumn("group", F.lit("hot")), ["group"], 64
    )
    partition_sizes = [
        count
        for _, count in collect_rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1000**2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_tiled_join_matches_standard_join(spark):
    left = (
        [("both", n) for n in range(30)]
        + [("left", n) for n in range(30)]
        + [(None, 1)] * 2
    )
    right = [("both", n % 20) for n in range(25)] + [
        ("left", 1),
        ("right", 1),
        (None, 1),
    ]
    left = make_df(spark, left, "key string, a int")
    right = make_df(spark, right, "key string, b int")
    joined_df = tiled_join(left, right, ["key"], band_rows=4)
    assert_same_rows(collect_rows(joined_df), collect_rows(left.join(right, "key")))


def test_incremental_pairs_are_emitted_once(spark):
    rows = [
        (1, "a", False),
        (1, "b", True),
        (1, "c", False),
        (1, "d", True),
        (2, "a", False),
    ]
    members_df = make_df(spark, rows, "team int, name string, is_new boolean")
    pairs = collect_rows(
        generate_incremental_pairs(members_df, "team", "name", "is_new").select(
            "name1", "name2"
        )
    )
    assert sorted(map("".join, pairs)) == ["ba", "bc", "bd", "da", "dc"]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(1, 0.0), (3, 0.0), (3, 0.5), (1, 0.3)]
)
def test_set_similarity_join_matches_brute_force(spark, min_shared, min_jaccard):
    sets = make_skewed_sets(2)
    expected = [
        (left, right, len(sets[left] & sets[right]), jaccard(sets[left], sets[right]))
        for left, right in combinations(
            sorted(sets, key=lambda set_id: len(sets[set_id])), 2
        )
    ]
    expected = [
        row for row in expected if row[2] >= min_shared and row[3] >= min_jaccard
    ]
    result_df = set_similarity_join(
        make_members_df(spark, sets), "basket", "item", min_shared, min_jaccard
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_overlap_counts_include_rare_and_frequent_elements(spark, monkeypatch):
    monkeypatch.setattr("marquee.operators.overlap._FEW_OWNERS", 15)
    monkeypatch.setattr("marquee.operators.overlap._SMALL_SET", 6)
    sets = make_skewed_sets(2)
    members_df = make_members_df(spark, sets)
    ids_by_size = sorted(sets, key=lambda set_id: len(sets[set_id]))
    intersections = {(a, b): sets[a] & sets[b] for a, b in combinations(ids_by_size, 2)}
    intersections = {
        pair: items for pair, items in intersections.items() if len(items) >= 2
    }

    result_df = set_similarity_join(members_df, "basket", "item", 2).drop("jaccard")
    result_df = find_shared_elements(result_df, members_df, "basket", "item")
    expected = [
        (*pair, len(items), item)
        for pair, items in intersections.items()
        for item in items
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_collect_sets_by_key_splits_hot_keys_into_disjoint_blocks(spark):
    rows = [("hot", f"{number} {number + 1} 0") for number in range(2000)]
    rows += [
        ("light", "a b a"),
        ("light", "b c"),
        ("light", None),
        ("bare", ""),
        (None, "a"),
    ]
    df = make_df(spark, rows, "key string, text string")
    items = F.array_remove(F.split("text", " "), "")
    actual = collect_rows(
        collect_sets_by_key(df, "key", items, F.length("text"), max_weight=99)
    )

    assert [(*row[:2], sorted(row[2])) for row in actual if row[0] != "hot"] == [
        ("light", None, ["a", "b", "c"])
    ]
    blocks = [row[2] for row in actual if row[0] == "hot"]
    assert sorted(int(item) for block in blocks for item in block) == list(range(2001))
    assert max(map(len, blocks)) < 50


def test_one_edit_pairs_match_brute_force(spark):
    def is_within_one_edit(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(4)
    rows = [
        (row_id % 2, row_id, "".join(rng.choices("aaé\U0001f3ac", k=rng.randint(0, 6))))
        for row_id in range(200)
    ]
    expected = [
        (left_key, left_id, right_id, int(left_text != right_text))
        for (left_key, left_id, left_text), (
            right_key,
            right_id,
            right_text,
        ) in combinations(rows, 2)
        if left_key == right_key
        and is_within_one_edit(*sorted([left_text, right_text], key=len))
    ]
    df = make_df(spark, rows + rows[:9], "shelf int, book int, name string")
    assert_same_rows(
        collect_rows(find_one_edit_pairs(df, ["shelf"], "book", "name")), expected
    )


@pytest.mark.parametrize("slice_length", [1, 4, 1000])
def test_consecutive_runs_are_merged_across_slices(spark, slice_length):
    rng = random.Random(5)
    rows, expected = [], []
    for key, values in {
        None: "aab",
        "steady": "a",
        "restless": ["a", "b", None],
    }.items():
        history = [
            (time, rng.choice(values)) for time in sorted(rng.sample(range(150), 100))
        ]
        rows += [(key, *entry) for entry in history]
        runs = [list(run) for _, run in groupby(history, key=lambda entry: entry[1])]
        starts = [run[0][0] for run in runs] + [None]
        for index, run in enumerate(runs):
            expected.append(
                (key, run[0][1], len(run), *starts[index : index + 2], index == 0)
            )

    df = make_df(spark, rows, "key string, time int, state string")
    result_df = find_consecutive_runs(
        df, ["key"], ["time"], "state", F.floor(F.col("time") / slice_length)
    )
    columns = ["key", "state", "length", "start.time", "next_start.time", "is_first"]
    assert_same_rows(collect_rows(result_df.select(*columns)), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(6)
    random_values = [rng.randint(-20, 20) / 4 for _ in range(203)]
    groups = {None: random_values, "one": [3.0], "two": [1.0, 2.0]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = [0.0, 0.1, 0.5, 0.75, 1.0]
    rank_ranges_df = compute_rank_ranges(
        make_df(spark, rows, "key string, x double"), ["key"], "x", 2.0
    )
    result_df = rank_ranges_df.groupBy("key").agg(
        *(interpolated_quantile("x", p) for p in probabilities)
    )
    expected = [
        (key, *np.quantile(values, probabilities).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_per_group(spark, limit):
    df = spark.range(6000).withColumn("key", F.when(F.col("id") >= 5, "hot"))
    expected = [(5999 - index, "hot", index + 1) for index in range(limit)]
    expected += [(4 - index, None, index + 1) for index in range(min(limit, 5))]
    assert_same_rows(
        collect_rows(top_per_group(df, ["key"], [F.desc("id")], limit)), expected
    )


def test_null_safe_full_join_matches_null_keys(spark):
    left = make_df(spark, [(None, 1), ("left", 2)], "key string, a int")
    right = make_df(spark, [(None, 3), ("right", 4)], "key string, b int")
    assert_same_rows(
        collect_rows(null_safe_join(left, right, ["key"], "full")),
        [(None, 1, 3), ("left", 2, None), ("right", None, 4)],
    )


def test_group_profile_rejects_unknown_statistics(spark):
    with pytest.raises(ValueError, match="median"):
        group_profile(spark.range(1), [], {"middle": ("median", "id")})
