"""Collaborator suggestions have exact counts and need few scans. All credits are synthetic."""

import random
from collections import defaultdict

import pytest

from marquee.operators.joins import find_hot_keys_by_column, find_hot_keys
from marquee.plans.partners import suggested_collaborators
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df
from tests.task_log import logged_tasks


def reference_suggestions(credits, limit, min_common):
    titles_by_actor = defaultdict(set)
    for title, actor in credits:
        if title is not None and actor is not None:
            titles_by_actor[actor].add(title)
    regular_partners = {
        actor: {
            other
            for other in titles_by_actor
            if other != actor and len(titles & titles_by_actor[other]) > 1
        }
        for actor, titles in titles_by_actor.items()
    }
    rows = []
    for actor, titles in titles_by_actor.items():
        candidates = (
            other for other in titles_by_actor if not titles & titles_by_actor[other]
        )
        ranked = sorted(
            (-len(regular_partners[actor] & regular_partners[other]), other)
            for other in candidates
        )
        rows += [
            (actor, rank, other, -negated_count)
            for rank, (negated_count, other) in enumerate(ranked[:limit], 1)
            if -negated_count >= min_common
        ]
    return rows


def make_team_credits():
    """Generate credits for fixed teams of up to five actors, plus a hot key, nulls and duplicates."""
    rng = random.Random(1)
    teams = [
        [f"P{n}.{m}" for m in range(rng.choice([1, 1, 1, 2, 3, 5]))] for n in range(300)
    ]
    credits = []
    for title in range(500):
        start = rng.randrange(0, 300, 10)
        cast = sum(rng.sample(teams[start : start + 10], 3), ["Host"] * (title % 2))
        credits += [(f"T{title}", actor) for actor in cast]
    return [
        *credits,
        *credits[:200],
        (None, "P1.0"),
        (None, "P2.0"),
        ("T1", None),
        ("", ""),
    ]


@pytest.mark.parametrize("min_common", [2, 3])
def test_every_team_member_counts_as_common_partner(spark, min_common):
    credits = make_team_credits()
    credits_df = make_df(spark, credits, "title string, actor string")
    actual = collect_rows(suggested_collaborators(credits_df, 3, min_common))
    assert max(common_count for *_, common_count in actual) > 2 * min_common
    assert_same_rows(actual, reference_suggestions(credits, 3, min_common))


def test_credit_scans_are_bounded(spark, tmp_path):
    # Pairs of actors form a ring in which each pair shares two titles with the next.
    actor_expr = "explode(transform(sequence(0, 3), n -> string((id - id % 2 + n) % 2000))) AS actor"
    credits_dir = str(tmp_path / "credits")
    spark.range(2000).selectExpr("string(id) AS title", actor_expr).write.parquet(
        credits_dir
    )
    with logged_tasks(spark, tmp_path) as log:
        actual = suggested_collaborators(spark.read.parquet(credits_dir)).collect()
    assert len(actual) == 3 * 2000 and {row.common_partners for row in actual} == {2}
    assert log.scanned < 17 * 4 * 2000


def test_returns_no_suggestions_without_valid_credits(spark):
    credits_df = make_df(
        spark, [(None, "P1"), ("T1", None)], "title string, actor string"
    )
    assert suggested_collaborators(credits_df).collect() == []


def test_columns_are_checked_for_hot_keys_in_one_scan(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id AS a", "id % 99 AS b", "if(id < 6000, 0, id) AS c"
    )
    with logged_tasks(spark, tmp_path) as log:
        assert find_hot_keys_by_column(df, ["a", "b"]) == {"a": None, "b": None}
    assert log.scanned == 30_000
    hot_keys = find_hot_keys_by_column(df, ["a", "c"])
    assert hot_keys["a"] is None and collect_rows(hot_keys["c"]) == collect_rows(
        find_hot_keys(df, ["c"])
    ) == [(0, 2)]
