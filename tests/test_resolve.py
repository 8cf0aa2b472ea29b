"""Tests comparing entity resolution with brute-force pairwise matching. Edge-case rows are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from marquee.jobs.resolve import resolve_works
from marquee.plans.listings import clean_listings
from tests import brute_force
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df, make_listing, make_edge_case_listings, read_parquet


def is_within_one_edit(left, right):
    shorter, longer = sorted(
        (
            re.sub("[\t-\r \xa0]+", " ", title.lower()).strip(" ")
            for title in (left, right)
        ),
        key=len,
    )
    if re.findall("[0-9]", shorter) != re.findall("[0-9]", longer):
        return False
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_entity_resolution(listings):
    rows_by_key = defaultdict(list)
    names_by_key = defaultdict(set)
    for row in listings:
        if row.title is not None:
            rows_by_key[row.title, row.type, row.year].append(row)
            names_by_key[row.title, row.type, row.year].update(
                brute_force.names(row.stars)
            )
    graph = {key: Counter() for key in rows_by_key}
    for left, right in combinations(rows_by_key, 2):
        if len(names_by_key[left] & names_by_key[right]) >= 2 and is_within_one_edit(
            left[0], right[0]
        ):
            graph[left][right] = graph[right][left] = 1

    def sort_key(row):
        votes_key = 1 if row.votes is None else -row.votes
        return (
            -(row.rating or 0),
            votes_key,
            row.title,
            row.type,
            row.year is None,
            row.year or 0,
        )

    for key, component in brute_force.connected_components(graph).items():
        canonical = min(
            (row for member in component for row in rows_by_key[member]), key=sort_key
        )
        yield *key, canonical.title, canonical.type, canonical.year, canonical.rating, canonical.votes, len(
            component
        )


@pytest.mark.parametrize("is_empty", [False, True])
def test_resolve_works_matches_brute_force(spark, small_dir, tmp_path, is_empty):
    titles = [
        "Rocket",
        " ROCKET",
        "Rockets",
        "Rackets",
        "Rocket 2",
        "Rocket 3",
        "",
        "R",
        None,
    ]
    rows = [make_listing(title, stars="A, B") for title in titles]
    rows += [make_listing("Rocket", year="1999", stars="A, C")]
    rows += [make_listing("Rocket", year="2001–", stars="B")]
    rows += [
        make_listing("Rocket", year="2001–", stars="A", rating=7.0),
        *make_edge_case_listings(150, 3),
    ]
    rows += read_parquet(small_dir, "catalogue")
    listings_df = clean_listings(make_df(spark, [] if is_empty else rows))

    expected = list(reference_entity_resolution(listings_df.collect()))
    assert_same_rows(collect_rows(resolve_works(listings_df, str(tmp_path))), expected)
    works = collect_rows(spark.read.parquet(str(tmp_path / "works")))
    assert_same_rows(works, {row[3:] for row in expected})
    assert is_empty or ("Rocket", "TV Show", 2001, 7.0, None, 5) in works
