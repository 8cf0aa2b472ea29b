"""Queries keep shuffle volume per listing low, even when no table is small enough to broadcast."""

import random
from string import ascii_lowercase

import pytest
from marquee.session import overridden
from marquee.sources.stored import VersionedTable
from tests.samples import make_df, make_listing, format_credits
from tests.task_log import logged_tasks

NUM_LISTINGS = 6000


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic catalogue, sampling each cast from one actor cluster plus one random actor."""
    rng = random.Random(1)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(5000)]
    actors = [" ".join(rng.sample(words, 2)) for _ in range(NUM_LISTINGS)]
    rows = []
    for _ in range(NUM_LISTINGS):
        start = rng.randrange(0, NUM_LISTINGS // 2, 12)
        cast = [*rng.sample(actors[start : start + 12], 4), rng.choice(actors)]
        title, description = (" ".join(rng.sample(words, length)) for length in (3, 16))
        rows.append(
            make_listing(
                title,
                year="(2001)",
                stars=format_credits(cast),
                description=description,
            )
        )
    output_dir = tmp_path_factory.mktemp("circles")
    make_df(spark, rows).repartition(4).write.parquet(
        str(output_dir / "catalogue.parquet")
    )
    return str(output_dir)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_large_lookup_avoids_shuffling_unmatched_rows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "table"), "key long, value long", ["key"], ["key"]
    )
    table.replace(
        spark.range(600_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    )
    keys_df = spark.range(20_000).selectExpr("int(nullif(id, 0)) AS key")
    with logged_tasks(spark, tmp_path) as log:
        actual = table.lookup(keys_df).collect()
    assert sorted(row.value for row in actual) == list(range(20_000))
    assert log.total_shuffled() < 150_000
