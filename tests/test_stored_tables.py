"""Versioned tables and the batch jobs that maintain them handle reruns and failures."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marquee.jobs import ingest_sql, tables_sql
from marquee.jobs.collaborations import CollaborationStore
from marquee.jobs.ingest import ExportStore
from marquee.jobs.normalize import (
    ReferentialIntegrityError,
    normalize,
    query_normalized_tables,
)
from marquee.jobs.works import WorkStore
from marquee.plans.listings import read_listings
from marquee.plans.ratings_sql import WITH_FEED
from marquee.plans.reports_sql import ACTOR_COLLABORATIONS, replace_source_table
from marquee.schema import CATALOGUE_SCHEMA
from marquee.sources.arrivals import split_feed_into_batches
from marquee.sources.stored import VersionedTable
from marquee.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import stopping_at
from tests.samples import make_df


def test_upserts_keep_one_row_per_key_across_compactions(spark, tmp_path):
    schema = "key int, value int"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    snapshots = [{}]
    for version in range(6):
        updates = {None: version, version: version, version // 2: -version}
        table.upsert(make_df(spark, updates.items(), schema))
        snapshots.append(snapshots[-1] | updates)

    assert list(tmp_path.glob("_commits/*-whole"))
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(collect_rows(table.read(before=version)), snapshot.items())
    keys_df = make_df(spark, [(None,), (1,), (1,), (99,)], "key int")
    assert sorted(collect_rows(table.lookup(keys_df)), key=str) == [(1, -3), (None, 5)]


def test_compaction_merges_small_versions_and_skips_large_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", compact_after=3)
    table.replace(spark.range(100_000))
    for version in range(1, 9):
        table.upsert(spark.range(-version, 1 - version, numPartitions=1))
    df = VersionedTable(spark, str(tmp_path), "id bigint").read()
    assert df.agg(F.count("*"), F.min("id")).first() == (100_008, -8)
    version_dirs = sorted({path.split("/")[-2] for path in df.inputFiles()})
    assert len(version_dirs) <= 4 and version_dirs[0].startswith("0" * 12)


def test_retried_version_supersedes_first_attempt(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    table.replace(spark.range(7, 9), version=1)
    table.upsert(spark.range(2, 3), version=1)
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]


def test_export_load_is_idempotent(spark, odd_dir, tmp_path):
    exports_df = read_table(spark, odd_dir, "export_files")
    store = ExportStore(spark, str(tmp_path))
    store.load(exports_df.filter("file_id < 45"))
    with stopping_at("ledger/_commits"):
        store.load(exports_df)
    store.load(exports_df)
    store.load(exports_df)

    assert_matches_sql(store.ledger.read(), ingest_sql.CSV_INGEST_VALIDATED, odd_dir)
    ledger = store.ledger.read().collect()
    assert store.listings.read().schema == CATALOGUE_SCHEMA
    assert store.listings.read().count() == sum(row.accepted for row in ledger)
    assert set(
        collect_rows(store.quarantine.read().groupBy("file_id", "verdict").count())
    ) == {
        (row.file_id, verdict, row[verdict])
        for row in ledger
        for verdict in ("wrong_width", "bad_rating", "no_title")
        if row[verdict]
    }


def test_works_merge_is_order_independent(spark, odd_dir, tmp_path):
    store = WorkStore(spark, str(tmp_path))
    store.rebuild(read_listings(spark, odd_dir))
    initial_rows = set(collect_rows(store.read()))
    early_batch, late_batch = split_feed_into_batches(
        read_listings(spark, odd_dir, "scrape_feed"), 2
    )

    with stopping_at("_commits"):
        store.merge(early_batch)
    assert set(collect_rows(store.read())) == initial_rows
    for batch in (late_batch, early_batch, late_batch):
        store.merge(batch)
    assert_matches_sql(store.read(), tables_sql.WORKS_UPSERT, odd_dir)


def test_incremental_collaborations_match_full_rebuild(spark, odd_dir, tmp_path):
    store = CollaborationStore(spark, str(tmp_path))
    store.rebuild(read_table(spark, odd_dir, "catalogue"))
    feed_df = read_table(spark, odd_dir, "scrape_feed")

    with stopping_at("credits/_commits", after=True):
        store.add(feed_df.filter("scrape_id < 0"))
    assert store.add(feed_df).count() > 0
    assert store.add(feed_df).count() == 0
    assert_matches_sql(
        store.pairs.read(),
        replace_source_table(ACTOR_COLLABORATIONS, WITH_FEED),
        odd_dir,
    )


def test_normalize_overwrites_existing_tables(spark, small_dir, odd_dir, tmp_path):
    old_tables = normalize(read_listings(spark, small_dir), str(tmp_path))
    with pytest.raises(ReferentialIntegrityError, match="person_id"):
        replace(
            old_tables, people=old_tables.people.filter(F.col("name") < "M")
        ).check_links()

    link_counts_df = query_normalized_tables(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        link_counts_df.drop("work_id"), tables_sql.WORK_LINK_COUNTS, odd_dir
    )
    for table_name, num_key_cols in {
        "works": 1,
        "people": 1,
        "credits": 2,
        "genres": 2,
    }.items():
        keys = [
            row[:num_key_cols]
            for row in spark.read.parquet(str(tmp_path / table_name)).collect()
        ]
        assert len(set(keys)) == len(keys) > 0
