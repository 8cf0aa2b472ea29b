"""Test stratified sharding: shard sizes, source distribution and reproducibility."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marquee.llm.queries import query_interleaved_shards
from marquee.llm.sharding import interleave_shards, write_shards
from marquee.session import overridden
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.samples import make_df

SCHEMA = f"{corpus.DOCUMENTS_SCHEMA}, source string"


def assert_shards_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert all(
        abs(shard_sizes[shard] - len(rows) / num_shards) < 1
        for shard in range(num_shards)
    )
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_every_shard_matches_corpus_source_distribution(spark):
    sources = (
        ["hot"] * 6000 + [None] * 700 + ["rare"] * 30 + [f"one{n}" for n in range(703)]
    )
    df = make_df(
        spark, [(n, "same", source) for n, source in enumerate(sources)], SCHEMA
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = interleave_shards(df, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source in ("hot", None, "rare"):
        expected = sources.count(source) / 7
        assert all(
            abs(counts[shard, source] - expected) <= 1 + 0.03 * expected
            for shard in range(7)
        )
    first_shard_ids = [
        row.doc_id for row in rows if row.shard == 0 and row.source == "hot"
    ]
    assert 2700 < sum(first_shard_ids) / len(first_shard_ids) < 3300


def test_assignment_depends_on_seed_but_not_input_partitioning(spark):
    df = make_df(spark, [(n, None, "ab"[n % 2]) for n in range(60)], SCHEMA)
    baseline = sorted(collect_rows(interleave_shards(df, 3)))
    assert set(Counter(row[2:4] for row in baseline).values()) == {10}
    assert sorted(collect_rows(interleave_shards(df.repartition(5), 3))) == baseline
    assert sorted(collect_rows(interleave_shards(df, 3, seed=1))) != baseline


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    df = make_df(
        spark, [(n, "text", "a", "old") for n in range(40)], f"{SCHEMA}, SLOT string"
    )
    sharded_df = interleave_shards(corpus.add_conflicting_columns(df), 2)
    corpus.assert_conflicting_columns_preserved(sharded_df.collect())
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert slots == list(range(20))


@pytest.mark.parametrize(
    "rows", [[], [*corpus.make_edge_case_documents(), (1, "é" * 500_000)]]
)
def test_manifest_includes_edge_case_rows(spark, tmp_path, rows):
    data_dir = corpus.write_table(
        tmp_path, "documents", [(*row, None) for row in rows], SCHEMA
    )
    actual = query_interleaved_shards(spark, data_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_shards_balanced_and_contiguous(actual, 24)
