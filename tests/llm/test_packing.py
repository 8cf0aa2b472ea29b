"""Test the cutting-stock planner and compare packed pieces with reference tokenization."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import cutting_stock
from marquee.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from marquee.llm.queries import TOKENIZER_FILE, query_packed_pieces
from marquee.llm.tokenizing import BatchTokenizer
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.samples import make_df, read_parquet

PIECES_SCHEMA = "doc_id long, start long, length long"


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_validated_sequence_lengths(pieces):
    """Return each sequence's unpadded length, asserting that there are no overlaps or gaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_column_generation_beats_first_fit_decreasing():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    greedy_plan = cutting_stock.first_fit_decreasing(sizes, demand, 100)
    assert sum(count for _, count in greedy_plan) == 1100
    assert (
        sum(count for _, count in cutting_stock.plan_patterns(sizes, demand, 100))
        == 900
    )


@pytest.mark.parametrize("most", [2, 50, 10**11])
def test_plans_meet_demand_and_stay_near_lp_relaxation(most):
    rng = np.random.default_rng(most)
    for _ in range(30):
        sizes = np.unique(rng.integers(rng.integers(1, 60), 129, rng.integers(1, 40)))
        demand = rng.integers(1, most, len(sizes))
        plan = cutting_stock.plan_patterns(sizes, demand, 128)
        assert all(pattern @ sizes <= 128 for pattern, _ in plan)
        assert (
            sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()
        )
        lp_objective = cutting_stock.solve_relaxation(sizes, demand, 128, 2e-4)[1].sum()
        assert sum(count for _, count in plan) <= lp_objective + 3


def test_length_buckets_preserve_frequent_lengths():
    lengths = np.array([1, 2, 50, 51, 90])
    counts = np.array([900, 1, 1, 700, 1])
    assert cutting_stock.choose_length_buckets(lengths, counts, 3).tolist() == [
        1,
        51,
        90,
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference(tokenizer_dir, name):
    rng = random.Random(6)
    path = f"{tokenizer_dir}/{name}"
    fragments = [*"   \n\t's1.é—   　\x1c\x85", "ll", "<|endoftext|>", "w" * 70]
    tokenizer = BatchTokenizer(Tokenizer.from_file(path).to_str())
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [" " * 499_999 + "x", " " * 1_100_000 + "x"]
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
    ] == reference_token_ids(path, texts)


def test_packs_every_token_once_with_little_padding(
    spark, small_dir, tmp_path, tokenizer_dir
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet(small_dir, "documents")
    ]
    rows += [
        *corpus.make_edge_case_documents(),
        (-1, " a" * 2047),
        (-2, " a" * 2048),
        (-3, " a" * 100_000),
    ]
    expected = []
    encoded = reference_token_ids(
        f"{tokenizer_dir}/{TOKENIZER_FILE}", [text for _, text in rows]
    )
    for (doc_id, _), token_ids in zip(rows, encoded):
        token_ids = np.array([*token_ids, 1], "<u4")
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )

    data_dir = corpus.write_table(tmp_path, "documents", rows, corpus.DOCUMENTS_SCHEMA)
    actual = query_packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    lengths = get_validated_sequence_lengths(actual)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_assembled_sequences_contain_pieces_and_padding(spark, tokenizer_dir):
    df = corpus.documents(spark, corpus.make_edge_case_documents())
    pieces_df = tokenize_into_pieces(
        df, f"{tokenizer_dir}/{TOKENIZER_FILE}", end_id=1, capacity=16
    )
    packed_df = pack_pieces(
        corpus.add_conflicting_columns(pieces_df), capacity=16, classes=4
    )
    rows = packed_df.collect()
    corpus.assert_conflicting_columns_preserved(rows)
    expected = np.full((len(get_validated_sequence_lengths(rows)), 16), 50256, "<u4")
    for row in rows:
        expected[row.sequence_id, row.offset :][: row.length] = np.frombuffer(
            row.token_ids, "<u4"
        )
    sequences = (
        assemble_sequences(packed_df, pad_id=50256, capacity=16)
        .sort("sequence_id")
        .collect()
    )
    assert [row.token_ids for row in sequences] == [
        sequence.tobytes() for sequence in expected
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tmp_path):
    data_dir = corpus.write_table(tmp_path, "documents", [], corpus.DOCUMENTS_SCHEMA)
    assert query_packed_pieces(spark, data_dir).count() == 0
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            make_df(spark, [(1, 0, 9), (2, 0, None)], PIECES_SCHEMA), capacity=8
        )
