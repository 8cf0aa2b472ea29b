"""Test tree-reduction BPE encoding against tiktoken, which encodes each text without chunking."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import bpe
from marquee.llm.queries import RANKS_FILE, query_bpe_round_trip
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.samples import make_df, read_parquet

FRAGMENTS = [*"  \n\t'''slrev10.=é漢  \x1c\x85\U0001f3ac", "the", "'ll", "aaaa"]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(f"{tokenizer_dir}/{RANKS_FILE}")


@pytest.fixture(scope="module")
def plain(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


def test_token_ids_are_independent_of_chunk_boundaries(ranks, plain):
    @settings(max_examples=1500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        st.integers(1, 9),
    )
    def assert_matches_tiktoken(text, leaf_chars):
        assert bpe.TreeEncoder(ranks, leaf_chars).encode(text).tolist() == plain(text)

    assert_matches_tiktoken()


@pytest.mark.parametrize("run", ["a", " ", "\n", "7", "=-", "漢字"])
def test_merge_windows_expand_across_long_runs(ranks, plain, run):
    text = f"before {run * 2501}after it"
    assert bpe.TreeEncoder(ranks, 100).encode(text).tolist() == plain(text)


def test_round_trip_digests_match_for_sample_and_edge_case_documents(
    spark, small_dir, tmp_path, plain
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet(small_dir, "documents")
    ]
    rows += [
        *corpus.make_edge_case_documents(),
        (-1, "\n".join(text for _, text in rows)),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = plain(text or "")
        hash_inputs = (" ".join(map(str, token_ids)), text or "")
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(token_ids), *digests))
    data_dir = corpus.write_table(tmp_path, "documents", rows, corpus.DOCUMENTS_SCHEMA)
    assert_same_rows(collect_rows(query_bpe_round_trip(spark, data_dir)), expected)


def test_preserves_other_columns_and_handles_empty_input(spark, ranks):
    df = corpus.add_conflicting_columns(
        make_df(spark, [("ü x", 3)], "text string, Token_Ids int")
    )
    rows = bpe.decode(bpe.encode(df, ranks), ranks, leaf_tokens=1).collect()
    corpus.assert_conflicting_columns_preserved(rows)
    assert rows[0].decoded == "ü x".encode()
    assert (
        bpe.decode(bpe.encode(corpus.documents(spark, []), ranks), ranks).count() == 0
    )


def test_null_token_ids_decode_to_empty_bytes(spark, ranks):
    df = make_df(spark, [(None,), ([None, ranks[b"x"]],)], "token_ids array<int>")
    assert [row.decoded for row in bpe.decode(df, ranks).collect()] == [b"", b"x"]
