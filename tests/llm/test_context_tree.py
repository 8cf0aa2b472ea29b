"""Test context-tree weighting against a reference implementation that uses exact fractions."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marquee.llm.context_tree import BOUNDARY, fit_context_tree, score_texts
from marquee.llm.lookups import sum_per_document
from marquee.llm.queries import query_context_tree_scores
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus


def events(text, depth):
    """Yield (bit prefix within the byte, context, bit) for each bit of a text and its end marker."""
    data = bytes([BOUNDARY] * depth) + text.encode() + bytes([BOUNDARY])
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def weighted(observations, depth):
    """Return the context-tree weighted probability of a sequence of (context, bit) pairs."""
    kt_estimate, counts = Fraction(1), Counter()
    for _, bit in observations:
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if depth == 0:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in observations:
        children[context[0]].append((context[1:], bit))
    return (
        kt_estimate
        + math.prod(weighted(child, depth - 1) for child in children.values())
    ) / 2


@pytest.mark.parametrize("depth, resident_items", [(2, 1 << 20), (4, 40)])
def test_scores_match_reference_implementation(spark, depth, resident_items):
    training = ["abab abab abba", "baab é abab", "", "aaaaaaaaaaaa", "abab abab abba"]
    trees = defaultdict(list)
    for text in training:
        for bit_prefix, context, bit in events(text, depth):
            trees[bit_prefix].append((context, bit))

    def compute_expected_score(text):
        return sum(
            math.log10(
                weighted([*trees[prefix], event], depth)
                / weighted(trees[prefix], depth)
            )
            for prefix, *event in events(text, depth)
        )

    rows = list(enumerate([*training, "abab baab", "unseen ü"]))
    df = corpus.documents(spark, rows)
    model = fit_context_tree(df, F.col("doc_id") < len(training), depth)
    actual = sum_per_document(df, [model], ["doc_id"], resident_items)
    assert_same_rows(
        collect_rows(actual),
        [(n, compute_expected_score(text), len(text.encode()) + 1) for n, text in rows],
    )


def test_unigram_baseline_and_held_out_bits_per_byte(spark, tmp_path):
    rng = random.Random(5)
    rows = [(n, corpus.generate_text(rng, 300).title()) for n in range(60)]
    rows += [
        *corpus.make_edge_case_documents(),
        (61, corpus.generate_text(rng, 500_000)),
        (62, "X" * 99 + " É"),
    ]
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    held_out = [
        n is not None and zlib.crc32(str(n).encode()) % 10 == 0 for n, _ in rows
    ]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()

    def compute_unigram_metrics(doc_tokens):
        probs = (
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in doc_tokens
        )
        num_in_vocab = sum(token in counts for token in doc_tokens)
        return len(doc_tokens), num_in_vocab, total, math.fsum(map(math.log10, probs))

    data_dir = corpus.write_table(tmp_path, "documents", rows, corpus.DOCUMENTS_SCHEMA)
    actual = query_context_tree_scores(spark, data_dir).collect()
    expected = [
        (n, is_held_out, *compute_unigram_metrics(doc_tokens))
        for (n, _), is_held_out, doc_tokens in zip(rows, held_out, tokens)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    held_out_scores = [
        row.bits_per_byte for row in actual if row.held_out and row.doc_id < 60
    ]
    assert held_out_scores and all(1.2 < bits < 2.2 for bits in held_out_scores)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_documents())
    )
    actual = score_texts(
        df.selectExpr("*", "0 AS Score"), F.lit(None).cast("boolean")
    ).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert [row.bits_per_byte for row in actual] == pytest.approx(
        [8] * len(corpus.make_edge_case_documents())
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = corpus.write_table(tmp_path, "documents", [], corpus.DOCUMENTS_SCHEMA)
    assert query_context_tree_scores(spark, data_dir).count() == 0
