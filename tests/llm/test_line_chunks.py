"""Test content-defined line chunk deduplication against a reference implementation."""

import random

import pytest
import xxhash

from marquee.llm.line_chunks import drop_repeated_chunks, remove_repeated_chunks
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus


def lines(rng, count):
    return [corpus.generate_text(rng, 6) for _ in range(count)]


def hash_lines(doc_lines):
    return [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in doc_lines]


def reference_chunks(doc_lines):
    """Return the content-defined chunks as a set of half-open line ranges."""
    if len(doc_lines) < 2:
        return set()
    hashes = hash_lines(doc_lines)
    rotated = [0, *((value << 1 | value >> 63) % 2**64 for value in hashes)]
    rolling_hashes = [
        (value ^ previous) ^ 2**63 for value, previous in zip(hashes, rotated)
    ]
    minima = [
        n
        for n in range(2, len(doc_lines) - 1)
        if rolling_hashes[n] < min(rolling_hashes[n - 1], rolling_hashes[n + 1])
    ]
    segments = zip([0, *minima], [*minima, len(doc_lines)])
    starts = [start for first, end in segments for start in range(first, end - 1, 8)]
    return set(zip(starts, [*starts[1:], len(doc_lines)]))


def reference_dedup(rows):
    """Remove previously seen chunks and adjacent line pairs, comparing text, not fingerprints."""
    seen = set()
    for doc_id, text in sorted(rows):
        doc_lines = text.split("\n")
        chunks, duplicate_spans = reference_chunks(doc_lines), set()
        for start, end in sorted(
            chunks | {(n, n + 2) for n in range(len(doc_lines) - 1)}
        ):
            if tuple(doc_lines[start:end]) in seen:
                duplicate_spans.add((start, end))
            seen.add(tuple(doc_lines[start:end]))
        removed_lines = {n for span in duplicate_spans for n in range(*span)}
        pair_only_lines = removed_lines - {
            n for span in duplicate_spans & chunks for n in range(*span)
        }
        span_count = sum(
            span in chunks or not pair_only_lines.isdisjoint(range(*span))
            for span in duplicate_spans
        )
        deduped_text = "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed_lines
        )
        yield doc_id, deduped_text, span_count, len(removed_lines)


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_matches_reference_despite_fingerprint_collisions(spark, fingerprint_bits):
    rng = random.Random(3)
    passages = [lines(rng, count) for count in (1, 3, 8, 20)]
    texts = [
        "\n".join(
            sum((lines(rng, rng.randrange(4)) + rng.choice(passages) for _ in "ab"), [])
        )
        for _ in range(60)
    ]
    rows = list(enumerate([*texts, texts[0], "\n".join(lines(rng, 15_000) * 2)]))
    df = corpus.documents(spark, rows).repartition(3)
    actual = collect_rows(remove_repeated_chunks(df, fingerprint_bits=fingerprint_bits))
    assert_same_rows(actual, list(reference_dedup(rows)))

    seen = set()
    for (_, text), (_, deduped_text, *_) in zip(rows, sorted(actual)):
        assert set(text.split("\n")) - seen <= set(deduped_text.split("\n"))
        seen.update(text.split("\n"))


@pytest.mark.parametrize("window, radius", [(2, 1), (3, 2)])
def test_removes_duplicate_passage_including_boundary_lines(spark, window, radius):
    rng = random.Random(5)
    passage = lines(rng, 16)
    contexts = [(lines(rng, n % 5), lines(rng, 1 + n % 3)) for n in range(15)]
    rows = list(
        enumerate("\n".join(before + passage + after) for before, after in contexts)
    )
    deduped_df = drop_repeated_chunks(corpus.documents(spark, rows), window, radius)
    expected = list(enumerate("\n".join(before + after) for before, after in contexts))
    assert_same_rows(collect_rows(deduped_df), [rows[0], *expected[1:]])


@pytest.mark.parametrize("window, radius", [(2, 1), (3, 2)])
def test_removes_short_duplicate_passages_from_later_documents(spark, window, radius):
    rng = random.Random(6)
    texts, expected = [], []
    for length in [2, 3, 4, 5, 6] * 20:
        passage = [corpus.generate_text(rng, 26) for _ in range(length)]
        for occurrence in range(3):
            before = lines(rng, rng.randint(1, 12))
            after = lines(rng, rng.randint(1, 12))
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if occurrence else texts[-1])
    deduped_df = drop_repeated_chunks(
        corpus.documents(spark, enumerate(texts)), window, radius
    )
    assert_same_rows(collect_rows(deduped_df), list(enumerate(expected)))


def test_detects_line_pair_first_seen_across_two_duplicate_chunks(spark):
    rows = list(enumerate(["a\nb", "c\nd", "a\nb\nc\nd", "x\nb\nc\ny"]))
    deduped_df = drop_repeated_chunks(corpus.documents(spark, rows))
    assert_same_rows(collect_rows(deduped_df), [*rows[:2], (3, "x\ny")])


def test_shortens_long_run_of_identical_lines(spark):
    df = corpus.documents(spark, [(1, "\n".join(["first", *["again"] * 500, "last"]))])
    deduped_lines = drop_repeated_chunks(df).first().text.split("\n")
    assert (
        deduped_lines[:2] == ["first", "again"]
        and deduped_lines[-1] == "last"
        and len(deduped_lines) < 30
    )


def test_removes_shifted_passage_and_keeps_unique_lines(spark):
    rng = random.Random(4)
    passage = lines(rng, 40)
    unique_lines = [lines(rng, count) for count in range(1, 9)]
    rows = [
        (n, "\n\n".join([*prefix, *passage, "end"]) + "\n")
        for n, prefix in enumerate(unique_lines)
    ]
    actual = dict(collect_rows(drop_repeated_chunks(corpus.documents(spark, rows))))
    assert actual[0] == rows[0][1]
    for doc_id in range(1, 8):
        assert actual[doc_id].startswith("\n\n".join(unique_lines[doc_id]))
        assert sum(line in actual[doc_id] for line in passage) <= 6


def test_keeps_lowest_doc_id_among_many_duplicates(spark):
    df = corpus.documents(
        spark, [(n, "first line\nsecond line") for n in range(6000, 0, -1)]
    )
    assert collect_rows(drop_repeated_chunks(df)) == [(1, "first line\nsecond line")]


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        *corpus.make_edge_case_documents(),
        *[(None, "a\nb\nc")] * 2,
        (1, "one"),
        (2, "\n\n"),
    ]
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, [*rows, (3, "a\nb\nc")])
    )
    actual = drop_repeated_chunks(df).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert_same_rows([row[:2] for row in actual], rows)
    assert remove_repeated_chunks(corpus.documents(spark, [])).count() == 0
