"""Train a classifier for candidate PII spans and use it to redact documents."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import map_column, to_padded_matrix, sanitize_text
from marquee.llm.calibration import find_min_cost_threshold
from marquee.llm.columns import column
from marquee.llm.pii.boosting import BoostedTrees, fit_trees
from marquee.llm.pii.candidates import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    extract_span_features,
)
from marquee.llm.pii.strict import KINDS, Span, strict_spans

SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"

_CANDIDATES_PER_BATCH = 4_096
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree classifier for candidate spans, with a redaction threshold per PII kind.

    Secrets without digits must be distinguished from words rather than numbers or codes, so these
    ``wordlike`` candidates get a separate model when the training data allows it.
    """

    trees: BoostedTrees
    thresholds: dict[str, float]
    wordlike: "SpanModel | None" = None

    def judge(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature vector's score and whether it meets the threshold for its kind."""
        scores = self.trees.log_odds(features)
        thresholds = np.array([self.thresholds[kind] for kind in KINDS])
        is_pii = scores >= thresholds[features[:, 0].astype(int)]
        if self.wordlike is not None:
            mask = _is_wordlike(features)
            scores[mask], is_pii[mask] = self.wordlike.judge(features[mask])
        return scores, is_pii


def fit_span_model(
    examples: DataFrame, max_candidates: int = 100_000, false_negative_cost: float = 2.0
) -> SpanModel:
    """Train a PII span classifier from each ``text`` and its ground-truth ``spans``.

    Uses at most ``max_candidates`` labelled candidates, sampled by hash. Candidates from a quarter
    of the texts are held out to calibrate each kind's threshold for minimum cost, where a false
    negative costs ``false_negative_cost`` times a false positive. Null texts and span lists are
    treated as empty. Raises ``ValueError`` if the examples yield no training candidates.
    """

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels, text_hashes = [], [], []
            for example in batch.to_pylist():
                true_spans = {Span(**span) for span in example["spans"] or () if span}
                for span in find_candidate_spans(example["text"]):
                    features.append(
                        np.array(extract_span_features(example["text"], span), float)
                    )
                    labels.append(span in true_spans)
                    text_hashes.append(example["draw"])
            if features:
                yield pa.record_batch(
                    {"features": features, "label": labels, "draw": text_hashes}
                )

    texts = examples.select(
        sanitize_text().alias("text"), "spans", F.xxhash64("text").alias("draw")
    )
    candidates = texts.mapInArrow(
        featurize_partition, "features array<double>, label boolean, draw long"
    )
    sample = (
        candidates.orderBy("draw", "features", "label").limit(max_candidates).toArrow()
    )
    held_out = sample["draw"].to_numpy() % _CALIBRATION_FOLDS == 0
    if held_out.all():
        raise ValueError("the examples hold no candidates to learn from")
    features = to_padded_matrix(sample["features"].combine_chunks(), float)
    labels = sample["label"].to_numpy()

    masks = ~_is_wordlike(features), _is_wordlike(features)
    if any(held_out[mask].all() for mask in masks):
        return _fit(features, labels, held_out, false_negative_cost)
    base_model, wordlike_model = (
        _fit(features[mask], labels[mask], held_out[mask], false_negative_cost)
        for mask in masks
    )
    return replace(base_model, wordlike=wordlike_model)


def detect_pii(
    documents: DataFrame, model: SpanModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) with each text's ``strict_spans`` and all ``spans``.

    Spans are sorted by kind, then start. Strict matches are always included. Candidates that meet
    their threshold are added in descending score order, unless other spans already cover them.
    Each row is scanned independently and in full; null and empty texts have no spans.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [spans_to_arrow(spans) for spans in _find_spans(texts, model)]

    output_schema = f"strict_spans {SPANS_DDL}, spans {SPANS_DDL}"
    return map_column(documents, sanitize_text(), detect_batch, output_schema, keep)


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a tag such as ``[EMAIL]``.

    Overlapping spans share the first span's tag. Null texts and texts without spans are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        _, span_lists = _find_spans(texts.fill_null(""), model)
        tagged = [
            _replace_spans_with_tags(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, span_lists)
        ]
        return [pc.coalesce(pa.array(tagged, texts.type), texts)]

    redacted = map_column(
        documents, F.make_valid_utf8("text"), redact_batch, "text string"
    )
    return redacted.select(*map(column, documents.columns))


def spans_to_arrow(span_lists: Iterable[list[Span]]) -> pa.Array:
    """Convert lists of spans to an Arrow array."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    return pa.array(span_lists, pa.list_(span_type))


def _fit(
    features: np.ndarray,
    labels: np.ndarray,
    held_out: np.ndarray,
    false_negative_cost: float,
) -> SpanModel:
    trees = fit_trees(features[~held_out], labels[~held_out])
    thresholds = {}
    for index, kind in enumerate(KINDS):
        mask = held_out & (features[:, 0] == index)
        threshold = find_min_cost_threshold(
            trees.log_odds(features[mask]), labels[mask], false_negative_cost
        )
        # Without examples on both sides of the threshold, assume the log-odds are calibrated.
        thresholds[kind] = (
            threshold if np.isfinite(threshold) else -np.log(false_negative_cost)
        )
    return SpanModel(trees, thresholds)


def _is_wordlike(features: np.ndarray) -> np.ndarray:
    kind, digit_count = features[:, 0], features[:, 2]
    return (kind == KINDS.index("secret")) & (digit_count == 0)


def _find_spans(
    texts: pa.Array, model: SpanModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the strict spans and the full list of detected spans for each text."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).tolist()
    candidate_texts = {row: texts[row].as_py() for row in row_indices}
    accepted: dict[int, list[tuple[float, Span]]] = {row: [] for row in row_indices}
    candidates = (
        (row, span)
        for row, text in candidate_texts.items()
        for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        features = np.array(
            [extract_span_features(candidate_texts[row], span) for row, span in batch],
            float,
        )
        for (row, span), score, is_pii in zip(batch, *model.judge(features)):
            if is_pii:
                accepted[row].append((score, span))

    strict = [[]] * len(texts)
    combined = [[]] * len(texts)
    for row, text in candidate_texts.items():
        strict[row] = strict_spans(text)
        ranked_spans = [span for _, span in sorted(accepted[row], reverse=True)]
        combined[row] = _combine_spans(strict[row], ranked_spans, len(text))
    return strict, combined


def _combine_spans(
    strict: list[Span], accepted: list[Span], text_length: int
) -> list[Span]:
    covered = np.zeros(text_length, bool)
    spans = list(strict)
    for span in strict:
        covered[span.start : span.end] = True
    for span in accepted:
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            spans.append(span)
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _replace_spans_with_tags(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
