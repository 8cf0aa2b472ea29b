"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from marquee.llm.pii.boosting import fit_trees
from marquee.llm.pii.examples import generate_synthetic_examples
from marquee.llm.pii.redaction import SPANS_DDL, detect_pii, fit_span_model, redact
from marquee.llm.pii.strict import strict_spans
from marquee.llm.queries import query_personal_data
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.samples import make_df, read_parquet

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_digits = "".join(
                str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 16 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_patterns():
    rng = random.Random(13)
    fragments = [*"@@...-+ (_é", "a", "b.c", "1.", "0255", "256", "7"]
    fragments += ["4111", "1111 1111", "+44 20"]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert strict_spans(text) == list(reference_pii_spans(text)), text
        seen_kinds |= {span.kind for span in strict_spans(text)}
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(14).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000], trees=20)
    assert np.mean((trees.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.97


@pytest.mark.parametrize(
    "part", [slice(2000), slice(2000, None)], ids=["all kinds", "no digits"]
)
def test_held_out_precision_and_recall(spark, model, part):
    examples_df = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(examples_df, model).collect()[part]
    truth, predicted, strict = (
        {(n, span) for n, row in enumerate(rows) for span in row[column]}
        for column in ("truth", "spans", "strict_spans")
    )
    assert strict <= predicted
    assert len(truth & strict) < 0.5 * len(truth) and len(
        truth & predicted
    ) > 0.95 * len(truth)
    assert len(predicted - strict - truth) < 0.05 * len(predicted - strict)


def test_redaction_replaces_only_pii_with_tags(spark, model):
    redactions = {
        "écris à zoé.l@mail.example.org.": "écris à [EMAIL].",
        "ask jo [at] example [dot] com or call (555) 010-4477!": "ask [EMAIL] or call [PHONE]!",
        "from 2001:db8::8a2e:73 and 10.0.0.7": "from [IP] and [IP]",
        "paid 4111111111111112 4111111111111111 today": "paid [CARD] [CARD] today",
        f'token = "{"0123456789abcdef" * 2}"': 'token = "[SECRET]"',
        "\U0001f3ac ssn 078-05-1120": "\U0001f3ac ssn [SSN]",
    }
    benign_texts = [
        *corpus.EDGE_CASE_TEXTS,
        "On 2021-03-14 version 10.2.1 cost 1 250 000, see pages 1984-2001.",
        f"commit {'0123456789abcdef' * 2}, order 123456789012",
    ]
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, enumerate([*redactions, *benign_texts]))
    )
    redacted_df = redact(df, model)
    assert redacted_df.columns == df.columns
    corpus.assert_conflicting_columns_preserved(
        rows := redacted_df.sort("doc_id").collect()
    )
    assert [row.text for row in rows] == [*redactions.values(), *benign_texts]


def test_redacts_secrets_without_digits_but_not_long_words(spark, model):
    # These are synthetic keys generated from random letters.
    rng = random.Random(15)
    formats = [
        ("use ", "AKIA", string.ascii_uppercase, 16),
        ("", "sk_live_", string.ascii_letters, 24),
        ("with ", "sk-", string.ascii_letters, 32),
        ("push with ", "ghp_", string.ascii_letters, 36),
        ("Password: ", "", string.ascii_letters, 18),
        ("the token is ", "", string.ascii_letters, 18),
    ]
    redactions = {
        f"{context}{prefix}{''.join(rng.choices(letters, k=length))} now": f"{context}[SECRET] now"
        for context, prefix, letters, length in formats * 10
    }
    benign_texts = [
        *(
            "the key responsibilities are",
            "Key Internationalization Issues",
            "a risk-free-for-all",
        ),
        *("a secret behind-the-scenes deal", "the token in docs/guide/install"),
        *("key_value_storage", "KEY RESPONSIBILITIES"),
    ]
    redacted_df = redact(
        corpus.documents(spark, enumerate([*redactions, *benign_texts])), model
    ).sort("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        *redactions.values(),
        *benign_texts,
    ]


def test_pii_report_on_sample_edge_case_and_long_texts(spark, small_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet(small_dir, "documents")
    ]
    rows += corpus.make_edge_case_documents()
    spans = [list(reference_pii_spans(text or "")) for _, text in rows]
    for fragment in ("a", "9", "a.", "a-", "@"):
        rows.append((-1, fragment * 300_000 + " a@b.c"))
        spans.append([("email", len(rows[-1][1]) - 5, len(rows[-1][1]))])

    def build_report_row(doc_id, doc_spans):
        serialized = ",".join(":".join(map(str, span)) for span in doc_spans)
        counts = (
            sum(span[0] == kind for span in doc_spans) for kind in REFERENCE_PATTERNS
        )
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    data_dir = corpus.write_table(tmp_path, "documents", rows, corpus.DOCUMENTS_SCHEMA)
    actual = query_personal_data(spark, data_dir).collect()
    expected = [
        build_report_row(doc_id, doc_spans)
        for (doc_id, _), doc_spans in zip(rows, spans)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(row.spans.count("email") >= row.n_email for row in actual)


def test_handles_empty_input_and_rejects_empty_training_data(spark, model):
    assert detect_pii(corpus.documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="to learn from"):
        fit_span_model(
            make_df(spark, [(None, None)], f"text string, spans {SPANS_DDL}")
        )
