"""End-to-end corpus pipeline tests. The low-quality text and email address are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.queries import TOKENIZER_FILE
from marquee.sources.scratch import materialize
from marquee.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm import corpus

SCHEMA = (
    f"{corpus.DOCUMENTS_SCHEMA}, source string, n_chars long, kept string, Offset int"
)


def write_input_tables(data_dir, rows, labels):
    corpus.write_table(data_dir, "labels", labels, "doc_id long, quality int")
    rows = [
        (doc_id, text, None, None if text is None else len(text), "own", 1)
        for doc_id, text in rows
    ]
    return corpus.write_table(data_dir, "documents", rows, SCHEMA)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer_dir):
    rng = random.Random(15)
    texts = {
        n: "\n".join(corpus.generate_text(rng, 30) for _ in range(6)) for n in range(40)
    }
    texts |= {
        n: corpus.generate_text(rng, 150).replace(" ", "### ") for n in range(40, 46)
    }
    texts |= {50: texts[0], 51: texts[1].replace("\n", " ") + " more"}
    texts[2] += " jo@example.org"
    data_dir = write_input_tables(
        tmp_path, texts.items(), [(n, int(n < 40)) for n in range(0, 46, 2)]
    )

    docs_df = raw_df = read_table(spark, data_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == raw_df.dtypes
        assert docs_df.filter("n_chars != length(text) OR kept != 'own'").isEmpty()
        dropped_ids.append(
            sorted(
                row.doc_id for row in input_df.join(docs_df, "doc_id", "anti").collect()
            )
        )
    assert dropped_ids == [list(range(40, 46)), [50], [51], []]

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.token_ids, "<u4")[:-1].tolist())
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    }
    assert decoded_texts == {
        n: texts[n].replace("jo@example.org", "[EMAIL]") for n in range(40)
    }


@pytest.mark.parametrize("rows", [[], corpus.make_edge_case_documents()])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows, [])
    ).collect()
    assert_same_rows([(row.doc_id,) for row in pieces], [row[:1] for row in set(rows)])
