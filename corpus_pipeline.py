"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the data directory.
All stages but the last preserve the document schema and keep ``n_chars`` in sync with the text.
Extra columns pass through regardless of name or type, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.importance import filter_by_quality
from marquee.llm.jaccard_join import drop_near_duplicates
from marquee.llm.line_chunks import drop_repeated_chunks
from marquee.llm.packing import tokenize_into_pieces, pack_pieces
from marquee.llm.pii.examples import generate_synthetic_examples
from marquee.llm.pii.redaction import fit_span_model, redact
from marquee.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE, resolve_tokenizer_path
from marquee.session import build_session
from marquee.sources.scratch import ScratchTable
from marquee.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to the high-quality examples in ``labels``, or all if it has none.

    Null and empty texts score as neutral. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop any documents left empty as a result.

    Each chunk is kept in the document with the lowest ID. Null, empty and single-line texts pass
    through unchanged, and duplicate rows get the same result.
    """
    return _update_char_count(drop_repeated_chunks(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Duplicate rows are reduced to one. Null and empty texts never match, so all are kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    return _update_char_count(
        redact(docs, fit_span_model(generate_synthetic_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its checksum and sequence position.

    Null or empty text yields only the end-of-document token. Duplicate rows are each packed.
    """
    packed = pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT
        )
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    A stage's input and intermediate tables are deleted once it completes.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable.result_of(partial(stage, spark, docs, sf_dir))
        if previous_output is not None:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data).write.parquet(options.output)
