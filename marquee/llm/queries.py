"""Queries that run each operator on a data directory's full tables and return auditable results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe
from marquee.llm.ball_tree import quantize_embeddings, find_top_inner_products
from marquee.llm.context_tree import score_texts
from marquee.llm.importance import resample_by_quality
from marquee.llm.jaccard_join import find_similar_documents
from marquee.llm.line_chunks import remove_repeated_chunks
from marquee.llm.packing import tokenize_into_pieces, pack_pieces
from marquee.llm.pii.examples import generate_synthetic_examples
from marquee.llm.pii.redaction import detect_pii, fit_span_model
from marquee.llm.pii.strict import STRICT_KINDS
from marquee.llm.sharding import interleave_shards
from marquee.llm.sorted_projections import find_near_duplicate_vectors
from marquee.llm.word_baseline import fit_word_baseline
from marquee.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_NUM_SHARDS = 24
_RECORD_OVERHEAD = 8


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def query_interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text).cast("long") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleave_shards(
        manifest, _NUM_SHARDS, identity=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def query_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents", spread=True)
    round_trip = bpe.decode(bpe.encode(documents, ranks, keep=["doc_id"]), ranks)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return round_trip.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def query_quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality set, and its keep flag."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    return resample_by_quality(
        documents, read_table(spark, data_dir, "labels"), keep=["doc_id"]
    )


def query_line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate document text by removing line chunks that occur earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def query_context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each lowercased document's likelihood under a model trained on 90% of the corpus."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    documents = read_table(spark, data_dir, "documents", spread=True)
    documents = documents.select("doc_id", "text", fold.eqNullSafe(0).alias("held_out"))
    is_training = ~F.col("held_out")
    baseline, train_tokens = fit_word_baseline(documents, is_training)
    scored = score_texts(
        documents, is_training, keep=["doc_id", "held_out"], alongside=[baseline]
    )
    return scored.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "n_bytes", "bits_per_byte"),
    )


def query_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return each piece's position."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def query_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantized inner product."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=64)
    return find_top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def query_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def query_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the strict spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("strict_spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    model = fit_span_model(generate_synthetic_examples(spark))
    documents = read_table(spark, data_dir, "documents", spread=True)
    return detect_pii(documents, model, keep=["doc_id"]).select(
        "doc_id",
        *map(count_spans, STRICT_KINDS),
        F.sha2(serialize_spans("strict_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def query_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and cluster at a word 5-gram Jaccard similarity >= 0.8."""
    return find_similar_documents(read_table(spark, data_dir, "documents", spread=True))
