"""Queries that run each corpus operator over its full table with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, size

from parcelmill.llm import personal_data, secret_scan
from parcelmill.llm.decontamination import summarize_contamination
from parcelmill.llm.jaccard_join import jaccard_components
from parcelmill.llm.line_dedup import remove_copied_lines
from parcelmill.llm.nearest import quantize, top_inner_products
from parcelmill.llm.packing import pack_pieces
from parcelmill.llm.page_templates import extract_main_text
from parcelmill.llm.sentence_dedup import remove_repeated_spans
from parcelmill.llm.spans import span_digest_columns
from parcelmill.llm.tables import read_table, settle
from parcelmill.llm.tokenizing import tokenize_into_pieces
from parcelmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify documents that contain a benchmark item, verbatim or with different slot values."""
    docs = read_table(spark, sf_dir, "documents")
    return summarize_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the 20% holdout set."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), fit_toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of every document piece in 1024-token training sequences."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), words=4, percent=85
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product, using every 50th embedding as a query."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's secrets, with counts of live secrets and copied examples.

    ``source`` is used as the owner and ``doc_id`` as the repository.
    """
    docs = read_table(spark, sf_dir, "documents")

    def count_by_verdict(verdict: str) -> Column:
        return size(F.filter("spans", lambda span: span["verdict"] == verdict)).cast(
            "long"
        )

    return secret_scan.scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *span_digest_columns(col("spans"), secret_scan.BASE_KINDS),
        count_by_verdict("live").alias("n_live"),
        count_by_verdict("example").alias("n_examples"),
    )


def deduplicated_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus."""
    deduped = remove_repeated_spans(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("has_repeats", col("removed_sentences") > 0)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the locations of personal data in each document, with counts per kind."""
    with_spans = personal_data.find_personal_data(
        read_table(spark, sf_dir, "documents")
    )
    return with_spans.select(
        "doc_id", *span_digest_columns(col("spans"), personal_data.BASE_KINDS)
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that it shares with an earlier document."""
    deduped = remove_copied_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.withColumn("has_repeats", col("removed_lines") > 0)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article of each web page as plain text."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    with_checksum = settle(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return pack_pieces(with_checksum, SEQUENCE_TOKENS)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
