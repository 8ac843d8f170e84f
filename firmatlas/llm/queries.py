"""Queries that run each corpus operator with production parameters on the tables in a directory.

When an operator returns texts or token ids, its query reports their digests instead, so that
two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from firmatlas.llm.clustering import cluster_vectors
from firmatlas.llm.corpus import held_out, read
from firmatlas.llm.filter_audit import audit_filters
from firmatlas.llm.language_scores import score_language
from firmatlas.llm.main_text import extract_main_text
from firmatlas.llm.mixing import WILDCARD, MixConfig, mix_sources
from firmatlas.llm.near_duplicates import near_duplicate_groups
from firmatlas.llm.near_vectors import near_duplicate_vectors
from firmatlas.llm.packing import chunk_documents, pack_pieces
from firmatlas.llm.quality import score_quality
from firmatlas.llm.repeated_passages import remove_repeated_passages
from firmatlas.llm.toxicity import score_toxicity
from firmatlas.llm.words import WHITESPACE_PATTERN

# The token budget equals the corpus size. Small domains and languages are upsampled for up to three epochs.
TRAINING_MIX = MixConfig(
    domains={"reference": "src[1-4]", "community": "src[5-9]"},
    weights={("web",): 5, ("reference",): 3, ("community",): 2, (WILDCARD, "en"): 3},
    max_epochs=3,
)


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, similarity 0.75) and whether it is kept."""
    return near_duplicate_groups(read(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from all training for evaluation."""
    scores = score_toxicity(
        read(spark, source, "documents"),
        read(spark, source, "labels").filter(~held_out(5)),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences and a checksum of its token ids."""
    chunks = chunk_documents(read(spark, source, "documents"))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the documents sampled for ``TRAINING_MIX``, with one row per document and epoch."""
    mixed = mix_sources(read(spark, source, "documents"), TRAINING_MIX)
    return mixed.select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens", "draw"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's perplexity and whether it is kept, using a trigram model of those labelled good."""
    return score_quality(
        read(spark, source, "documents"),
        read(spark, source, "labels").filter("quality = 1"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability under a language model trained on the corpus, with a tenth held out."""
    docs = read(spark, source, "documents")
    scores = score_language(docs, docs.filter(~held_out(10)))
    return scores.select("doc_id", held_out(10).alias("held_out"), *scores.columns[1:])


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity threshold of 0.9, its group, and whether it is kept."""
    return near_duplicate_vectors(read(spark, source, "embeddings"))


def repeated_passage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report, per document, how many words 20-gram deduplication removes and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read(spark, source, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def filter_order_report(spark: SparkSession, source: str) -> DataFrame:
    """Report, per source, what each of the five heuristic filters keeps and removes in all 120 orderings."""
    return audit_filters(
        read(spark, source, "documents"), read(spark, source, "labels")
    )


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the 64-dimensional vectors (k=8, ten iterations), reporting exact distances and inertias."""
    return cluster_vectors(
        read(spark, source, "embeddings"), k=8, dimensions=64, rounds=10, seed=3
    )[0]


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's main content as plain text, one block per line."""
    return extract_main_text(read(spark, source, "pages"))
