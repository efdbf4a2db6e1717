"""The text operators applied to stored tables, with the settings used in production.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``, ``pages``, ``labels`` and
``benchmark`` as ``<name>.parquet``, and runs over whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.context import read_table
from trailmark.llm import (byte_bpe, decontaminate, fill_in_middle, fuzzy_lines, jaccard_join, language_model,
                           pivot_clusters, quality_rules, repeated_passages, simhash, token_counts, toxicity, url_filter)

URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def fold(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a row is in one of ``parts`` folds, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document; a seventh of the documents are held out."""
    return language_model.score_texts(read_table(spark, data_dir, "documents"), fold(7, 2))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.measure_contamination(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    return simhash.group_near_duplicates(read_table(spark, data_dir, "documents"), carry=["doc_id"]).drop("is_first")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of each document's text, and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])


def piece_counts(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """Words and greedy word pieces of each document. ``pieces`` is a rank file."""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, token_counts.read_pieces(pieces)).drop("text")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Each document's number of byte-level BPE tokens, with digests of the ids and of the decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_and_decode(documents, byte_bpe.read_ranks(ranks)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that are kept elsewhere, and the number of those."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.dedup_lines(documents)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes or more from earlier documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document. A fifth of the documents are held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~fold(5, 0)).select("doc_id", "toxic")
    model = toxicity.fit(*toxicity.training_sample(documents, labels, toxicity.TrainingLimits()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text
    that can be put together from it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle.fill_in_middle(documents, carry=["doc_id"]).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each usable embedding, its squared distance to the centroid, and a digest of that."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    first = lambda key: F.sha2(F.concat(F.lit("2:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return pivot_clusters.cluster_vectors(embeddings, first, carry=["vec_id"]).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of each document when texts that share nine tenths of their 3-word runs are linked."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.group_similar(documents, size=3, percent=90, carry=["doc_id"])
