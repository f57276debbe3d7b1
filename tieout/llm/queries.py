"""Queries that run each operator on a directory of tables and return one summary row per input row.

The directory contains ``<name>.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.decontamination import find_contamination
from tieout.llm.embedding_dedup import find_similar_vectors
from tieout.llm.language import fit_language_model, identify_languages
from tieout.llm.line_dedup import drop_repeated_lines
from tieout.llm.mixing import plan_mix, assign_round_robin_weights, with_word_counts
from tieout.llm.near_dedup import find_near_duplicates
from tieout.llm.passage_dedup import remove_repeated_passages
from tieout.llm.quality import fit_quality_model, score_quality
from tieout.llm.rows import text_bytes
from tieout.llm.sketches import SimilarityConfig
from tieout.llm.token_counts import count_tokens
from tieout.llm.url_filter import classify_urls, parse_rules
from tieout.sources.scratch import materialize

URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag rows in the 20% holdout set excluded from training. Rows with a null id are never held out."""
    return F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 0").alias("held_out")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped for occurring in three or more documents, and hash the remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, parse_rules(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and are connected by cosine similarities of at least 0.98."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by Jaccard similarities of at least 85% over five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and hash the remaining text."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        (F.length(text_bytes()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out(), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with round-robin source weights 5, 2, 1 and a budget of 150% of all words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    word_counts = materialize(with_word_counts(docs).drop("text"), "sizes")
    mix_plan = plan_mix(
        word_counts,
        assign_round_robin_weights(word_counts, SOURCE_WEIGHTS),
        share=MIX_SHARE,
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
