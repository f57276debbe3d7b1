"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory described in
``tieout.llm.queries``. All stages except the last preserve the input columns. Nulls, duplicate rows
and extra columns are handled as documented by each stage's operator. Empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.decontamination import drop_contaminated
from tieout.llm.language import fit_language_model, filter_by_language
from tieout.llm.line_dedup import drop_repeated_lines
from tieout.llm.mixing import mix_documents, assign_round_robin_weights
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.queries import MIX_SHARE, SOURCE_WEIGHTS, read_table
from tieout.llm.rows import pack_rows, unpack_rows
from tieout.llm.sketches import SimilarityConfig
from tieout.session import start_session
from tieout.sources.scratch import materialize, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no language because their text is null or contains no letters."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last document.

    Updates ``n_chars`` to match. All documents are retained, even if their text becomes empty.
    """
    deduped_df = drop_repeated_lines(
        pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.expr("IF(n_dropped > 0, length(text), row.n_chars)")
        )
    return unpack_rows(deduped_df.withColumn("row", updated_row))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest ID in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times, indexed by ``copy``, so that every source meets its target."""
    return mix_documents(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), share=MIX_SHARE
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, materializing each stage in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
