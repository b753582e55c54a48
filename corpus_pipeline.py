"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a session, the previous stage's output and the source table directory. All stages except the last
preserve the ``documents`` columns. Cheap filters run first to reduce the input to the expensive stages. The first
stage drops null and empty texts, other columns may hold any value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import quality_model, quality_rules
from starsift.llm.queries import (
    QUALITY_THRESHOLD,
    pack_for_training,
    train_quality_model,
)
from starsift.llm.repeats import remove_duplicate_substrings
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.workspace import Workspace
from starsift.sources.frames import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.filter_by_quality(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents. The classifier trains on the source tables, which still contain negative examples."""
    scored_df = quality_model.score(
        _nest_columns(docs), train_quality_model(spark, sf_dir)
    )
    return _restore_columns(docs, scored_df.filter(F.col("score") >= QUALITY_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each SimHash group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings, recompute ``n_chars`` and drop documents that become empty."""
    deduped_df = remove_duplicate_substrings(
        _nest_columns(docs), keep=["rest"], whole_characters=True
    )
    is_modified = F.size("removed_spans") > 0
    text = F.col("kept_bytes").cast("string")
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length(text)).otherwise(F.col("rest.n_chars"))
        deduped_df = deduped_df.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _restore_columns(
        docs,
        deduped_df.filter(~is_modified | (text != "")).withColumn(
            "text", F.when(F.col("rest.text"), text)
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its IDs, a position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    workspace = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        if stage_index:
            workspace.release(previous_docs)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns in a struct to avoid collisions with operator output. The nested ``text`` is a not-null flag."""
    return docs.select(
        "doc_id",
        "text",
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("rest"),
    )


def _restore_columns(docs: DataFrame, nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        *(
            F.col("text") if name == "text" else F.col("rest")[name].alias(name)
            for name in docs.columns
        )
    )
