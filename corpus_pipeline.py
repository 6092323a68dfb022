"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in shared
storage and read back, so losing an executor never triggers recomputation of an earlier stage.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.jobs import (
    read_corpus_table,
    read_partitioned_texts,
    build_sequence_layout,
)
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.personal_data import redact_personal_data
from wardledger.llm.quality_rules import drop_low_quality, train_quality_rules
from wardledger.workspace import checkpoint, stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from `labels`."""
    rules = train_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the column is present."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence layout."""
    docs = read_partitioned_texts(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, transform in STAGES:
            # Release the previous stage's output as soon as this stage's output is written.
            with stack.pop_all():
                docs = stack.enter_context(stage(transform(spark, docs, sf_dir)))
        return checkpoint(docs)
