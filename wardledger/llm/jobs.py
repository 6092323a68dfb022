"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory.

The directory must contain the tables the job reads, each stored as `<name>.parquet`:

- `documents`: `doc_id`, `text`, and any other columns
- `pages`: `page_id`, `url`, `html`
- `labels`: `doc_id` and `quality` (1 or 0) for a subset of the documents
- `benchmark`: `item_id`, `text`
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    size,
    transform,
)

from wardledger.llm.decontamination import find_leaks
from wardledger.llm.main_text import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from wardledger.llm.near_duplicates import cluster_near_duplicates
from wardledger.llm.packing import SEQUENCE_LENGTH, tokenize_and_chunk, pack_chunks
from wardledger.llm.personal_data import PII_TYPES, find_personal_data
from wardledger.llm.quality_classifier import score_quality, train_quality_classifier
from wardledger.llm.quality_rules import judge_quality, train_quality_rules
from wardledger.llm.samples import bounded_sample
from wardledger.llm.token_counts import count_tokens
from wardledger.llm.tokenizer import resolve_tokenizer_path
from wardledger.llm.urls import UrlRule, classify_urls
from wardledger.llm.warc import read_records, write_archive
from wardledger.sources.tables import repartition_scan
from wardledger.workspace import checkpoint, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"

SITE_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

QUALITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2

# Maximum number of input pages labelled from their markup to train the content model.
OWN_TRAINING_PAGES = 50

_TEXTS_PER_RUN = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_partitioned_texts(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a text table, repartitioning it if it has too few row groups to use all cores."""
    return repartition_scan(
        read_corpus_table(spark, data_dir, table_name), _TEXTS_PER_RUN
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL."""
    classified_df = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    docs_df = read_partitioned_texts(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and whether it passes the fixed and learned rules."""
    docs_df = read_partitioned_texts(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    rules = train_quality_rules(docs_df, read_corpus_table(spark, data_dir, "labels"))
    return judge_quality(docs_df, rules).drop("text")


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return each record's metadata."""
    archive_path = resolve_output_folder(spark, output, "archive").path
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_path)
    return read_records(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with item count, closest item and its distance."""
    docs_df = read_partitioned_texts(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    closest_leak = get("leaks", 0)
    return find_leaks(docs_df, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        closest_leak["item_id"].alias("closest_item"),
        closest_leak["distance"].alias("edit_distance"),
    )


def extract_articles(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text and compute its length.

    The model is trained on the sampled pages that have article markup, plus any `labelled` pages
    with `html` and `main_text`. Raises ValueError if there is no training data.
    """
    pages_df = read_partitioned_texts(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    training_df = label_by_markup(
        bounded_sample(pages_df, OWN_TRAINING_PAGES, "page_id")
    )
    if labelled is not None:
        training_df = labelled.select(*training_df.columns).union(training_df)
    weights = train_content_model(checkpoint(training_df))
    return extract_main_text(pages_df, weights).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in the `held_out` fold are reserved for evaluation."""
    docs_df = read_partitioned_texts(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    is_held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_quality(docs_df, train_quality_classifier(docs_df, labels_df)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but each cluster's representative."""
    clusters_df = cluster_near_duplicates(
        read_partitioned_texts(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the unobfuscated ones."""
    docs_df = read_partitioned_texts(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(pii_type: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(docs_df).select(
        "doc_id",
        *[count_plain_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def build_sequence_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    return build_sequence_layout(
        read_partitioned_texts(spark, data_dir, "documents"), tokenizer_dir
    )
