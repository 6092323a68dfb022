"""Read and write web archives as seekable Zstandard bundles with a Parquet record index.

An archive is a directory. `bundles/` holds `.warc.zst` files, and `index/` maps each record ID to
its bundle, its frame, and its offset and length within that frame. Executors read and write the
bundles through PyArrow, which must have access to the archive's file system.

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt. A lost executor may therefore leave orphaned files, but they do not affect reads.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from wardledger.folders import Folder
from wardledger.llm.executors import SLICE_ROWS, prepare_executors
from wardledger.llm.seekable import SeekableReader, SeekableWriter
from wardledger.llm.warc_records import Page, format_record, parse_record
from wardledger.operators.joins import join_skewed, prevent_broadcast
from wardledger.workspace import checkpoint, stage

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a new archive at `path` with one record per (`page_id`, `url`, `html`) row.

    Payloads are deduplicated: the page with the smallest ID is written as a response record and
    the rest as revisit records. Null `html` is treated as an empty payload, and null IDs sort last.
    Rows tied for the smallest ID all become responses, and exact duplicate rows produce duplicate
    records. Spaces and control characters in URLs are percent-encoded. Other columns are ignored.
    Empty input produces an empty index. Raises if the archive already exists.
    """
    spark = pages.sparkSession
    archive = Folder(spark, path)
    (archive / "bundles").make()
    base_uri = (archive / "bundles").arrow_uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _format_records(batches, date)
        for first in records:
            yield from _write_bundle(
                chain([first], records), base_uri, frame_bytes, bundle_bytes
            )

    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        struct("page_id", "url")
        .cast("struct<page_id: long, url: string>")
        .alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    prepare_executors(spark)
    with stage(_find_original_pages(captures)) as originals:
        is_revisit = ~col("page.page_id").eqNullSafe(col("original.page_id"))
        with_original = join_skewed(captures, originals, ["content"], "left").select(
            "page", "payload", when(is_revisit, col("original")).alias("original")
        )
        index = with_original.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        )
        index.write.parquet((archive / "index").path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the archive at `path`, with one `INDEX_SCHEMA` row per record."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    spark: SparkSession, path: str, keys: DataFrame | None = None
) -> DataFrame:
    """Read the records of the archive at `path` as `RECORDS_SCHEMA` rows.

    If given, `keys` filters the result by its `record_id` or `page_id` column. Only frames with a
    matching record are read, once each. Checksums and digests are verified; corrupt data raises.
    """
    entries = read_index(spark, path)
    if keys is not None:
        entries = join_skewed(entries, keys.distinct(), keys.columns, "left_semi")
    base_uri = (Folder(spark, path) / "bundles").arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, bundle_entries in groupby(rows, itemgetter("bundle")):
            yield from _read_bundle(f"{base_uri}/{bundle}", bundle_entries)

    # Index entries are far smaller than records, so Spark must not coalesce partitions by size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepare_executors(spark)
    return (
        entries.select("bundle", "frame", "offset", "length")
        .repartitionByRange(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
    )


def read_pages(
    spark: SparkSession, path: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and `html` for each record from `read_records`.

    Revisit records are resolved to the payload of the response they reference, even if that
    response is not in `keys`. Each referenced response is looked up in the index and read once,
    regardless of how many revisits point to it.
    """
    records = read_records(spark, path, keys)
    revisits = checkpoint(
        records.where("record_type = 'revisit'").select(
            "page_id", "url", col("refers_to_record").alias("record_id")
        )
    )
    originals = read_records(spark, path, revisits.select("record_id"))
    payloads = prevent_broadcast(originals.select("record_id", "payload").distinct())
    columns = ["page_id", "url", col("payload").cast("string").alias("html")]
    resolved = join_skewed(revisits, payloads, ["record_id"]).select(*columns)
    return (
        records.where("record_type = 'response'").select(*columns).unionByName(resolved)
    )


def _find_original_pages(captures: DataFrame) -> DataFrame:
    """Find the lowest-ID page for each duplicated `content` hash without shuffling payloads."""
    first_page = F.min(struct(col("page.page_id").isNull(), "page"))["page"]
    return (
        captures.groupBy("content")
        .agg(first_page.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def _format_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[tuple]:
    """Yield the page ID, record ID and serialized record for each row."""
    for batch in batches:
        pages = batch["page"].to_pylist()
        originals = batch["original"].to_pylist()
        for page, payload, original in zip(
            pages, batch["payload"], originals, strict=True
        ):
            original_page = original and Page(**original)
            yield page["page_id"], *format_record(
                Page(**page), payload.as_py(), date, original_page
            )


def _write_bundle(
    records: Iterator[tuple], base_uri: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write records until the bundle reaches `bundle_bytes`, yielding their index entries."""
    filename = f"{uuid4().hex}.warc.zst"
    fs, path = FileSystem.from_uri(f"{base_uri}/{filename}")
    with fs.open_output_stream(path, compression=None) as stream:
        writer, entries = SeekableWriter(stream, frame_bytes), []
        for page_id, record_id, record in records:
            if len(entries) == SLICE_ROWS:
                yield _to_record_batch(entries, INDEX_SCHEMA)
                entries = []
            entries.append(
                (record_id, page_id, filename, *writer.add(record), len(record))
            )
            if writer.compressed_bytes >= bundle_bytes:
                break
        writer.finish()
    yield _to_record_batch(entries, INDEX_SCHEMA)


def _read_bundle(uri: str, entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as stream:
        reader = SeekableReader(stream)
        for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
            frame = reader.frame(frame_index)
            spans = map(itemgetter("offset", "length"), frame_entries)
            records = [
                parse_record(frame[offset : offset + length])
                for offset, length in spans
            ]
            yield _to_record_batch(records, RECORDS_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
