"""Read a folder of export files as rows of `file_id`, `path` and `content`.

A file's id is a hash of its path. In a `numbered` folder, as written by `unpack_archive`, it is
the number in the file name instead.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from wardledger.folders import Folder
from wardledger.session import set_conf_if_unset
from wardledger.sources.tables import ALL_FILES_OPTIONS

_log = logging.getLogger(__name__)

DELIVERY_NAME_FORMAT = "delivery-%d.json"
_DELIVERY_NUMBER_PATTERN = r"/delivery-(-?\d+)\.json\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_OPEN_COST_BYTES = 16 * 2**10
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_files(folder: Folder, numbered: bool = False) -> DataFrame:
    """Recursively read every file in `folder`, including those from `read_skipped_files`."""
    scan_df = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    )
    return _select_file_contents(scan_df, numbered).unionByName(
        read_skipped_files(folder, numbered)
    )


def stream_files(
    folder: Folder, files_per_batch: int | None = None, numbered: bool = False
) -> DataFrame:
    """Stream files arriving anywhere under `folder`, excluding those from `read_skipped_files`."""
    reader = folder.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_file_contents(
        reader.load(folder.path, recursiveFileLookup=True, **ALL_FILES_OPTIONS),
        numbered,
    )


def read_skipped_files(folder: Folder, numbered: bool = False) -> DataFrame:
    """Return the empty and hidden files that Spark's sources skip. Hidden files have null content.

    A leading `_` or `.` hides a file or an entire folder, usually while it is being written.
    Listing is distributed across executors by subfolder. If PyArrow cannot open the file system,
    this logs a warning and returns no rows.
    """
    uri = folder.arrow_uri
    schema = "name string, hidden boolean, is_folder boolean"

    def list_entries(
        fs: FileSystem, root: str, parent: dict, recursive: bool
    ) -> Iterator[dict]:
        for info in fs.get_file_info(
            FileSelector(root + parent["name"], allow_not_found=True)
        ):
            name = info.base_name
            has_hidden_prefix = name[0] == "." or (name[0] == "_" and "=" not in name)
            is_hidden = (
                parent["hidden"] or has_hidden_prefix or name.endswith("._COPYING_")
            )
            entry = dict(
                name=f"{parent['name']}/{name}",
                hidden=is_hidden,
                is_folder=not info.is_file,
            )
            if entry["is_folder"] and recursive:
                yield from list_entries(fs, root, entry, recursive)
            elif is_hidden or not info.size:
                yield entry

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                listing = (
                    list(list_entries(fs, root, entry, recursive))
                    if entry["is_folder"]
                    else [entry]
                )
                if recursive:
                    listing = [
                        file | {"name": quote(file["name"], "/=")} for file in listing
                    ]
                if listing:
                    yield pa.RecordBatch.from_pylist(listing)

        return entries_df.mapInArrow(list_partition, schema)

    root_df = folder.spark.sql("SELECT '' AS name, false AS hidden, true AS is_folder")
    try:
        FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as error:
        _log.warning(
            "Empty and hidden files in %s go unreported: %s", folder.path, error
        )
        skipped_df = root_df.limit(0)
    else:
        num_partitions = folder.spark.sparkContext.defaultParallelism
        skipped_df = expand_folders(
            expand_folders(root_df, recursive=False).repartition(
                num_partitions, "name"
            ),
            recursive=True,
        )
    path = concat(lit(folder.uri), "name").alias("path")
    content = when(~col("hidden"), lit(b"")).alias("content")
    return _with_file_id(skipped_df.select(path, content), numbered)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to size tasks by bytes rather than by file count.

    By default, a scan task reads only 32 files however small, and a listing task stats just one.
    """
    settings = {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES,
        _LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism,
    }
    applied_keys = [
        key for key, value in settings.items() if set_conf_if_unset(spark, key, value)
    ]
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _select_file_contents(scan_df: DataFrame, numbered: bool) -> DataFrame:
    return _with_file_id(
        scan_df.select(col("_metadata.file_path").alias("path"), "content"), numbered
    )


def _with_file_id(files_df: DataFrame, numbered: bool) -> DataFrame:
    # Normalize URIs without a host: listings use scheme:///path, while scans use scheme:/path.
    path = regexp_replace("path", r"\A(\w+):///", "$1:/")
    delivery_number = nullif(
        regexp_extract(path, _DELIVERY_NUMBER_PATTERN, 1), lit("")
    ).try_cast("bigint")
    file_id = coalesce(delivery_number, xxhash64(path)) if numbered else xxhash64(path)
    return files_df.select(file_id.alias("file_id"), path.alias("path"), "content")
