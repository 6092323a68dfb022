"""Alerts for patient ids and service codes that are exported with conflicting attributes."""

from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    collect_set,
    date_from_unix_date,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardledger.folders import Folder
from wardledger.functions.text import normalize_for_comparison, digest
from wardledger.hospital import PATIENTS, SERVICES
from wardledger.model import Table
from wardledger.sinks.parts import UpsertTable
from wardledger.sources.tables import stream_lines
from wardledger.streaming.runner import FILES_PER_BATCH, start
from wardledger.workspace import resolve_output_folder

_KEY_COLUMNS = ["table_name", "key_value"]
_ALERT_SCHEMA = "table_name string, key_value string, versions bigint, first_batch date, conflict_batch date"
# Exact duplicates are dropped within chunks of this many Arrow batches to bound task memory.
_BATCHES_PER_RUN = 4


class KeyConflictDetector:
    """Emits an alert when a key gets a second version, and updates it for each additional one.

    History is held in keyed state, so a micro-batch's cost depends only on its own lines. A key can
    have any number of versions: each is a separate state entry, and the key's state holds only the
    version count and the candidates for its two earliest occurrences.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._alerts = UpsertTable(folder / "alerts", _ALERT_SCHEMA, _KEY_COLUMNS)

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        alerts_df = _alerts(_aggregate_new_versions(_extract_key_versions(lines_df)))
        return start(
            alerts_df, self._alerts.update, self._folder, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        """Return each key's latest alert: `versions`, `first_batch` and `conflict_batch`."""
        return self._alerts.read()


def _extract_key_versions(lines_df: DataFrame) -> DataFrame:
    """Return each key with its `version` hash and batch `day`, deduplicating before hashing."""

    def build_key_version(table: Table) -> Column:
        (key,) = normalize_for_comparison(lines_df, [table.key])
        return struct(
            lit(table.label).alias("table_name"),
            key.cast("string").alias("key_value"),
            base64(digest(lines_df, table.attributes)).alias("version"),
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield distinct patient rows and service rows, with the other table's columns null."""
        while chunk := list(islice(batches, _BATCHES_PER_RUN)):
            arrow_table = pa.Table.from_batches(chunk)
            distinct_tables = [
                arrow_table.group_by([*columns, "batch_date"]).aggregate([])
                for columns in column_groups
            ]
            combined = pa.concat_tables(distinct_tables, promote_options="default")
            yield from combined.select(arrow_table.column_names).to_batches()

    column_groups = [PATIENTS.columns, SERVICES.columns]
    projected_df = lines_df.select(*PATIENTS.columns, *SERVICES.columns, "batch_date")
    key_version = when(isnotnull(PATIENTS.key), build_key_version(PATIENTS)).otherwise(
        build_key_version(SERVICES)
    )
    return (
        projected_df.mapInArrow(deduplicate_batches, projected_df.schema)
        .select(inline(array(key_version)), unix_date("batch_date").alias("day"))
        .dropna()
    )


def _aggregate_new_versions(key_versions_df: DataFrame) -> DataFrame:
    """Pre-aggregate new rows per partition into each key's `gained` count and first two versions."""

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            new_version_counts = (
                batch[batch.gained > 0]
                .groupby(_KEY_COLUMNS, as_index=False)
                .gained.sum()
            )
            first_occurrences = (
                batch[batch.gained == 0]
                .sort_values("day")
                .drop_duplicates([*_KEY_COLUMNS, "version"])
            )
            earliest = first_occurrences.groupby(_KEY_COLUMNS).head(2)
            # Any two versions on the same day conflict, so all such pairs share two placeholders.
            # A key with many versions then stores one pair per day rather than per pandas batch.
            is_tied = earliest.duplicated([*_KEY_COLUMNS, "day"], keep=False)
            placeholder = earliest.duplicated(_KEY_COLUMNS).map(
                {False: "one", True: "another"}
            )
            yield new_version_counts.assign(version="", day=0)
            yield earliest.assign(version=earliest.version.mask(is_tied, placeholder))

    # Also emit each row without its day; that copy survives deduplication only once per version.
    stacked_df = key_versions_df.selectExpr(
        *_KEY_COLUMNS, "version", "stack(2, day, 0L, 0, 1L) AS (day, gained)"
    )
    return stacked_df.dropDuplicates().mapInPandas(
        aggregate_partition, stacked_df.schema
    )


def _alerts(new_versions_df: DataFrame) -> DataFrame:
    """Return keys with multiple versions. The conflict is the first to differ from the earliest."""
    occurrence = when(col("gained") == 0, struct("day", "version"))
    key_summary_df = new_versions_df.groupBy(*_KEY_COLUMNS).agg(
        F.sum("gained").alias("versions"),
        sort_array(collect_set(occurrence)).alias("seen"),
    )
    first_seen = get("seen", 0)
    first_conflict = get(F.filter("seen", lambda x: x.version != first_seen.version), 0)
    return key_summary_df.where("versions > 1").select(
        *_KEY_COLUMNS,
        "versions",
        date_from_unix_date(first_seen.day).alias("first_batch"),
        date_from_unix_date(first_conflict.day).alias("conflict_batch"),
    )


def stream_key_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the billing lines and return patient ids and service codes with multiple versions.

    A later run with the same `output` resumes from the checkpoint.
    """
    detector = KeyConflictDetector(resolve_output_folder(spark, output, "conflicts"))
    detector.follow(stream_lines(spark, data_dir, FILES_PER_BATCH)).awaitTermination()
    return detector.read()
