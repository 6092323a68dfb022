"""Parquet tables that are written in atomic, named parts.

Each part is written to a hidden staging folder and then renamed into place, so any Parquet reader
sees all of it or none. Part names make writes idempotent: a rerun or a replayed micro-batch leaves
an existing part unchanged. A table supports one writer at a time, and parts are never deleted.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct, substring_index

from wardledger.folders import Folder, Scratch

PART_COLUMN = "part"
# Spark and other Parquet readers ignore names that begin with an underscore.
DRAFT = "_draft"
# An upsert table compacts this many consecutive parts into one.
PARTS_PER_MERGE = 16
_PART_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def validate_part_name(name: str) -> str:
    """Return `name` if it is a valid part name, otherwise raise `ValueError`."""
    if not _PART_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} must consist of letters, digits, '.', '_' and '-'")
    return name


class AppendTable:
    """An append-only table that is the union of its parts."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = schema

    def _part(self, name: str) -> Folder:
        return self.folder / f"{PART_COLUMN}={validate_part_name(name)}"

    def parts(self) -> list[str]:
        """Return the names of the published parts."""
        return self.folder.values(PART_COLUMN)

    def paths(self, parts: Sequence[str] | None = None) -> list[str]:
        """Return the paths of the given parts, defaulting to all published parts.

        Readers pass these paths explicitly because Spark treats two scans of the table's root
        folder as the same scan, even if parts were added in between.
        """
        return [
            self._part(name).path for name in (self.parts() if parts is None else parts)
        ]

    def has(self, name: str) -> bool:
        """Return whether the part has been published."""
        return self._part(name).exists()

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Scratch:
        """Write `df` to a staging folder that is hidden from readers."""
        staging_dir = Scratch(self.folder, DRAFT)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(staging_dir.path, mode="append", partitionBy=list(partition_by))
        return staging_dir

    def publish(self, staging_dir: Scratch, name: str) -> None:
        """Publish a staging folder as the part `name`, unless an earlier attempt already did."""
        with staging_dir:
            if not self.has(name):
                staging_dir.move_to(self._part(name))

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write and publish the part `name`, unless it already exists."""
        if not self.has(name):
            self.publish(self.draft(df, partition_by), name)

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts, defaulting to all published parts, with a `part` name column."""
        spark = self.folder.spark
        schema = f"{self.schema}, {PART_COLUMN} string"
        if paths := self.paths(parts):
            return (
                spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        return spark.createDataFrame([], schema).limit(0)

    def read_part(self, name: str) -> DataFrame:
        """Read a single part."""
        return self.read([name]).drop(PART_COLUMN)


class SnapshotTable:
    """A table written as full, versioned snapshots. Earlier versions remain readable."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self._table = AppendTable(folder, schema)

    def versions(self) -> list[int]:
        """Return the published versions, oldest first."""
        return sorted(map(int, self._table.parts()))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Publish `df` as the given version, defaulting to the next one."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        self._table.publish(self._table.draft(df), str(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest, or no rows if none is published."""
        selected_versions = self.versions()[-1:] if version is None else [version]
        return self._table.read([str(v) for v in selected_versions]).drop(PART_COLUMN)


class UpsertTable:
    """A merge-on-read table with one row per key. Each micro-batch writes only its changed rows.

    Every `fan_in` micro-batches are also compacted into one part sorted by key, as are every
    `fan_in` compacted parts. The number of parts a reader opens and the write amplification
    therefore grow only logarithmically with the number of micro-batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        fan_in: int = PARTS_PER_MERGE,
    ) -> None:
        self._table = AppendTable(folder, schema)
        self._keys = keys
        self._fan_in = fan_in

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of micro-batch `batch_id`, superseding earlier rows with the same key."""
        # A replay must recompute its rows, because that is what commits the streaming state.
        self._table.publish(self._table.draft(updates_df), str(batch_id))
        end, merge_size = batch_id + 1, self._fan_in
        while end % merge_size == 0:
            batch_ids = range(end - merge_size, end)
            merged_df = self._latest(self._covering(batch_ids)).sort(*self._keys)
            self._table.append(merged_df, _format_part_name(batch_ids))
            merge_size *= self._fan_in

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those `before` a micro-batch. Key filters are pushed down."""
        if before is None:
            before = (
                max(map(int, filter(str.isdigit, self._table.parts())), default=-1) + 1
            )
        return self._latest(self._covering(range(before)))

    def _covering(self, batch_ids: range) -> list[str]:
        """Return the fewest published parts that cover `batch_ids`, without listing the folder."""
        if batch_ids and self._table.has(_format_part_name(batch_ids)):
            return [_format_part_name(batch_ids)]
        if len(batch_ids) <= 1:
            return []
        step = 1
        while step * self._fan_in < len(batch_ids):
            step *= self._fan_in
        subranges = [
            batch_ids[start : start + step] for start in range(0, len(batch_ids), step)
        ]
        return [part for subrange in subranges for part in self._covering(subrange)]

    def _latest(self, parts: Sequence[str]) -> DataFrame:
        df = self._table.read(parts)
        values = struct(
            *[name for name in df.columns if name not in [*self._keys, PART_COLUMN]]
        )
        latest = max_by(
            values, substring_index(PART_COLUMN, "-", -1).cast("bigint")
        ).alias("latest")
        return df.groupBy(*self._keys).agg(latest).select(*self._keys, "latest.*")


def _format_part_name(batch_ids: range) -> str:
    return (
        f"{batch_ids[0]}-{batch_ids[-1]}" if len(batch_ids) > 1 else str(batch_ids[0])
    )


def write_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    df.write.parquet(folder.path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
