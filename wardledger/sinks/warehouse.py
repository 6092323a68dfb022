"""A warehouse of related insert-only Parquet tables, each with a quarantine for rejected rows.

    <location>/generation=<n>/_tables.json                      columns, types and constraints
    <location>/generation=<n>/<table>.parquet/part=<load>/      rows inserted by a load
    <location>/generation=<n>/quarantine/<table>/part=<load>/   rows rejected by a load
    <location>/generation=<n>/reports/<report>/part=<load>/     load reports
    <location>/generation=<n>/loads/<load>/                     input fingerprints

A reset, compaction or load rollback starts a new generation. Files from earlier generations,
including their quarantine and reports, are left for the owner to purge.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, lit, regexp_extract

from wardledger.folders import Folder, Scratch
from wardledger.model import Field, Table, to_ddl_schema
from wardledger.operators.admission import BATCH_COLUMN, REASON_COLUMN
from wardledger.session import map_concurrently
from wardledger.sinks.parts import DRAFT, PART_COLUMN, AppendTable, validate_part_name

_GENERATION = "generation"
_DEFINITIONS_FILE = "_tables.json"
_LAST_ID_PREFIX = "_last_id."
_TABLE_AND_PART_PATTERN = rf"/([^/]+?)(?:\.parquet)?/{PART_COLUMN}=([^/]+)/[^/]+\z"


class Warehouse:
    """The latest on-disk generation of the warehouse at `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        root = Folder(spark, location)
        generation = _latest_generation(root)
        if not generation:
            raise FileNotFoundError(f"no warehouse at {location}")
        self.spark = spark
        self.location = location
        self.folder = root / f"{_GENERATION}={generation}"
        self.tables = tuple(
            Table(
                **{
                    **table,
                    "fields": tuple(Field(**field) for field in table["fields"]),
                }
            )
            for table in json.loads(self.folder.read_text(_DEFINITIONS_FILE))
        )

    @property
    def data_dir(self) -> str:
        """The folder containing the tables, for use as the report jobs' `data_dir`."""
        return self.folder.path

    def rows(self, table: Table) -> AppendTable:
        """Return the table's backing store. Rows loaded per batch also record `batch_date`."""
        return AppendTable(
            self.folder / f"{table.name}.parquet",
            f"{table.schema}, {BATCH_COLUMN} date",
        )

    def quarantine(self, table: Table) -> AppendTable:
        """Return the table's rejected rows, each with a `reason` and an optional `detail`."""
        content_schema = to_ddl_schema(
            field for field in table.fields if field.name in table.content
        )
        schema = f"{content_schema}, {BATCH_COLUMN} date, {REASON_COLUMN} string, detail string"
        return AppendTable(self.folder / "quarantine" / table.name, schema)

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table. Later inserts do not affect the result."""
        return self.rows(table).read().select(*table.columns)

    def last_id(self, table: Table) -> int:
        """Return the highest id ever assigned, or 0. Scans only parts without a last-id marker."""
        if not table.assigned_key:
            return 0
        store = self.rows(table)
        markers = dict(store.folder.find(f"{PART_COLUMN}=*", f"{_LAST_ID_PREFIX}*"))
        max_ids = [
            int(marker.removeprefix(_LAST_ID_PREFIX)) for marker in markers.values()
        ]
        if unmarked_parts := [
            part for part in store.parts() if f"{PART_COLUMN}={part}" not in markers
        ]:
            max_ids += store.read(unmarked_parts).agg(F.max(table.key)).first()
        return max((max_id for max_id in max_ids if max_id is not None), default=0)

    def claim(self, load_name: str, input_kind: str, fingerprint: str) -> None:
        """Register a load's input fingerprint. Raises if a different one is already registered."""
        load_dir = self.folder / "loads" / validate_part_name(load_name)
        if load_dir.values(input_kind) not in ([], [fingerprint]):
            raise ValueError(
                f"the load {load_name!r} had other {input_kind}; give this one a new name"
            )
        (load_dir / f"{input_kind}={fingerprint}").make()

    def claimed(self, load_name: str, input_kind: str) -> list[str]:
        """Return a list containing the load's registered fingerprint, or an empty list."""
        return (self.folder / "loads" / validate_part_name(load_name)).values(
            input_kind
        )

    def append_rows(self, df: DataFrame, table: Table, part_name: str) -> None:
        """Append `df` as `part_name`, casting the table's columns by name without validation."""
        cast_exprs = [
            f"CAST({field.name} AS {field.data_type})" for field in table.fields
        ]
        self.rows(table).append(df.selectExpr(*cast_exprs), part_name)

    def movements(self) -> DataFrame:
        """Count the `rows` each load inserted (null `reason`) or rejected, by table and batch.

        All tables share one two-column scan, counted per file, so a group may have several rows.
        """
        stores = [
            get_store(table)
            for table in self.tables
            for get_store in (self.rows, self.quarantine)
        ]
        paths = [path for store in stores for path in store.paths()]
        reader = self.spark.read.schema(f"{BATCH_COLUMN} date, {REASON_COLUMN} string")
        file_counts_df = (
            reader.parquet(*paths, recursiveFileLookup=True)
            .groupBy("_metadata.file_path", BATCH_COLUMN, REASON_COLUMN)
            .agg(count("*").alias("rows"))
        )
        table_name, part_name = (
            regexp_extract("file_path", _TABLE_AND_PART_PATTERN, group)
            for group in (1, 2)
        )
        labels = create_map(
            *[lit(text) for t in self.tables for text in (t.name, t.label)]
        )
        return file_counts_df.withColumns(
            {"table_name": labels[table_name], PART_COLUMN: part_name}
        ).drop("file_path")

    def record(self, report_name: str, df: DataFrame, load_name: str) -> DataFrame:
        """Save a report for the load unless one already exists, and return the stored report."""
        report_table = AppendTable(
            self.folder / "reports" / report_name, df.schema.toDDL()
        )
        report_table.append(df, load_name)
        return report_table.read_part(load_name)


def record_last_id(part_dir: Folder, last_id: int) -> None:
    """Write the id high-water mark to a part's marker file, so later loads need not scan for it."""
    part_dir.write_text(f"{_LAST_ID_PREFIX}{last_id}", "")


def _latest_generation(root: Folder) -> int:
    return max(map(int, root.values(_GENERATION)), default=0)


def create_warehouse(
    spark: SparkSession, tables: Sequence[Table], location: str, reset: bool = False
) -> Warehouse:
    """Open the warehouse at `location`, creating it with empty tables if it does not exist.

    With `reset`, all tables are atomically replaced with empty ones.
    """
    root = Folder(spark, location)
    generation = _latest_generation(root)
    if reset or not generation:
        staging_dir = Scratch(root, DRAFT)
        definitions = [asdict(table) for table in tables]
        staging_dir.write_text(
            _DEFINITIONS_FILE, json.dumps(definitions, indent=2, ensure_ascii=False)
        )
        for table in tables:
            (staging_dir / f"{table.name}.parquet").make()
        staging_dir.move_to(root / f"{_GENERATION}={generation + 1}")
    warehouse = Warehouse(spark, location)
    if warehouse.tables != tuple(tables):
        raise ValueError(
            f"the warehouse at {location} was created with other tables or rules"
        )
    return warehouse


def publish_next_generation(
    warehouse: Warehouse,
    table_dfs: Mapping[Table, DataFrame],
    part_name: str,
    changed: Mapping[Table, DataFrame] | None = None,
) -> Warehouse:
    """Atomically replace all tables with `table_dfs`, writing each as the single part `part_name`.

    Id high-water marks, completed loads and feed progress carry over to the new generation.
    If given, `changed` must hold all rows with a new id; it is scanned instead of the new tables.
    """
    root = Folder(warehouse.spark, warehouse.location)
    next_generation = int(warehouse.folder.path.rpartition("=")[2]) + 1

    def stage_table(table: Table) -> None:
        old_store = warehouse.rows(table)
        new_store = AppendTable(staging_dir / f"{table.name}.parquet", old_store.schema)
        new_store.append(table_dfs[table], part_name)
        if table.assigned_key:
            id_source_df = changed[table] if changed else new_store.read()
            max_id = id_source_df.agg(F.max(table.key)).first()[0] or 0
            last_id = max(max_id, warehouse.last_id(table))
        for path in new_store.paths([part_name, *old_store.parts()]):
            part_dir = Folder(warehouse.spark, path)
            part_dir.make()
            if table.assigned_key:
                record_last_id(part_dir, last_id)

    with Scratch(root, DRAFT) as staging_dir:
        staging_dir.write_text(
            _DEFINITIONS_FILE, warehouse.folder.read_text(_DEFINITIONS_FILE)
        )
        map_concurrently(warehouse.spark, stage_table, warehouse.tables)
        for subfolder in ("loads", "feeds"):
            (warehouse.folder / subfolder).copy_to(staging_dir / subfolder)
        staging_dir.move_to(root / f"{_GENERATION}={next_generation}")
    return Warehouse(warehouse.spark, warehouse.location)
