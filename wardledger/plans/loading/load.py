"""Load staged lines into all seven warehouse tables."""

import logging
from collections.abc import Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, to_json, when, xxhash64

from wardledger.functions.text import normalize_text
from wardledger.hospital import (
    DIAGNOSIS,
    EXPORT_COLUMNS,
    PATIENTS,
    RECEIPTS,
    SERVICE_DETAILS,
    SERVICES,
    STAFF_ROLES,
    STAFFS,
    TABLES,
    VISITS,
)
from wardledger.model import Table
from wardledger.operators.admission import BATCH_COLUMN, REASON_COLUMN, SINCE_COLUMN
from wardledger.operators.joins import join_skewed, build_range_filter
from wardledger.operators.profiling import fingerprint
from wardledger.operators.sets import deduplicate_entities
from wardledger.plans.loading import candidates
from wardledger.session import submit
from wardledger.sinks.inserts import InsertOptions, insert_candidates
from wardledger.sinks.parts import PART_COLUMN
from wardledger.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions(InsertOptions):
    """Options for building candidate rows, in addition to the inherited insert options.

    Lines are loaded as one batch by default. `by_batch` gives the same result as loading each
    `batch_date` separately in chronological order, but in a single pass. With `majority_wins`, a
    service, patient or receipt with conflicting lines resolves to its most frequent version
    instead of being rejected. `time_formats` are datetime patterns for payment times that are
    neither ISO nor day-first.
    """

    by_batch: bool = False
    majority_wins: bool = False
    time_formats: Sequence[str] = ()


def new_load_name() -> str:
    """Generate a unique load name from the UTC timestamp and a random suffix."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    name: str,
    options: LoadOptions = LoadOptions(),
) -> str:
    """Insert the new, valid rows of `lines` into the warehouse, and quarantine the invalid ones.

    Existing rows and ids never change. `lines` is read once per table, so it should be
    materialized or staged.

    `name` identifies this input, and reusing it for different lines raises an error. Rerunning a
    load under the same name processes only the unfinished tables. Under a new name all lines are
    revalidated, and only rows that are new or have since become valid are inserted. Returns the
    fingerprint of the lines.
    """
    lines_fingerprint = fingerprint(_select_load_columns(lines, options))
    warehouse.claim(name, "lines", lines_fingerprint)
    load_tables(warehouse, TABLES, lines, name, options)
    return lines_fingerprint


def load_tables(
    warehouse: Warehouse,
    tables: Collection[Table],
    lines: DataFrame,
    name: str,
    options: LoadOptions,
) -> None:
    """Run the load `name` for the given tables.

    Their parent tables must be in `tables` or already loaded under the same name.
    """
    _Load(warehouse, _select_load_columns(lines, options), name, options).run(tables)


def matches_single_load(
    warehouse: Warehouse,
    lines: DataFrame,
    options: LoadOptions,
    lines_fingerprint: str | None = None,
) -> bool:
    """Return whether the tables contain only one completed load of exactly these lines.

    The lines are read only if their fingerprint is not given.
    """
    first_parts, *other_parts = (
        warehouse.rows(table).parts() for table in warehouse.tables
    )
    if len(first_parts) != 1 or any(parts != first_parts for parts in other_parts):
        return False
    lines_fingerprint = lines_fingerprint or fingerprint(
        _select_load_columns(lines, options)
    )
    return warehouse.claimed(first_parts[0], "lines") == [lines_fingerprint]


def _select_load_columns(lines: DataFrame, options: LoadOptions) -> DataFrame:
    return lines.selectExpr(
        *EXPORT_COLUMNS, *([BATCH_COLUMN] if options.by_batch else [])
    )


class _Load:
    """Runs a load's seven inserts, starting each as soon as its parent tables are published."""

    def __init__(
        self, warehouse: Warehouse, lines: DataFrame, name: str, options: LoadOptions
    ) -> None:
        self.warehouse = warehouse
        self.lines = lines
        self.name = name
        self.options = options
        self.steps = {
            STAFFS: self._staffs,
            SERVICES: self._services,
            PATIENTS: self._patients,
            RECEIPTS: self._receipts,
            VISITS: self._visits,
            DIAGNOSIS: self._diagnosis,
            SERVICE_DETAILS: self._details,
        }

    def run(self, tables: Collection[Table]) -> None:
        spark = self.warehouse.spark
        requested = [table for table in self.steps if table in tables]
        pending = [
            table
            for table in requested
            if not self.warehouse.rows(table).has(self.name)
        ]
        _log.info(
            "Load %s: %d of %d tables to do", self.name, len(pending), len(requested)
        )
        if not pending:
            return
        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(len(pending) + 1) as pool:
            self._receipt_range = submit(spark, pool, self._find_receipt_range)
            for table in pending:
                parent_labels = {
                    field.refers_to for field in table.foreign_keys
                } & futures.keys()
                parent_futures = [futures[label] for label in parent_labels]
                futures[table.label] = submit(
                    spark, pool, self._after, parent_futures, table
                )
        for future in futures.values():
            future.result()

    def _find_receipt_range(self) -> Column:
        """Build a range filter to prune receipts from other loads. A first load needs no pruning."""
        table_stores = (
            self.warehouse.rows(table) for table in (RECEIPTS, VISITS, SERVICE_DETAILS)
        )
        if all(part == self.name for store in table_stores for part in store.parts()):
            return lit(True)
        return build_range_filter(self.lines, "so_bien_lai")

    def _after(self, parent_futures: list[Future], table: Table) -> None:
        for future in parent_futures:
            future.result()
        self.steps[table]()

    def _staffs(self) -> None:
        self._insert(STAFFS, candidates.staff_candidates(self.lines))

    def _services(self) -> None:
        df = candidates.service_candidates(self.lines, self.options.majority_wins)
        self._insert(SERVICES, df)

    def _patients(self) -> None:
        df = candidates.patient_candidates(self.lines, self.options.majority_wins)
        self._insert(PATIENTS, df)

    def _receipts(self) -> None:
        staff_lookup, parent_tables = self._staff_lookup
        df = candidates.receipt_candidates(
            self.lines,
            staff_lookup,
            self.options.majority_wins,
            self.options.time_formats,
        )
        self._insert(RECEIPTS, df, parent_tables, self._receipt_range.result())

    def _visits(self) -> None:
        staff_lookup, parent_tables = self._staff_lookup
        df = candidates.visit_candidates(self.lines, staff_lookup)
        self._insert(
            VISITS,
            df,
            [PATIENTS, RECEIPTS, *parent_tables],
            self._receipt_range.result(),
        )

    def _diagnosis(self) -> None:
        visits = self._parent(VISITS)
        df = candidates.diagnosis_candidates(self.lines, visits)
        self._insert(DIAGNOSIS, df, scope=build_range_filter(visits, "visit_id"))

    def _details(self) -> None:
        df = candidates.detail_candidates(self.lines, self._parent(VISITS))
        self._insert(SERVICE_DETAILS, df, [SERVICES], self._receipt_range.result())

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        parent_tables: Sequence[Table] = (),
        scope: Column | None = None,
    ) -> None:
        insert_candidates(
            self.warehouse,
            table,
            df,
            self.name,
            parents={parent.label: self._parent(parent) for parent in parent_tables},
            scope=scope,
            options=self.options,
            explain=lambda rejected: (
                self._name_refused_staff(rejected, table)
                if STAFFS in parent_tables
                else rejected
            ),
        )

    def _name_refused_staff(self, rejected: DataFrame, table: Table) -> DataFrame:
        """Null out the placeholder ids of rejected staff and put their roles and names in `detail`."""
        staff_lookup, _ = self._staff_lookup
        detail_fields = []
        for column in (
            f.name for f in table.foreign_keys if f.refers_to == STAFFS.label
        ):
            role = column.removesuffix("_id")
            is_parent_missing = col(REASON_COLUMN).contains(f"no_parent:{column}")
            rejected = join_skewed(
                rejected, staff_lookup.toDF(column, role), [column], "left"
            )
            rejected = rejected.withColumn(
                column, when(~is_parent_missing, col(column))
            )
            detail_fields.append(when(is_parent_missing, col(role)).alias(role))
        detail = nullif(to_json(struct(*detail_fields)), lit("{}"))
        return rejected.withColumn("detail", detail).drop(*STAFF_ROLES)

    def _parent(self, table: Table) -> DataFrame:
        """Read the parent rows the lines can reference, with the batch each became available in."""
        df = self.warehouse.rows(table).read()
        if "so_bien_lai" in table.columns:
            df = df.filter(self._receipt_range.result())
        available_since = when(col(PART_COLUMN) == self.name, col(BATCH_COLUMN))
        return df.withColumn(SINCE_COLUMN, available_since).drop(
            PART_COLUMN, BATCH_COLUMN
        )

    @cached_property
    def _staff_lookup(self) -> tuple[DataFrame, list[Table]]:
        """The staff lookup table, and the parent tables to validate the resolved ids against.

        Names rejected by this load get placeholder ids that are not in the staff table. A row with
        such a name then fails its foreign key check and is quarantined, instead of being silently
        dropped by the lookup.
        """
        existing_staff = self.warehouse.read(STAFFS)
        rejected_staff = self.warehouse.quarantine(STAFFS).read_part(self.name)
        if rejected_staff.isEmpty():
            return existing_staff, []
        rejected_names = deduplicate_entities(rejected_staff, ["staff_name"])
        placeholder_id = xxhash64(normalize_text("staff_name")).bitwiseOR(-(2**63))
        return existing_staff.unionByName(
            rejected_names.withColumn("staff_id", placeholder_id)
        ), [STAFFS]
