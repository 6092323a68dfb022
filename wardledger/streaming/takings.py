"""Streaming aggregations of collections by day and by cashier shift.

Late data is always accepted, so neither stream has a watermark. State stays small because it grows
with the date range rather than the number of lines. Each micro-batch writes only changed rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, to_date
from pyspark.sql.streaming import StreamingQuery

from wardledger.folders import Folder
from wardledger.functions.amounts import total
from wardledger.functions.text import normalize_text
from wardledger.functions.times import epoch_seconds, seconds_between, parse_timestamp
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.joins import overlaps_spans, compute_value_spans
from wardledger.plans.reports.charges import amount_totals
from wardledger.sinks.parts import UpsertTable
from wardledger.sources.tables import stream_lines
from wardledger.streaming.runner import FILES_PER_BATCH, start
from wardledger.workspace import resolve_output_folder, stage

MAX_SHIFT_GAP_SECONDS = 2 * 60 * 60

# Compacted parts are sorted by these columns, so time-range filters can skip most of their rows.
_SHIFT_KEY_COLUMNS = ["first_slot", "last_slot", "cashier"]


class DailyCollections:
    """Maintains a table of billed, waived and collected amounts by payment date and payer."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._totals = UpsertTable(
            folder / "totals",
            "paid_on date, doi_tuong string, lines bigint, "
            "billed double, waived double, collected double",
            ["paid_on", "doi_tuong"],
        )

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Lines with a missing or unparseable payment timestamp are grouped under a null date.
        """
        paid_on = to_date(parse_timestamp("ngay_thu")).alias("paid_on")
        grouped_lines = lines_df.groupBy(
            paid_on, normalize_text("doi_tuong").alias("doi_tuong")
        )
        totals_df = grouped_lines.agg(count("*").alias("lines"), *amount_totals())
        return start(
            totals_df, self._totals.update, self._folder, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest micro-batch."""
        return self._totals.read()


class CashierShifts:
    """Maintains a table of shifts by sessionizing each cashier's payments on gaps over two hours.

    Each micro-batch pre-aggregates its payments into two-hour slots, which are too short to contain
    such a gap. It reads only the stored shifts that overlap or are adjacent to those slots, and a
    late-arriving line that bridges two shifts merges them. A shift superseded by an extension or
    merge is deleted with a tombstone: a row whose `lines` is null.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._shifts = UpsertTable(
            folder / "shifts",
            "cashier string, first_slot bigint, last_slot bigint, "
            "first_paid timestamp_ntz, last_paid timestamp_ntz, lines bigint, collected double",
            _SHIFT_KEY_COLUMNS,
        )

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        payments_df = lines_df.select(
            normalize_text("nguoi_thu").alias("cashier"),
            parse_timestamp("ngay_thu").alias("paid"),
            "thuc_thu",
        )
        intervals_df = filter_not_null(payments_df, ["cashier", "paid"]).selectExpr(
            "cashier",
            "paid AS first_paid",
            "paid AS last_paid",
            "1 AS lines",
            "thuc_thu AS collected",
        )
        return start(intervals_df, self._add, self._folder, trigger_interval)

    def _add(self, payments_df: DataFrame, batch_id: int) -> None:
        with stage(
            _merge_payment_intervals(payments_df, _time_slot("first_paid"))
        ) as slots_df:
            padded_spans = [
                (low - 1, high + 1)
                for low, high in compute_value_spans(slots_df, "first_slot")
            ]
            existing_df = self._shifts.read(before=batch_id).filter("lines > 0")
            existing_df = existing_df.filter(
                overlaps_spans(padded_spans, "first_slot", "last_slot")
            )
            shifts_df = _merge_payment_intervals(
                existing_df.unionByName(slots_df), _shift_number()
            )
            tombstones_df = existing_df.select(*_SHIFT_KEY_COLUMNS).subtract(
                shifts_df.select(*_SHIFT_KEY_COLUMNS)
            )
            changes_df = shifts_df.join(
                existing_df, [*_SHIFT_KEY_COLUMNS, "lines"], "left_anti"
            ).unionByName(tombstones_df, allowMissingColumns=True)
            self._shifts.update(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return the shifts as of the latest micro-batch."""
        return self._shifts.read().filter("lines > 0").drop("first_slot", "last_slot")


def _time_slot(timestamp_column: str) -> Column:
    return floor(epoch_seconds(col(timestamp_column)) / MAX_SHIFT_GAP_SECONDS).cast(
        "bigint"
    )


def _shift_number() -> Column:
    """Number each cashier's shifts with a running count of gaps over `MAX_SHIFT_GAP_SECONDS`.

    Payment intervals may overlap, so each gap is measured from the latest preceding end time.
    """
    cashier_window = Window.partitionBy("cashier").orderBy("first_paid")
    previous_end = F.max("last_paid").over(
        cashier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = seconds_between(previous_end, col("first_paid"))
    return count_if(gap_seconds > MAX_SHIFT_GAP_SECONDS).over(cashier_window)


def _merge_payment_intervals(intervals_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge payment intervals into one row per cashier and `group_key`."""
    return (
        intervals_df.withColumn("group", group_key)
        .groupBy("cashier", "group")
        .agg(
            F.min("first_paid").alias("first_paid"),
            F.max("last_paid").alias("last_paid"),
            F.sum("lines").alias("lines"),
            total("collected").alias("collected"),
        )
        .drop("group")
        .withColumns(
            {
                "first_slot": _time_slot("first_paid"),
                "last_slot": _time_slot("last_paid"),
            }
        )
    )


def stream_daily_collections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the lines and return billed, waived and collected amounts by date and payer.

    Rerunning with the same `output` resumes from the checkpoint.
    """
    collections = DailyCollections(resolve_output_folder(spark, output, "collections"))
    collections.follow(
        stream_lines(spark, data_dir, FILES_PER_BATCH)
    ).awaitTermination()
    return collections.read()


def stream_cashier_shifts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the lines and return each cashier's shifts with the amounts collected.

    Rerunning with the same `output` resumes from the checkpoint.
    """
    shifts = CashierShifts(resolve_output_folder(spark, output, "shifts"))
    shifts.follow(stream_lines(spark, data_dir, FILES_PER_BATCH)).awaitTermination()
    return shifts.read()
