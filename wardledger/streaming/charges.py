"""Streaming deduplication of charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.folders import Folder
from wardledger.hospital import (
    CHARGE_KEY,
    CHARGE_DEFAULTS,
    CHARGE_REQUIRED_COLUMNS,
    EXPORT_FIELDS,
    SERVICE_DETAILS,
    VISITS,
)
from wardledger.model import to_ddl_schema
from wardledger.operators.cleaning import (
    fill_defaults,
    filter_not_null,
    normalize_text_columns,
)
from wardledger.operators.joins import join_skewed, build_range_filter
from wardledger.plans.reports.charges import join_details_to_visits
from wardledger.sinks.parts import PART_COLUMN, AppendTable
from wardledger.sources.tables import read_table, stream_lines
from wardledger.streaming.runner import FILES_PER_BATCH, start
from wardledger.workspace import resolve_output_folder, stage


class ChargeDeduplicator:
    """Appends each charge that is not already stored or emitted, however late it arrives.

    The output table serves as the deduplication state. A streaming `dropDuplicates` would copy every
    charge to its state store forever and shuffle all duplicates to one task without pre-aggregating.
    """

    def __init__(self, folder: Folder, details: DataFrame, visits: DataFrame) -> None:
        self._folder = folder
        schema = to_ddl_schema(
            field for field in EXPORT_FIELDS if field.name in CHARGE_KEY
        )
        self._passed_on = AppendTable(folder / "charges", schema)
        self._stored = _select_charges(join_details_to_visits(details, visits))

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        charges_df = normalize_text_columns(
            _select_charges(filter_not_null(lines_df, CHARGE_REQUIRED_COLUMNS))
        )
        return start(charges_df, self._pass_on, self._folder, trigger_interval)

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        with stage(batch_df.distinct()) as staged_df:
            existing_df = self._stored.unionByName(self.read()).filter(
                build_range_filter(staged_df, "so_bien_lai")
            )
            new_df = join_skewed(
                staged_df, existing_df, CHARGE_KEY, "left_anti", nulls_equal=True
            )
            self._passed_on.append(new_df, str(batch_id))

    def read(self) -> DataFrame:
        """Return the charges emitted so far."""
        return self._passed_on.read().drop(PART_COLUMN)


def _select_charges(df: DataFrame) -> DataFrame:
    return fill_defaults(df, CHARGE_DEFAULTS).select(*CHARGE_KEY)


def stream_new_charges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the billing lines and return the distinct charges that are not already stored.

    A later run with the same `output` resumes from the checkpoint.
    """
    details, visits = (
        read_table(spark, data_dir, table) for table in (SERVICE_DETAILS, VISITS)
    )
    deduplicator = ChargeDeduplicator(
        resolve_output_folder(spark, output, "new-charges"), details, visits
    )
    deduplicator.follow(
        stream_lines(spark, data_dir, FILES_PER_BATCH)
    ).awaitTermination()
    return deduplicator.read()
