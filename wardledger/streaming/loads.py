"""Incremental warehouse loads from a stream of export batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardledger.plans.loading.load import LoadOptions, load_lines
from wardledger.plans.loading.provisioning import create_writable_copy
from wardledger.plans.loading.summaries import load_summary
from wardledger.sinks.parts import PART_COLUMN
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.tables import stream_lines
from wardledger.streaming.runner import start
from wardledger.workspace import stage


class WarehouseStreamLoader:
    """Incrementally loads a warehouse from a stream of complete batches in chronological order.

    A micro-batch may contain several export batches; the result is the same as loading them
    sequentially. The load name includes the micro-batch ID, so a replay after a failure is
    idempotent and loads only the remaining tables.
    """

    def __init__(self, warehouse: Warehouse, name: str = "feed") -> None:
        self._warehouse = warehouse
        self._name = name

    def follow(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start(
            lines_df,
            self._load,
            self._warehouse.folder / "feeds" / self._name,
            trigger_interval,
        )

    def _load(self, lines_df: DataFrame, batch_id: int) -> None:
        # Stage as Parquet: a micro-batch has no column pruning, and each table needs few columns.
        with stage(lines_df) as staged_df:
            load_name = f"{self._name}.{batch_id}"
            load_lines(
                self._warehouse, staged_df, load_name, LoadOptions(by_batch=True)
            )

    def summary(self) -> DataFrame:
        """Return this stream's cumulative inserted and rejected row counts per table."""
        is_stream_load = col(PART_COLUMN).startswith(f"{self._name}.")
        return load_summary(self._warehouse, is_stream_load).drop("held_back")


def stream_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the lines into a copy of the stored tables by batch and return the load counts.

    Rerunning with the same `output` resumes from the checkpoint.
    """
    loader = WarehouseStreamLoader(create_writable_copy(spark, data_dir, output))
    loader.follow(stream_lines(spark, data_dir)).awaitTermination()
    return loader.summary()
