"""Incremental staging and loading of export files with Structured Streaming."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from wardledger.folders import Folder
from wardledger.operators.admission import BATCH_COLUMN
from wardledger.plans.ingest.staging import StagingArea, parse_exports
from wardledger.plans.loading.load import LoadOptions, load_lines, new_load_name
from wardledger.plans.loading.provisioning import open_warehouse
from wardledger.plans.loading.summaries import batch_summary
from wardledger.sinks.warehouse import Warehouse
from wardledger.sources.archive import unpack_archive
from wardledger.sources.files import many_small_files, read_skipped_files, stream_files
from wardledger.sources.tables import read_archive
from wardledger.streaming.runner import FILES_PER_BATCH, start
from wardledger.workspace import resolve_output_folder, stage

SWEEP_INTERVAL_SECONDS = 60 * 60
MONTH_FIRST_TIMESTAMP_FORMAT = "M/d/yyyy H:mm"


class ExportWatcher:
    """Ingests each file that arrives in a folder into `staging` exactly once.

    If a `warehouse` is given, the files of each micro-batch are also loaded into it: as one batch,
    or as one batch per `batch_date=<day>` subfolder if `options.by_batch` is set. Load names are
    derived from the watcher's `folder`, so multiple watchers can load the same warehouse in turn.
    """

    def __init__(
        self,
        folder: Folder,
        warehouse: Warehouse | None = None,
        options: LoadOptions = LoadOptions(),
        encoding: str = "UTF-16",
        numbered: bool = False,
    ) -> None:
        self._folder = folder
        self._warehouse = warehouse
        self._options = options
        self._encoding = encoding
        self._numbered = numbered
        self._name = f"watcher-{sha256(folder.uri.encode()).hexdigest()[:12]}"
        self.staging = StagingArea(folder / "staging")

    def run(self, inbox: Folder, trigger_interval: str | None = None) -> None:
        """Run the streaming query until it terminates, quarantining skipped files every hour."""
        with many_small_files(inbox.spark):
            query = self.watch(inbox, trigger_interval)
            while not query.awaitTermination(SWEEP_INTERVAL_SECONDS):
                self.sweep(inbox)

    def watch(
        self,
        inbox: Folder,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Quarantine skipped files, then start or resume the streaming query.

        Files, or whole batch folders, must be placed in `inbox` atomically, e.g. by a rename.
        """
        self.sweep(inbox)
        files_df = stream_files(
            inbox, None if self._options.by_batch else files_per_batch, self._numbered
        )
        return start(files_df, self._take, self._folder, trigger_interval)

    def sweep(self, inbox: Folder) -> None:
        """Quarantine new empty and hidden files, which the streaming file source skips."""
        known_files_df = self.staging.files_without_records()
        with stage(
            read_skipped_files(inbox, self._numbered).join(
                known_files_df, "path", "left_anti"
            )
        ) as new_files_df:
            if not new_files_df.isEmpty():
                self.staging.add(
                    parse_exports(new_files_df, self._encoding),
                    f"swept-{new_load_name()}",
                )

    def _take(self, files_df: DataFrame, batch_id: int) -> None:
        self.staging.add(parse_exports(files_df, self._encoding), str(batch_id))
        if self._warehouse:
            lines_df = self.staging.lines(str(batch_id), dated=self._options.by_batch)
            load_lines(
                self._warehouse, lines_df, f"{self._name}.{batch_id}", self._options
            )


def stream_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the archived export files into the staging table and return a per-file report.

    The files are extracted to `<output>/inbox`. Rerunning with the same `output` stages only
    unprocessed files.
    """
    output_folder = resolve_output_folder(spark, output, "watched-exports")
    unpack_archive(read_archive(spark, data_dir), output_folder / "inbox")
    watcher = ExportWatcher(output_folder, numbered=True)
    watcher.run(output_folder / "inbox")
    return watcher.staging.files()


def watch_export_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoding: str = "auto",
    time_formats: Sequence[str] = (MONTH_FIRST_TIMESTAMP_FORMAT,),
) -> DataFrame:
    """Stream the archived export files into a warehouse and return load counts per week.

    Files are batched by the week they were received, starting on Monday. Each batch is validated
    against the data loaded in earlier weeks. Rerunning with the same `output` loads only
    unprocessed files.
    """
    output_folder = resolve_output_folder(spark, output, "export-feed")
    archive_df = read_archive(spark, data_dir)
    week_start = trunc(to_date("received_at"), "week")
    unpack_archive(
        archive_df, output_folder / "inbox", concat(lit(f"{BATCH_COLUMN}="), week_start)
    )
    warehouse = open_warehouse(spark, (output_folder / "warehouse").path)
    options = LoadOptions(by_batch=True, time_formats=time_formats)
    ExportWatcher(output_folder, warehouse, options, encoding, numbered=True).run(
        output_folder / "inbox"
    )
    summary_df = batch_summary(
        warehouse, archive_df.select(week_start.alias(BATCH_COLUMN))
    )
    return summary_df.withColumnRenamed(BATCH_COLUMN, "week_start")
