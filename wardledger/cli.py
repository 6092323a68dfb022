"""Normalize hospital billing exports into a validated warehouse and report on both."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from wardledger.folders import Folder
from wardledger.hospital import TABLES
from wardledger.jobs import JOBS, JOBS_BY_TOPIC
from wardledger.operators.profiling import table_row_counts
from wardledger.plans.audit.migration import compare_warehouses
from wardledger.plans.loading.load import LoadOptions, load_lines, new_load_name
from wardledger.plans.loading.normalize import normalize_folder
from wardledger.plans.loading.provisioning import import_tables, open_warehouse
from wardledger.plans.loading.summaries import load_summary, rejection_summary
from wardledger.plans.upkeep.compaction import compact
from wardledger.plans.upkeep.merging import merge_tables
from wardledger.plans.upkeep.withdrawal import roll_back_batch
from wardledger.session import build_session
from wardledger.sinks.catalog import register_tables
from wardledger.sinks.warehouse import Warehouse, create_warehouse
from wardledger.sources.documents import ENCODINGS
from wardledger.sources.tables import read_lines, read_table
from wardledger.streaming.exports import ExportWatcher


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *positionals: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for positional in positionals:
            command_parser.add_argument(positional)
        return command_parser

    create_parser = add_command("create", _create, "warehouse")
    create_parser.add_argument(
        "--reset", action="store_true", help="start again with empty tables"
    )
    create_parser.add_argument(
        "--take-in", metavar="DATA_DIR", help="copy in the tables of this folder"
    )
    create_parser.add_argument(
        "--database", help="declare the tables to Spark SQL under this name"
    )

    normalize_parser = add_command("normalize", _normalize, "exports", "warehouse")
    load_parser = add_command("load", _load, "data_dir", "warehouse")
    watch_parser = add_command("watch", _watch, "inbox", "output")
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep watching, such as "1 minute"'
    )
    watch_parser.add_argument(
        "--warehouse", help="also load what arrives into this warehouse"
    )
    for subparser in (normalize_parser, watch_parser):
        subparser.add_argument("--encoding", choices=ENCODINGS, default=ENCODINGS[0])
    for subparser in (normalize_parser, load_parser):
        subparser.add_argument(
            "--name", default=new_load_name(), help="repeat it to finish the load"
        )
    for subparser in (load_parser, watch_parser):
        subparser.add_argument(
            "--by-batch", action="store_true", help="each batch_date as if alone"
        )
    for subparser in (normalize_parser, load_parser, watch_parser):
        _add_load_options(subparser)

    add_command("compact", _compact, "warehouse")
    add_command("merge", _merge, "data_dir", "warehouse")
    add_command("withdraw", _withdraw, "data_dir", "warehouse").add_argument(
        "day", type=date.fromisoformat
    )
    add_command("compare", _compare, "left_dir", "right_dir")
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="the folder for the tables of a job that writes some"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parameter,
        help="a job's parameter: places=3",
    )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _add_load_options(parser: ArgumentParser) -> None:
    parser.set_defaults(by_batch=False)
    parser.add_argument(
        "--strict", action="store_true", help="a bad row refuses its whole table"
    )
    parser.add_argument(
        "--majority", action="store_true", help="settle disputed keys by vote"
    )
    parser.add_argument(
        "--repeatable-ids", action="store_true", help="number rows in sorted order"
    )
    parser.add_argument(
        "--time-format", action="append", default=[], help="for payment times"
    )


def _build_load_options(chosen: Namespace) -> LoadOptions:
    return LoadOptions(
        strict=chosen.strict,
        repeatable_ids=chosen.repeatable_ids,
        by_batch=chosen.by_batch,
        majority_wins=chosen.majority,
        time_formats=chosen.time_format,
    )


def _show_reports(*reports: DataFrame) -> None:
    for report_df in reports:
        report_df.show(100)


def _create(chosen: Namespace) -> None:
    """Create a warehouse if it does not exist."""
    warehouse = create_warehouse(
        build_session(), TABLES, chosen.warehouse, chosen.reset
    )
    if chosen.take_in:
        import_tables(warehouse, chosen.take_in)
    if chosen.database:
        register_tables(warehouse, chosen.database, replace=chosen.reset)
    print(f"The tables are in {warehouse.data_dir}")
    _show_reports(
        table_row_counts({table.label: warehouse.read(table) for table in TABLES})
    )


def _normalize(chosen: Namespace) -> None:
    """Load a directory of raw export files into a warehouse."""
    options = _build_load_options(chosen)
    result = normalize_folder(
        build_session(),
        chosen.exports,
        chosen.warehouse,
        chosen.name,
        options,
        chosen.encoding,
    )
    rejections_df = rejection_summary(result.warehouse, chosen.name)
    _show_reports(
        result.counts,
        result.set_aside.reasons(),
        rejections_df,
        result.preview,
        result.profile,
    )


def _load(chosen: Namespace) -> None:
    """Load billing lines from a data directory into a warehouse."""
    spark = build_session()
    warehouse = open_warehouse(spark, chosen.warehouse)
    load_lines(
        warehouse,
        read_lines(spark, chosen.data_dir),
        chosen.name,
        _build_load_options(chosen),
    )
    _show_reports(
        load_summary(warehouse, chosen.name), rejection_summary(warehouse, chosen.name)
    )


def _watch(chosen: Namespace) -> None:
    """Stage the export files added to a directory since the last run."""
    spark = build_session()
    warehouse = open_warehouse(spark, chosen.warehouse) if chosen.warehouse else None
    options = _build_load_options(chosen)
    watcher = ExportWatcher(
        Folder(spark, chosen.output), warehouse, options, chosen.encoding
    )
    watcher.run(Folder(spark, chosen.inbox), chosen.every)
    _show_reports(watcher.staging.files().groupBy("accepted").sum("staged", "dropped"))


def _compact(chosen: Namespace) -> None:
    """Compact a warehouse's tables into a few large, sorted files."""
    print(
        f"The tables are in {compact(Warehouse(build_session(), chosen.warehouse)).data_dir}"
    )


def _merge(chosen: Namespace) -> None:
    """Merge in the tables of another warehouse, remapping their surrogate keys."""
    spark = build_session()
    source_dfs = {table: read_table(spark, chosen.data_dir, table) for table in TABLES}
    outcomes_df = merge_tables(
        Warehouse(spark, chosen.warehouse), source_dfs, new_load_name()
    )
    _show_reports(outcomes_df.groupBy("table_name", "outcome").count())


def _withdraw(chosen: Namespace) -> None:
    """Roll back one daily batch in a warehouse built from these lines with `load --by-batch`."""
    spark = build_session()
    lines_df = read_lines(spark, chosen.data_dir)
    _show_reports(
        roll_back_batch(Warehouse(spark, chosen.warehouse), lines_df, chosen.day)
    )


def _compare(chosen: Namespace) -> None:
    """Compare two directories of warehouse tables, ignoring surrogate key values."""
    _show_reports(
        compare_warehouses(build_session(), chosen.left_dir, chosen.right_dir)
    )


def _list_jobs(chosen: Namespace) -> None:
    """List the jobs available to `run`."""
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}")


def _run(chosen: Namespace) -> None:
    """Run one job on a directory of tables."""
    job = JOBS[chosen.job]
    job_kwargs = dict(chosen.set)
    valid_params = list(inspect.signature(job).parameters)[2:]
    if job_kwargs.keys() - valid_params:
        raise SystemExit(
            f"the parameters of {chosen.job} are: {', '.join(valid_params) or 'none'}"
        )
    if chosen.output:
        if "output" not in valid_params:
            raise SystemExit(
                f"{chosen.job} writes no tables; use --save to keep its result"
            )
        job_kwargs["output"] = chosen.output
    result_df = job(build_session(), chosen.data_dir, **job_kwargs)
    if chosen.save:
        result_df.write.parquet(chosen.save)
    else:
        result_df.show(chosen.rows, truncate=False)
