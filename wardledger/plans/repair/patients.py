"""Patient upserts, which apply the updates that the insert-only load ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, unix_date, when

from wardledger.functions.text import normalize_for_comparison
from wardledger.functions.times import epoch_seconds, parse_timestamp
from wardledger.hospital import PATIENTS
from wardledger.operators.admission import (
    REASON_COLUMN,
    format_rejection_reasons,
    value_rules,
)
from wardledger.operators.cleaning import filter_not_null
from wardledger.session import run_concurrently
from wardledger.sinks.parts import SnapshotTable
from wardledger.sources.tables import LINES_SCHEMA, read_lines, read_table
from wardledger.workspace import resolve_output_folder


def get_latest_patients(lines: DataFrame) -> DataFrame:
    """Return the latest record for each patient, by batch date and then payment timestamp.

    Unparseable timestamps are treated as the earliest. Remaining ties are broken by attribute
    values in ascending order.
    """
    paid_at = epoch_seconds(parse_timestamp("ngay_thu"))
    sort_key = struct(
        -unix_date("batch_date"), isnull("paid"), -col("paid"), *PATIENTS.attributes
    )
    return (
        lines.groupBy(*PATIENTS.columns, "batch_date")
        .agg(F.max(paid_at).alias("paid"))
        .groupBy("ma_bn")
        .agg(F.min(sort_key).alias("latest"))
        .select("ma_bn", *[f"latest.{name}" for name in PATIENTS.attributes])
    )


def merge_patients(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Return all patients after the merge, labeled `inserted`, `updated` or `unchanged`.

    Change detection ignores case and trailing spaces.
    """

    def pack_attributes(patients: DataFrame, alias: str) -> DataFrame:
        return patients.select(
            "ma_bn",
            struct(*PATIENTS.attributes).alias(alias),
            struct(*normalize_for_comparison(patients, PATIENTS.attributes)).alias(
                f"{alias}_folded"
            ),
        )

    action = (
        when(isnull("old"), "inserted")
        .when(col("old_folded") != col("new_folded"), "updated")
        .otherwise("unchanged")
    )
    return (
        pack_attributes(existing, "old")
        .join(pack_attributes(latest, "new"), "ma_bn", "full")
        .withColumn("action", action)
        .withColumn("kept", expr("if(action = 'unchanged', old, new)"))
        .select("ma_bn", "kept.*", "action")
    )


def upsert_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest staged patient records into a versioned copy of the patient table.

    The copy is created on the first run for an `output`. Each merge writes a new snapshot, so
    readers see the previous one until the write completes. Lines with a missing name or text over
    the length limit are written to a quarantine table in the same folder.
    """
    folder = resolve_output_folder(spark, output, "patients")
    patients = SnapshotTable(folder / "patients", f"{PATIENTS.schema}, action string")
    quarantine = SnapshotTable(
        folder / "quarantine", f"{LINES_SCHEMA}, {REASON_COLUMN} string"
    )
    lines = filter_not_null(read_lines(spark, data_dir), ["ma_bn"]).withColumn(
        REASON_COLUMN, format_rejection_reasons(value_rules(PATIENTS))
    )

    def merge() -> None:
        if not patients.versions():
            patients.replace(read_table(spark, data_dir, PATIENTS))
        latest = get_latest_patients(lines.filter(isnull(REASON_COLUMN)))
        patients.replace(merge_patients(patients.read(), latest))

    run_concurrently(
        spark, merge, lambda: quarantine.replace(lines.filter(isnotnull(REASON_COLUMN)))
    )
    return patients.read()
