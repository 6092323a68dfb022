"""Build candidate rows for each warehouse table from staged billing lines.

Each builder returns the distinct rows of its table's content columns, keeping the
lexicographically smallest spelling. Lines with a `batch_date` are deduplicated per batch. With
`majority_wins`, only the most frequent version of each key is kept.

Patients and receipts repeat across many lines, so exact duplicates are dropped first, using a hash
aggregate with map-side partial aggregation. Text normalization, timestamp parsing and joins then
run only on the remaining rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardledger.functions.text import normalize_for_comparison
from wardledger.hospital import (
    BILL_KEY,
    CHARGE_KEY,
    CHARGE_DEFAULTS,
    CHARGE_REQUIRED_COLUMNS,
    DIAGNOSIS,
    PATIENTS,
    RECEIPTS,
    SERIAL_DATE_COLUMNS,
    SERVICES,
    STAFF_ROLES,
    VISIT_KEY,
    VISIT_REQUIRED_COLUMNS,
    VISIT_ROLES,
)
from wardledger.model import Table
from wardledger.operators.admission import (
    BATCH_COLUMN,
    SINCE_COLUMN,
    parent_has_arrived,
    batch_columns,
)
from wardledger.operators.cleaning import (
    convert_serial_dates,
    fill_defaults,
    filter_not_null,
    parse_datetimes,
)
from wardledger.operators.joins import attach_parent_key, lookup_roles
from wardledger.operators.sets import (
    COPIES_COLUMN,
    get_most_frequent_versions,
    count_copies,
    deduplicate_entities,
    drop_exact_duplicates,
    union_role_values,
)

RECEIPT_FIELDS = ["so_bien_lai", "ngay_thu", "nguoi_thu", *SERIAL_DATE_COLUMNS]


def _select_fields(
    lines: DataFrame, columns: Sequence[str], required_columns: Sequence[str]
) -> DataFrame:
    return filter_not_null(lines, required_columns).selectExpr(
        *columns, *batch_columns(lines)
    )


def _repartition_by_content(df: DataFrame) -> DataFrame:
    """Co-locate all spellings and batches of a row so that grouping them needs no further shuffle.

    The aggregation's own shuffle would carry every string twice: normalized and original. `df`
    must be free of exact duplicates, as they would all land in one partition and cause skew.
    """
    if not batch_columns(df):
        return df
    return df.repartition(*normalize_for_comparison(df, df.drop(BATCH_COLUMN).columns))


def _select_versions(
    version_counts: DataFrame, table: Table, majority_wins: bool
) -> DataFrame:
    if majority_wins:
        return get_most_frequent_versions(
            version_counts, [table.key, *batch_columns(version_counts)]
        )
    return deduplicate_entities(
        _repartition_by_content(version_counts.drop(COPIES_COLUMN))
    )


def parse_receipt_times(receipts: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the payment, admission and discharge times; unparseable values become null."""
    return parse_datetimes(
        convert_serial_dates(receipts, SERIAL_DATE_COLUMNS), "ngay_thu", formats
    )


def staff_candidates(lines: DataFrame) -> DataFrame:
    """Return the distinct names across the four staff role columns."""
    return union_role_values(lines, STAFF_ROLES, "staff_name", per=batch_columns(lines))


def service_candidates(lines: DataFrame, majority_wins: bool = False) -> DataFrame:
    """Return the candidate versions of each service code."""
    return _select_versions(
        count_copies(_select_fields(lines, SERVICES.columns, ["ma_dv"])),
        SERVICES,
        majority_wins,
    )


def patient_candidates(lines: DataFrame, majority_wins: bool = False) -> DataFrame:
    """Return the candidate versions of each patient id."""
    return _select_versions(
        count_copies(_select_fields(lines, PATIENTS.columns, ["ma_bn"])),
        PATIENTS,
        majority_wins,
    )


def receipt_candidates(
    lines: DataFrame,
    staffs: DataFrame,
    majority_wins: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the candidate versions of each receipt number whose cashier is in `staffs`."""
    version_counts = count_copies(
        _select_fields(lines, RECEIPT_FIELDS, ["so_bien_lai", "nguoi_thu"])
    )
    parsed = parse_receipt_times(version_counts, time_formats)
    # Pick the majority version before the lookup so that tie-breaking is independent of cashier ids.
    receipts = (
        _select_versions(parsed, RECEIPTS, majority_wins)
        if majority_wins
        else parsed.drop(COPIES_COLUMN)
    )
    return lookup_roles(
        receipts, staffs, {"nguoi_thu": True}, "staff_name", "staff_id"
    ).distinct()


def visit_candidates(lines: DataFrame, staffs: DataFrame) -> DataFrame:
    """Return the visits from lines whose ordering doctor and receptionist are in `staffs`."""
    required_by_role = {role: role in VISIT_REQUIRED_COLUMNS for role in VISIT_ROLES}
    raw_visits = drop_exact_duplicates(
        _select_fields(lines, VISIT_KEY, VISIT_REQUIRED_COLUMNS)
    )
    visits = lookup_roles(
        raw_visits, staffs, required_by_role, "staff_name", "staff_id"
    )
    return deduplicate_entities(_repartition_by_content(visits))


def diagnosis_candidates(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each line's diagnosis, even if all null, to every visit of its patient and receipt."""
    diagnosis_columns = [name for name in DIAGNOSIS.content if name != "visit_id"]
    raw_diagnoses = drop_exact_duplicates(
        _select_fields(lines, [*BILL_KEY, *diagnosis_columns], BILL_KEY)
    )
    diagnoses = deduplicate_entities(_repartition_by_content(raw_diagnoses))
    return _attach_visit_ids(diagnoses, visits).drop(*BILL_KEY)


def detail_candidates(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Join each charge to every visit of its patient and receipt.

    Duplicate lines collapse into one charge, and charges fan out when a receipt has several
    visits. `reconcile_collections` quantifies both effects.
    """
    charges = fill_defaults(
        _select_fields(lines, CHARGE_KEY, CHARGE_REQUIRED_COLUMNS), CHARGE_DEFAULTS
    )
    return _attach_visit_ids(deduplicate_entities(charges), visits).drop("ma_bn")


def _attach_visit_ids(df: DataFrame, visits: DataFrame) -> DataFrame:
    if not batch_columns(df):
        return attach_parent_key(df, visits, BILL_KEY, "visit_id")
    return (
        attach_parent_key(df, visits, BILL_KEY, "visit_id", SINCE_COLUMN)
        .filter(parent_has_arrived())
        .drop(SINCE_COLUMN)
    )
