"""Row-by-row reference implementation of the seven-table load in pure Python."""

from collections import Counter, defaultdict

from tests.support.plain_values import (
    fold,
    normalize_values,
    serial_to_timestamp,
    written_time,
)
from tests.support.tables import read_rows
from wardledger.hospital import STAFF_ROLES, TABLE_BY_LABEL, TABLES
from wardledger.model import Table

_REQUIRED_COLUMNS = {
    "Services": ["ma_dv"],
    "Patients": ["ma_bn"],
    "Receipts": ["so_bien_lai", "nguoi_thu"],
    "Visits": ["ma_bn", "so_bien_lai", "bac_si_chi_dinh", "nguoi_tiep_nhan"],
    "Diagnosis": [],
    "ServiceDetails": ["ma_dv"],
}


class PlainWarehouse:
    """In-memory warehouse of rows keyed by table label, optionally seeded from `data_dir`."""

    def __init__(self, data_dir: str | None = None, majority: bool = False) -> None:
        self.majority = majority
        self.rows = {
            t.label: read_rows(data_dir, t.name) if data_dir else [] for t in TABLES
        }

    def load(self, lines: list[dict], strict: bool = False) -> dict[str, Counter]:
        """Load one batch and return the `pending`, `rejected` and `inserted` counts per table."""
        return {
            t.label: self.insert(t, self._proposals(t, lines), strict) for t in TABLES
        }

    def _proposals(self, table: Table, lines: list[dict]) -> list[dict]:
        if table.label == "Staffs":
            names = [line[role] for line in lines for role in STAFF_ROLES]
            return [{"staff_name": name} for name in names if name is not None]
        lines = [
            line
            for line in lines
            if None not in map(line.get, _REQUIRED_COLUMNS[table.label])
        ]
        if table.label in ("Services", "Patients"):
            return lines
        if table.label in ("Receipts", "Visits"):
            staff_ids = {
                fold(row["staff_name"]): row["staff_id"] for row in self.rows["Staffs"]
            }
            return [_resolve_line(line, staff_ids) for line in lines]
        visit_ids = defaultdict(list)
        for visit in self.rows["Visits"]:
            visit_ids[visit["ma_bn"], visit["so_bien_lai"]].append(visit["visit_id"])
        return [
            line | {"visit_id": visit_id, "mien_giam": line["mien_giam"] or 0.0}
            for line in lines
            for visit_id in visit_ids[line["ma_bn"], line["so_bien_lai"]]
        ]

    def insert(self, table: Table, rows: list[dict], strict: bool = False) -> Counter:
        """Deduplicate, validate and insert the candidate rows for one table."""
        stored_rows = self.rows[table.label]
        existing_keys = {
            t.label: {fold(row[t.key]) for row in self.rows[t.label]} for t in TABLES
        }
        existing_values = {
            normalize_values(map(row.get, table.content)) for row in stored_rows
        }
        if self.majority and not table.assigned_key:
            rows = _deduplicate_by_majority(
                rows, [name.removesuffix("_id") for name in table.content]
            )
        candidate_values = {
            normalize_values(map(row.get, table.content)) for row in rows
        }
        pending = [
            dict(zip(table.content, values))
            for values in candidate_values - existing_values
            if not (table.stored_key_wins and values[0] in existing_keys[table.label])
        ]
        key_counts = Counter(
            [*existing_keys[table.label], *(row.get(table.key) for row in pending)]
        )
        valid = [
            row
            for row in pending
            if (table.assigned_key or key_counts[row[table.key]] == 1)
            and _satisfies_constraints(row, table, existing_keys)
        ]
        inserted = [] if strict and len(valid) < len(pending) else valid
        if table.assigned_key:
            max_id = max((row[table.key] for row in stored_rows), default=0)
            inserted = [
                row | {table.key: max_id + n} for n, row in enumerate(inserted, start=1)
            ]
        stored_rows += inserted
        return Counter(
            pending=len(pending),
            rejected=len(pending) - len(valid),
            inserted=len(inserted),
        )


def _deduplicate_by_majority(rows: list[dict], columns: list[str]) -> list[dict]:
    """Keep the most frequent row version per key, breaking ties by the smallest raw values."""
    version_counts = Counter(normalize_values(map(row.get, columns)) for row in rows)
    rows_by_key = {}

    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in columns]
        return -version_counts[normalize_values(values)], [
            (value is not None, value) for value in values
        ]

    for row in sorted(rows, key=sort_key):
        rows_by_key.setdefault(fold(row[columns[0]]), row)
    return list(rows_by_key.values())


def _resolve_line(line: dict, staff_ids: dict[str, int]) -> dict:
    """Parse timestamps and look up staff IDs. Unknown names are kept as invalid foreign keys."""
    names = {role: fold(line[role]) for role in STAFF_ROLES}
    return {
        **line,
        **{f"{role}_id": staff_ids.get(name, name) for role, name in names.items()},
        "ngay_thu": written_time(line["ngay_thu"]),
        "ngay_vao": serial_to_timestamp(line["ngay_vao"]),
        "ngay_ra": serial_to_timestamp(line["ngay_ra"]),
    }


def _satisfies_constraints(
    row: dict, table: Table, existing_keys: dict[str, set]
) -> bool:
    for field in table.fields:
        value = row.get(field.name)
        if value is None:
            if field.required and field.name in row:
                return False
        elif field.max_length and len(value) > field.max_length:
            return False
        elif field.refers_to and value not in existing_keys[field.refers_to]:
            return False
    return True


def resolve_surrogate_keys(tables: dict[str, list[dict]]) -> dict[str, Counter]:
    """Count each table's normalized rows, replacing surrogate keys with the referenced rows."""
    rows_by_id: dict[str | None, dict] = defaultdict(dict)
    row_counts = {}
    for label, table in TABLE_BY_LABEL.items():
        fields = [field for field in table.fields if field.name in table.content]
        rows = [
            tuple(
                rows_by_id[f.refers_to].get(row[f.name], fold(row[f.name]))
                for f in fields
            )
            for row in tables[label]
        ]
        if table.assigned_key:
            rows_by_id[label] = dict(
                zip((row[table.key] for row in tables[label]), rows)
            )
        row_counts[label] = Counter(rows)
    return row_counts


def group_by_batch(lines: list[dict]) -> dict:
    """Group lines by `batch_date` in ascending order."""
    batch_dates = sorted({line["batch_date"] for line in lines})
    return {
        day: [line for line in lines if line["batch_date"] == day]
        for day in batch_dates
    }
