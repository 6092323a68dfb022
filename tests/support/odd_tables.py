"""Generate small random tables of edge cases that still satisfy the input constraints.

All names, card numbers, phone numbers and malformed files are synthetic.
"""

import json
import unicodedata
from datetime import date, datetime, timedelta
from random import Random

from wardledger.hospital import (
    EXPORT_COLUMNS,
    EXPORT_FIELDS,
    MEASURES,
    STAFF_ROLES,
    VISIT_ROLES,
)

_BATCH_DATES = [
    date(2023, 2, 1),
    date(2023, 2, 28),
    date(2023, 4, 1),
    date(2024, 1, 15),
]
_PATIENT_IDS = [-5, 0, *range(1, 23), 2**53, 2**53 + 1, 2**63 - 1]
_RECEIPT_NUMBERS = [-(2**63), -10, 0, *range(100, 155), 2**63 - 1]
_CODES = [
    "",
    " DV1",
    "ĐV2",
    "C" * 50,
    "C" * 51,
    *[f"DV{number}" for number in range(12)],
]
_STORED_STAFF = [
    "An",
    "Anh ",
    "Bình",
    "Binh",
    " Chi",
    "Đào  Lê",
    "dao le",
    "",
    "Xuân Mai",
    "Vy",
]
_STAFF = [*_STORED_STAFF, "Dung", "Em 😀", "Giang", "N" * 255, "N" * 256]
_VALID_TIME_STRINGS = [
    "2023-01-05T08:30:00",
    "2023-01-05 10:30:00",
    "2023-01-05T12:30:00.002",
    " 5/1/2023 8:30 ",
    "2023-01-31T23:59:59.999",
    "01/02/2023 1:00:01",
    "2023-03-12 02:30:00",
    "2023-03-12",
    "29/2/2024",
    "1753-01-01",
    "9999-12-31T23:59:59.998",
]
_INVALID_TIME_STRINGS = [
    "2023-02-30",
    "2023-01",
    "1752-12-31",
    "5/1/2023 24:00",
    "2023-01-05T08:30",
    "2023-01-05\n",
    "9999-12-31T23:59:59.999",
]
_SERIAL_DATE_VALUES = [
    None,
    0.0,
    60.0,
    -1.25,
    44927.99999999,
    44927.354166666664,
    44930.5,
    45000.25,
    1e300,
]
_AMOUNTS = [None, 0.0, -0.0, 1.0, 1.0, 0.5, -100.0, 100.0, 100.0, 2500.25]
_SECONDARY_CODES = [None, "", " ; ,", "i10; I10 ,j00", "K29;;E11.9, k29", "J00"]
_STAY_HOURS = [-30, 5, 24, 24, 36, 48, 72, 365 * 24, 365 * 24 + 1]

_EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    '""',
    '"  "',
    '"12"',
    '" 7 "',
    '"1,5"',
    '"NaN"',
    '"0x10"',
    '"1d"',
    "1.5",
    "-3",
    "2147483648",
    "9223372036854775808",
    '"1.0000000000000000000001"',
    '"1e999"',
    "[]",
    '["a"]',
    '{"Mã BN": 1}',
    '"[1]"',
    '"{}"',
    '"\\u0041\\/\\n"',
    json.dumps("😀" * 256),
    f'"{"a" * 50}  "',
    "250.10",
    "1E3",
    "-0",
    "1990.0",
    '"|"',
    '"7|"',
    '"true"',
    '"a\\"1\\\\"',
]
_EDGE_CASE_DOCUMENTS = [
    "",
    " \r\n",
    "[]",
    "{}",
    "[{}",
    "{}]",
    "[{},]",
    "{} {}",
    "[{}][{}]",
    "[{}],[{}]",
    "[1]",
    "[[{}]]",
    '["{}"]',
    "null",
    "{'Mã BN': 1}",
    '{"Mã BN": NaN}',
    '{"Mã BN": 01}',
    '{"a": "\t"}',
    '{"mã bn": 1, "Mã BN ": 2, "": 3}',
    '{"Mã BN": 4, "Mã BN": 4}',
    "\u00a0[{}]",
    "[{}] x]",
    "[null]",
    "\ufeff[{}]",
    '{"a": "\ufffe😀"}',
    '{"a": "\\x"}',
    "[{}]//]",
    "{a: 1}",
    "{1: 2}",
    '{"a": {12 : 3}}',
    '{"a": "b\\1}',
    '{"a": 1.}',
    '{"a": +1}',
    '[{}], [{"end": ""}]]}]',
]
_MALFORMED_BYTES = [
    b"",
    b"\xff",
    b"[{}]",
    b"[\0]\0",
    b"\xff\xfe[\0]",
    b"\xff\xfe\0\xd8{\0}\0",
]


def encode_utf16(text: str, byte_order: str = "le") -> bytes:
    """Encode text as UTF-16 with a byte order mark, matching the export file format."""
    return f"\ufeff{text}".encode(f"utf-16-{byte_order}")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    clean_lines = _generate_clean_lines(rng)
    lines = [
        _perturb_line(line, rng)
        for line in clean_lines + rng.choices(clean_lines, k=120)
    ]
    lines += [dict.fromkeys(EXPORT_COLUMNS)] * 3
    return {
        "billing_lines": [
            line | {"batch_date": rng.choice(_BATCH_DATES)} for line in lines
        ],
        "export_files": _generate_export_files(lines, rng),
        **_generate_stored_tables(clean_lines, rng),
    }


def _generate_clean_lines(rng: Random) -> list[dict]:
    pick = rng.choice
    patients = [
        {
            "ma_bn": patient_id,
            "ho_va_ten": pick(
                ["Trần Văn Một", "Tran Van Mot", "Lê Thị Hai", "Đỗ Ba", ""]
            ),
            "nam_sinh": pick([None, 0, 1980, 1990]),
            "phai": pick(["Nam", "Nữ"]),
            "dia_chi": pick(
                [None, "", "12 Phố Giả, xã Một", "13 Phố Giả, xã Một", '"Ngõ" [7]\n']
            ),
            "dien_thoai": pick([None, "", "n/a", "000-111", "000 111", "000222"]),
            "so_the": pick(
                [None, " ", "ZZ1", " zz1", "ZZ2", f"ZZ{patient_id}", f"YY{patient_id}"]
            ),
            "ma_kcb": pick([None, 990001]),
        }
        for patient_id in _PATIENT_IDS
    ]
    services = [
        {
            "ma_dv": code,
            "ten_dich_vu": f"Dịch vụ {code}",
            "dvt": pick([None, "Lần", "Viên"]),
            "loai_vien_phi": pick([None, "Uống", "Tiêm"]),
            "nhom_vien_phi": pick([None, "Thuốc", "Thuốc", "Thuốc", "Khám"]),
            "gia_goc": pick([None, 80]),
            "gia_mua": pick([None, 90]),
            "gia_ban": pick([None, 100, 2**31 - 1]),
        }
        for code in _CODES
    ]
    lines = []
    for receipt_number in _RECEIPT_NUMBERS:
        receipt = {
            **pick([patients[2]] * 12 + patients),
            **{role: pick(_STAFF) for role in STAFF_ROLES},
            "so_bien_lai": receipt_number,
            "ngay_thu": pick(_VALID_TIME_STRINGS * 3 + _INVALID_TIME_STRINGS),
            "ngay_vao": pick(_SERIAL_DATE_VALUES),
            "ngay_ra": pick(_SERIAL_DATE_VALUES),
            "doi_tuong": pick([None, "Bảo hiểm", "Thu phí"]),
            "chuan_doan": pick([None, "Viêm họng", "Đau đầu", "?"]),
            "ma_icd": pick([None, " ", "J00", " j00", "K29"]),
            "chuan_doan_kem_theo": pick([None, "Tăng huyết áp"]),
            "ma_icd_kem_theo": pick(_SECONDARY_CODES),
            "xu_tri": pick([None, "Ra viện"]),
        }
        for _ in range(rng.randint(1, 6)):
            department = {
                "khoa_phong_chi_dinh": pick([None, "Nội", "Nội", "Nội", "Ngoại"])
            }
            amounts = {name: pick(_AMOUNTS) for name in MEASURES}
            lines.append(receipt | pick(services) | department | amounts)
    return lines


def _vary_case_and_padding(text: str, rng: Random) -> str:
    return rng.choice([text.upper(), text.lower(), f"{text}  ", text + " " * 300])


def _perturb_line(line: dict, rng: Random) -> dict:
    """Return a copy with equivalent case and padding variants and a few changed values."""
    perturbed = dict(line)
    for name, value in line.items():
        if isinstance(value, str) and rng.random() < 0.1:
            perturbed[name] = _vary_case_and_padding(value, rng)
        elif isinstance(value, str) and rng.random() < 0.015:
            decomposed = unicodedata.normalize("NFD", value)
            perturbed[name] = rng.choice(
                [None, "", f"{value}\u00a0", decomposed, "ỡ" * 256]
            )
        elif rng.random() < 0.01:
            perturbed[name] = None if isinstance(value, str | None) else type(value)(1)
    return perturbed


def _generate_stored_tables(lines: list[dict], rng: Random) -> dict[str, list[dict]]:
    """Simulate tables from earlier loads of a subset of lines, including broken foreign keys."""
    staff_ids = {name: 3 * index + 2 for index, name in enumerate(_STORED_STAFF)}
    lines = [
        line | {f"{role}_id": staff_ids.get(line[role], 999) for role in STAFF_ROLES}
        for line in lines
    ]

    def sample_distinct(key: str, fraction: float) -> list[dict]:
        by_key = {line[key]: line for line in lines}
        return [row for row in by_key.values() if rng.random() < fraction]

    null_overrides = [{f"{role}_id": None} for role in VISIT_ROLES] * 2 + [{}] * 20
    visits = [
        line | {"visit_id": 2 * index + 5} | rng.choice(null_overrides)
        for index, line in enumerate(rng.sample(lines, 70))
    ]
    children = [
        line
        | {
            "visit_id": visit["visit_id"],
            "ma_dv": _vary_case_and_padding(line["ma_dv"], rng),
        }
        for visit in visits
        for line in lines * 2
        if line["so_bien_lai"] == visit["so_bien_lai"] and rng.random() < 0.45
    ]
    mismatched_children = [
        child | {"so_bien_lai": 100} for child in rng.sample(children, 5)
    ]
    return {
        "stored_staffs": [
            {"staff_id": key, "staff_name": name} for name, key in staff_ids.items()
        ],
        "stored_services": sample_distinct("ma_dv", 0.75),
        "stored_patients": sample_distinct("ma_bn", 0.5),
        "stored_receipts": [
            row | _generate_receipt_times(rng)
            for row in sample_distinct("so_bien_lai", 0.6)
        ],
        "stored_visits": visits[3:],
        "stored_diagnosis": [
            row | {"diagnosis_id": 7 * n} for n, row in enumerate(children[::3])
        ],
        "stored_service_details": [
            row | {"detail_id": 2**40 + 2 * n}
            for n, row in enumerate(children + mismatched_children)
        ],
    }


def _generate_receipt_times(rng: Random) -> dict:
    admitted_at = datetime(2023, 3, 10, 2, 30) + timedelta(
        rng.choice([0, 1, 2, 3, 33, 34, 60])
    )
    discharged_at = admitted_at + timedelta(hours=rng.choice(_STAY_HOURS))
    return {
        "ngay_thu": admitted_at + timedelta(hours=rng.choice([-3, -2, 0, 500])),
        "ngay_vao": rng.choice([admitted_at] * 10 + [None, datetime(1900, 2, 28)]),
        "ngay_ra": rng.choice([discharged_at] * 10 + [None]),
    }


def _generate_json_object(line: dict, rng: Random) -> str:
    def serialize_with_noise(value: object) -> str:
        return (
            rng.choice(_EDGE_CASE_JSON_VALUES)
            if rng.random() < 0.015
            else json.dumps(value)
        )

    members = [
        f"{json.dumps(field.json_key, ensure_ascii=rng.random() < 0.5)}: "
        + serialize_with_noise(line[field.name])
        for field in rng.sample(EXPORT_FIELDS, rng.choice([34, 35, 35, 35]))
    ]
    return "{" + ", ".join(members) + "}"


def _generate_export_files(lines: list[dict], rng: Random) -> list[dict]:
    objects = [_generate_json_object(line, rng) for line in lines]
    objects += [
        f'{{"{key}": {value}}}'
        for key in ("Mã BN", "Năm sinh", "Số tiền", "Mã DV")
        for value in _EDGE_CASE_JSON_VALUES
    ]
    bodies = [",\n".join(objects[start::12]) for start in range(12)]
    documents = [
        rng.choice(["[%s]", "%s", "\n [%s]\t", " %s\r\n"]) % body for body in bodies
    ]
    contents = [
        encode_utf16(text, rng.choice(["le", "be"]))
        for text in documents + _EDGE_CASE_DOCUMENTS
    ]
    contents += [*_MALFORMED_BYTES, b"", contents[0], contents[0], contents[1][:-40]]
    return [
        {
            "file_id": 3 * index - 4,
            "file_name": rng.choice(["export.json", "../same name.json", "_hidden"]),
            "received_at": datetime(2023, 9, rng.randint(1, 4)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
