"""Test raw export ingestion jobs against a pure-Python reference parser."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random
from urllib.parse import unquote

from tests.support import plain_exports as plain
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import encode_utf16
from tests.support.plain_values import serial_to_timestamp
from tests.support.tables import read_rows
from wardledger.folders import Folder
from wardledger.hospital import EXPORT_COLUMNS, EXPORT_FIELDS, SERIAL_DATE_COLUMNS
from wardledger.plans.ingest.inspection import (
    export_field_errors,
    export_key_census,
    repair_export_documents,
)
from wardledger.plans.ingest.staging import (
    StagingArea,
    parse_exports,
    stage_export_files,
)
from wardledger.plans.quality.profiles import staging_preview
from wardledger.sources.documents import read_documents
from wardledger.sources.files import read_files
from wardledger.streaming.exports import stream_export_files


def test_staging_keeps_valid_records_and_quarantines_invalid_input(
    spark, data_dir, tmp_path
):
    files = read_rows(data_dir, "export_files")
    lines = {
        (file_id, record_no): plain.staged_line(record)
        for file_id, record_no, record in plain.enumerate_records(files)
    }

    staged_df = stage_export_files(spark, data_dir, str(tmp_path))

    assert staged_df.columns == ["file_id", "record_no", *EXPORT_COLUMNS]
    assert_rows_equal(
        staged_df, [(*key, *line.values()) for key, line in lines.items() if line]
    )
    staging_area = StagingArea(Folder(spark, str(tmp_path)))
    rejected_df = staging_area.bad_records().filter(
        "reason = 'bad_number' AND bad_values LIKE '{\"%'"
    )
    assert_rows_equal(
        rejected_df.select("file_id", "record_no"),
        [key for key in lines if not lines[key]],
    )
    assert_rows_equal(
        staging_area.bad_files().filter("reason IS NOT NULL").select("file_id"),
        [
            (file["file_id"],)
            for file in files
            if plain.parse_records(file["content"]) is None
        ],
    )


def test_read_documents_matches_strict_parser_on_fuzzed_json(spark):
    # Synthetic documents, each with a few characters inserted or deleted.
    rng, contents = Random(0), []
    for _ in range(5000):
        text = '[{"a": -1.5e3, "b\\"": [0, true]}, {"|": null, "c": {"d": "7"}}]'
        for pos in rng.choices(range(len(text)), k=rng.randint(1, 3)):
            insertion = rng.choice(["", "", *'"\\[]{}:,01-.e| \n'])
            text = text[:pos] + insertion + text[pos + rng.randint(0, 2) :]
        contents.append(encode_utf16(text))
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content binary"
    )

    parsed_df = read_documents(files_df).selectExpr("file_id", "array_size(records)")

    expected = [plain.parse_records(content) for content in contents]
    assert_rows_equal(
        parsed_df,
        enumerate(None if records is None else len(records) for records in expected),
    )


def test_files_can_be_read_as_utf8(spark):
    # Synthetic files: UTF-8 with a BOM, UTF-8 without a BOM, and UTF-16.
    contents = [
        '{"Mã BN": 1}'.encode(encoding) for encoding in ("utf-8-sig", "utf-8", "utf-16")
    ]
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "content binary"
    )
    documents_df = read_documents(files_df, "UTF-8").select("document", "reason")
    assert_rows_equal(
        documents_df, [('[{"Mã BN": 1}]', None)] * 2 + [(None, "undecodable")]
    )


def test_repair_reports_all_files_and_writes_parseable_documents(
    spark, data_dir, tmp_path
):
    expected_report, expected_documents = [], []
    for file in read_rows(data_dir, "export_files"):
        (status, text), records = plain.repair_export(
            file["content"]
        ), plain.parse_records(file["content"])
        length_and_hash = (
            (len(text), sha256(text.encode()).hexdigest()) if text else (None, None)
        )
        is_parseable = records is not None
        expected_report.append(
            (
                file["file_id"],
                status,
                *length_and_hash,
                len(records) if is_parseable else None,
            )
        )
        expected_documents.append(
            (file["file_id"], text if is_parseable else None, not is_parseable)
        )

    output_dir = str(tmp_path / "documents")
    assert_rows_equal(
        repair_export_documents(spark, data_dir, output_dir), expected_report
    )
    output_df = spark.read.schema(
        "file_id bigint, document string, reason string"
    ).parquet(output_dir)
    assert_rows_equal(
        output_df.selectExpr("file_id", "document", "reason IS NOT NULL"),
        expected_documents,
    )


def test_key_census_counts_every_key_and_type(spark, data_dir):
    occurrences = defaultdict(list)
    for file_id, _, record in plain.enumerate_records(
        read_rows(data_dir, "export_files")
    ):
        for key, value in record.items():
            occurrences[key, plain.json_type(value)].append(file_id)
    column_by_key = {field.json_key: field.name for field in EXPORT_FIELDS}

    assert_rows_equal(
        export_key_census(spark, data_dir),
        [
            (key, json_type, column_by_key.get(key), len(file_ids), len(set(file_ids)))
            for (key, json_type), file_ids in occurrences.items()
        ],
    )


def test_field_errors_report_every_invalid_value(spark, data_dir):
    files = read_rows(data_dir, "export_files")
    assert_rows_equal(
        export_field_errors(spark, data_dir),
        [
            (file_id, record_no, field.name, error)
            for file_id, record_no, record in plain.enumerate_records(files)
            for field in EXPORT_FIELDS
            if (error := plain.parse_value(record.get(field.json_key), field)[1])
        ],
    )


def test_stream_stages_each_file_exactly_once(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "export_files"):
        records = plain.parse_records(file["content"])
        lines = [plain.staged_line(record) for record in records or []]
        total_collected = sum((line["thuc_thu"] or 0.0 for line in lines if line), 0.0)
        is_accepted = records is not None
        rejected_count = lines.count(None)
        expected.append(
            (
                file["file_id"],
                is_accepted,
                len(lines) - rejected_count,
                rejected_count,
                total_collected,
            )
        )

    assert_rows_equal(stream_export_files(spark, data_dir), expected)


def test_preview_returns_up_to_ten_staged_lines(spark, data_dir):
    line_counts = Counter(
        tuple(
            serial_to_timestamp(line[c]) if c in SERIAL_DATE_COLUMNS else line[c]
            for c in EXPORT_COLUMNS
        )
        for line in read_rows(data_dir, "billing_lines")
    )

    preview_counts = Counter(map(tuple, staging_preview(spark, data_dir).collect()))

    assert preview_counts.total() == min(10, line_counts.total())
    assert preview_counts <= line_counts


def test_parser_validates_numbers_by_value_and_accepts_deep_nesting_and_long_keys(
    spark,
):
    # Synthetic records: (JSON fields, expected birth year, expected amount).
    valid_cases = [
        ('"Năm sinh": 19900e-1, "Số tiền": 1e0002', 1990, 100.0),
        ('"Năm sinh": 0E-8, "Số tiền": 1e-99999', 0, 0.0),
        ('"Năm sinh": " -.0000000000000000000012E+0022 "', -12, None),
        ('"Năm sinh": 0e99999999999999999999', 0, None),
        (
            '"Năm sinh": 7, "deep": ' + '[{"a":' * 20_000 + "true" + "}]" * 20_000,
            7,
            None,
        ),
        (f'"Năm sinh": 8, "{"k" * 60_000}": null', 8, None),
    ]
    invalid_texts = [
        f'"Năm sinh": {text}' for text in ("15e-1", "1e10", "1e99999999999", "1e-30")
    ]
    invalid_texts.append('"deep": ' + "[" * 2000 + "1,]" + "]" * 1999)
    texts = [case[0] for case in valid_cases] + invalid_texts
    rows = [
        (file_id, "", encode_utf16(f"{{{text}}}")) for file_id, text in enumerate(texts)
    ]
    parsed_df = parse_exports(
        spark.createDataFrame(rows, "file_id long, path string, content binary")
    )
    assert_rows_equal(
        parsed_df.filter("outcome = 'staged'").select("file_id", "nam_sinh", "so_tien"),
        [(file_id, *case[1:]) for file_id, case in enumerate(valid_cases)],
    )


def test_each_file_is_staged_or_quarantined_with_unique_id(spark, tmp_path):
    expected_reasons = {
        "jan/delivery-1.json": None,
        "feb/delivery-1.json": None,
        "feb/week 2/empty é.json": "undecodable",
        "_sep.json": "hidden",
        "jan/.partial": "hidden",
        "_upload/delivery-2.json": "hidden",
    }
    for path, reason in expected_reasons.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(
            b"" if reason == "undecodable" else encode_utf16("{}")
        )

    rows = parse_exports(read_files(Folder(spark, str(tmp_path)))).collect()

    assert {
        unquote(row.path).split(f"{tmp_path}/")[1]: row.reason for row in rows
    } == expected_reasons
    assert len({row.file_id for row in rows}) == len(rows) == len(expected_reasons)
