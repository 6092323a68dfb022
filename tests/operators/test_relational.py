"""Test cleaning, set operations, lookups and constraint checks on small inputs."""

from datetime import datetime

import pytest

from tests.support.compare import assert_rows_equal
from wardledger.operators import cleaning, constraints, joins, profiling, sets


@pytest.fixture
def names(spark):
    rows = [(1, "an "), (1, "An"), (1, "Ân"), (2, None), (2, None), (None, "an")]
    return spark.createDataFrame(rows, "id int, name string")


@pytest.fixture
def staff(spark):
    return spark.createDataFrame([(7, "AN"), (8, "Bình")], "key int, title string")


def test_project_rename_accepts_names_with_dots_and_slashes(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "Miễn/giảm", "c"])
    renamed_df = cleaning.project_rename(df, {"Miễn/giảm": "waived", "a.b": "ab"})
    assert renamed_df.first().asDict() == {"waived": 2, "ab": 1}


def test_null_filter_and_defaults(names):
    assert cleaning.filter_not_null(names, ["id", "name"]).count() == 3
    assert_rows_equal(
        cleaning.fill_defaults(names, {"id": 0}).filter("id = 0"), [(0, "an")]
    )


def test_serial_date_conversion_is_idempotent(spark):
    df = spark.createDataFrame([(44927.5, "5/1/2023")], "came double, paid string")
    converted_df = cleaning.convert_serial_dates(
        cleaning.parse_datetimes(df, "paid"), ["came"]
    )
    reconverted_df = cleaning.convert_serial_dates(converted_df, ["came"])
    assert_rows_equal(
        reconverted_df, [(datetime(2023, 1, 1, 12), datetime(2023, 1, 5))]
    )


def test_deduplication_keeps_lexicographically_smallest_variant(names):
    assert_rows_equal(
        sets.deduplicate_entities(names),
        [(1, "An"), (1, "Ân"), (2, None), (None, "an")],
    )
    assert_rows_equal(sets.deduplicate_entities(names, ["id"]), [(1,), (2,), (None,)])


def test_most_frequent_versions_sum_counts_across_case_and_padding_variants(spark):
    rows = [(1, "b", 2), (1, "B ", 2), (1, "a", 3), (2, "y", 1), (2, None, 1)]
    counts_df = spark.createDataFrame(rows, "id int, name string, copies bigint")
    assert_rows_equal(
        sets.get_most_frequent_versions(counts_df, ["id"]), [(1, "B "), (2, None)]
    )


def test_role_values_are_unioned_and_deduplicated(spark):
    df = spark.createDataFrame(
        [("an", "An"), (None, "Chi")], "cashier string, doctor string"
    )
    assert_rows_equal(
        sets.union_role_values(df, df.columns, "name"), [("An",), ("Chi",)]
    )


def test_except_compares_full_rows_and_merge_compares_keys(spark, names):
    stored_df = spark.createDataFrame([(1, "AN"), (2, None), (None, "x")], names.schema)
    assert_rows_equal(
        sets.except_existing(names, stored_df, names.columns), [(1, "Ân"), (None, "an")]
    )
    assert_rows_equal(sets.merge_insert_only(names, stored_df, ["id"]), [(None, "an")])


def test_required_lookup_drops_unmatched_rows_and_optional_keeps_them(names, staff):
    lookup_args = (names, staff, ("name", "title"), "key", "found")
    matched = [(1, "an ", 7), (1, "An", 7), (None, "an", 7)]
    unmatched = [(1, "Ân", None), (2, None, None), (2, None, None)]
    assert_rows_equal(joins.lookup_required(*lookup_args), matched)
    assert_rows_equal(joins.lookup_optional(*lookup_args), matched + unmatched)


def test_lookup_resolves_role_playing_dimension(spark, staff):
    df = spark.createDataFrame(
        [("an", "bình"), ("an", "?"), ("?", "an")], "a string, b string"
    )
    resolved_df = joins.lookup_roles(df, staff, {"a": True, "b": False}, "title", "key")
    assert resolved_df.columns == ["a_id", "b_id"]
    assert_rows_equal(resolved_df, [(7, 8), (7, None)])


def test_parent_join_fans_out_but_batch_scoping_does_not(spark):
    batch_df = spark.createDataFrame([(1,), (1,), (None,)], "bill int")
    parent_df = spark.createDataFrame(
        [(10, 1), (11, 1), (12, None), (13, 2)], "id int, bill int"
    )
    child_df = spark.createDataFrame(
        [(10, "a"), (12, "b"), (13, "c")], "id int, item string"
    )

    assert_rows_equal(
        joins.attach_parent_key(batch_df, parent_df, ["bill"], "id"),
        [(1, 10), (1, 11)] * 2,
    )
    assert_rows_equal(
        joins.scope_to_batch(child_df, parent_df, batch_df, "id", ["bill"]), [(10, "a")]
    )


def test_key_checks(names, staff):
    assert_rows_equal(
        constraints.check_primary_key(names, ["id"]), [(1, 3), (2, 2), (None, 1)]
    )
    assert_rows_equal(constraints.check_primary_key(staff, ["key"]), [])
    assert_rows_equal(constraints.check_unique(names, ["name"]), [("an", 3), (None, 2)])
    assert_rows_equal(
        constraints.check_foreign_key(names, staff, ("name", "title")), [("ân", 1)]
    )


def test_value_checks(names, staff):
    assert_rows_equal(
        constraints.check_not_null(names, names.columns), [(6, "id", 1), (6, "name", 2)]
    )
    assert_rows_equal(
        constraints.check_max_length(names, {"name": 2}), [("name", 2, 2, 0)]
    )
    assert_rows_equal(
        constraints.check_max_length(staff, {"title": 2}), [("title", 2, 4, 1)]
    )


def test_preview_can_be_ordered(staff):
    assert_rows_equal(profiling.preview(staff, 1, ["title"]), [(7, "AN")])
