"""Tests for the timestamp and text column expressions."""

from datetime import datetime
from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tests.support import plain_values as plain
from wardledger.functions.minhash import band_keys, jaccard_similarity
from wardledger.functions.spelling import (
    char_ngrams,
    one_edit_patterns,
    simplify,
    word_ngrams,
)
from wardledger.functions.text import digest, normalize_text
from wardledger.functions.times import epoch_seconds, serial_time, parse_timestamp

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression: Column, values, data_type: str = "string") -> list:
    """Evaluate the expression for each input value, supplied as column `x`."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_evaluates_to(
    spark, expression: Column, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_converts_serial_dates_to_timestamps(spark):
    cases = {
        0.0: datetime(1899, 12, 30),
        60.0: datetime(1900, 2, 28),
        44927.5: datetime(2023, 1, 1, 12),
        44927.354166666664: datetime(2023, 1, 1, 8, 30),
        44927.99999999: datetime(2023, 1, 2),
        -1.25: datetime(1899, 12, 28, 18),
        -53688.0: datetime(1753, 1, 1),
        -53688.5: None,
        2958465.5: datetime(9999, 12, 31, 12),
        2958465.99999999: None,
        -1e300: None,
        None: None,
    }
    assert_evaluates_to(spark, serial_time("x"), cases, "double")


def test_whole_seconds_round_trip_through_serial_dates(spark):
    seconds_df = spark.range(86_400).withColumn("x", 44927 + col("id") / 86_400)
    start_epoch = 19_358 * 86_400
    assert seconds_df.filter(
        epoch_seconds(serial_time("x")) != start_epoch + col("id")
    ).isEmpty()


@few_large_examples
@given(st.lists(st.floats(-6e4, 3e6) | st.floats(-1.79e308, 1.79e308), min_size=50))
def test_serial_time_matches_reference(spark, serials):
    assert_evaluates_to(
        spark,
        serial_time("x"),
        {n: plain.serial_to_timestamp(n) for n in serials},
        "double",
    )


def test_parse_timestamp_matches_reference(spark):
    dates = [
        "2023-01-05",
        "2024-02-29",
        "2023-02-29",
        "2023-1-5",
        "5/1/2023",
        "31/04/2023",
    ]
    dates += ["0/1/2023", "1752-12-31", "1/1/1753", "9999-12-31", "2023-13-01"]
    dates += ["２０２３-01-05", "", "a.b"]
    times = [
        "",
        "T08:30:00",
        " 8:30",
        " 08:30:59",
        " 24:00:00",
        " 23:59:60",
        "  08:30:00",
        "T",
    ]
    times += [f" 23:59:59.{millis:03}" for millis in range(988, 1000)] + [
        " 01:02:03.4",
        "Z",
        " ",
    ]
    texts = [date + time for date, time in product(dates, times)] + [None]

    assert_evaluates_to(
        spark, parse_timestamp("x"), {text: plain.written_time(text) for text in texts}
    )


def test_extra_formats_are_tried_in_order_and_ignore_session_timezone(spark):
    cases = {
        "12.03.2023 02:30": datetime(2023, 3, 12, 2, 30),
        "20230105": datetime(2023, 1, 5),
        "5/1/2023": datetime(2023, 1, 5),
        "17000105": None,
        "5.1.2023 02:30 and more": None,
        "soon": None,
    }
    assert_evaluates_to(
        spark, parse_timestamp("x", ["dd.MM.yyyy HH:mm", "yyyyMMdd"]), cases
    )


def test_normalize_text_only_lowercases_and_trims_trailing_spaces(spark):
    assert_evaluates_to(
        spark,
        normalize_text("x"),
        {" ĐỖ  Ba  ": " đỗ  ba", "A\t": "a\t", "  ": "", None: None},
    )


def test_simplify_strips_accents_and_collapses_whitespace(spark):
    texts = [" Đỗ \t Thị\u00a0BA ", "Nguye\u0302\u0303n", "", "한 😀"]
    cases = {text: plain.normalize_spelling(text) for text in texts}
    assert_evaluates_to(spark, simplify("x"), cases | {None: None})


def test_char_and_word_ngrams(spark):
    assert_evaluates_to(
        spark, char_ngrams("x"), {"ab": [], "aaaa": ["aaa"], "a😀 b": ["a😀 ", "😀 b"]}
    )
    assert_evaluates_to(
        spark, word_ngrams("x"), {"?": [], "a, b a": ["a", "b", "a b", "b a"]}
    )


def test_strings_share_a_pattern_iff_edit_distance_is_one(spark):
    texts = [
        "".join(letters) for size in range(4) for letters in product("abc", repeat=size)
    ]
    results = evaluate(spark, one_edit_patterns("x"), texts)
    patterns = {text: set(map(bytes, result)) for text, result in zip(texts, results)}

    for short, long in combinations(texts, 2):
        edits = {
            long[:i] + char + long[i + 1 :]
            for i in range(len(long))
            for char in ["", *"abc"]
        }
        assert bool(patterns[short] & patterns[long]) == (short in edits), (short, long)


def test_band_key_collision_rate_approximates_jaccard_similarity(spark):
    texts = [
        "the quick brown fox 😀 jumps over",
        "abc",
        "the quick brown dog 😀 jumps over",
    ]
    left_keys, unrelated_keys, right_keys = evaluate(
        spark, band_keys("x", 2000, 1), texts
    )
    ngrams = char_ngrams("x"), char_ngrams(lit(texts[2]))
    similarity = evaluate(spark, jaccard_similarity(*ngrams), texts)[0]

    assert (
        abs(sum(a == b for a, b in zip(left_keys, right_keys)) / 2000 - similarity)
        < 0.04
    )
    assert not set(left_keys) & set(unrelated_keys)


def test_digests_match_iff_normalized_rows_are_equal(spark):
    rows = [("A ", None, -0.0), ("a", None, 0.0), (None, "a", 0.0), ("a", "", 0.0)]
    rows += [("a:1:b", "c", None), ("a", "b:1:c", None)]
    df = spark.createDataFrame(rows, "a string, b string, c double")
    digests = [bytes(row[0]) for row in df.select(digest(df, df.columns)).collect()]
    assert [digests.index(value) for value in digests] == [0, 0, 2, 3, 4, 5]
