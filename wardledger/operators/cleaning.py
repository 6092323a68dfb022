"""Row-level cleaning transformations. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardledger.functions.text import normalize_for_comparison
from wardledger.functions.times import serial_time, parse_timestamp


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `mapping`, preserving its order."""
    return df.select(*[col(f"`{old}`").alias(new) for old, new in mapping.items()])


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of `columns` are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this pushes down to the Parquet scan."""
    return df.filter(all_not_null(columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with each column's default value."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Normalize string columns so that plain groupings and joins match the warehouse collation."""
    return df.select(*normalize_for_comparison(df, df.columns))


def convert_serial_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert serial dates to timestamps (null if invalid), skipping columns already converted."""
    dtypes = dict(df.dtypes)
    serial_cols = [name for name in columns if dtypes[name] != "timestamp_ntz"]
    return df.withColumns({name: serial_time(name) for name in serial_cols})


def parse_datetimes(
    df: DataFrame, column: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse strings in ISO, day-first or one of `formats` into timestamps (null if invalid)."""
    return df.withColumn(column, parse_timestamp(column, formats))
