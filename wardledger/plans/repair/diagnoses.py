"""Normalization of secondary diagnosis codes, the only multivalued column in the seven tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    lit,
    nullif,
    posexplode,
    split,
    transform,
    trim,
    upper,
)

from wardledger.hospital import DIAGNOSIS
from wardledger.sinks.parts import write_table
from wardledger.sources.tables import read_table
from wardledger.workspace import resolve_output_folder


def split_secondary_diagnoses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one row per distinct secondary code of a diagnosis, in listed order.

    The list is split on semicolons and commas. Codes are trimmed and upper-cased, not validated.
    """
    tokens = transform(
        split(upper("ma_icd_kem_theo"), "[;,]"), lambda token: trim(token)
    )
    codes = array_distinct(array_remove(tokens, ""))
    secondary_diagnoses = (
        read_table(spark, data_dir, DIAGNOSIS)
        .select("*", posexplode(codes).alias("index", "secondary_code"))
        .select(
            "diagnosis_id",
            "secondary_code",
            (col("index") + 1).alias("position"),
            "visit_id",
            nullif(upper(trim("ma_icd")), lit("")).alias("main_code"),
        )
    )
    return write_table(
        secondary_diagnoses, resolve_output_folder(spark, output, "secondary-diagnoses")
    )
