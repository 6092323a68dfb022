"""Helpers for reading stored charges and deduplicating them across visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.functions.amounts import total
from wardledger.functions.text import normalize_text
from wardledger.hospital import CHARGE_KEY, SERVICE_DETAILS, VISITS
from wardledger.operators.cleaning import normalize_text_columns
from wardledger.operators.joins import join_skewed
from wardledger.sources.tables import read_table

# Maps report column names to the source amount columns.
AMOUNT_COLUMNS = {"billed": "so_tien", "waived": "mien_giam", "collected": "thuc_thu"}


def amount_totals(weight: Column | int = 1) -> list[Column]:
    """Return aggregates for the `billed`, `waived` and `collected` totals of charges or lines."""
    return [
        total(col(column) * weight).alias(name)
        for name, column in AMOUNT_COLUMNS.items()
    ]


def join_details_to_visits(
    details: DataFrame, visits: DataFrame, *visit_columns: str
) -> DataFrame:
    """Join details to their visit's patient ID and `visit_columns`, normalizing all text.

    Details without a matching visit are dropped.
    """
    visits = normalize_text_columns(visits.select("visit_id", "ma_bn", *visit_columns))
    return join_skewed(
        details.withColumn("ma_dv", normalize_text("ma_dv")), visits, ["visit_id"]
    )


def read_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored charges, deduplicated across visits.

    A charge is stored once per visit with the same patient and receipt, so summing the details
    directly would overcount.
    """
    details, visits = (
        read_table(spark, data_dir, table) for table in (SERVICE_DETAILS, VISITS)
    )
    return join_details_to_visits(details, visits).select(*CHARGE_KEY).distinct()
