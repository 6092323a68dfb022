"""Link patient ids that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    zeroifnull,
)

from wardledger.functions.spelling import simplify
from wardledger.hospital import PATIENTS
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.components import group_by_shared_tokens
from wardledger.operators.joins import join_skewed
from wardledger.operators.sets import drop_exact_duplicates
from wardledger.operators.similarity import find_similar_owners
from wardledger.sinks.parts import write_table
from wardledger.sources.tables import read_lines, read_table
from wardledger.workspace import checkpoint, resolve_output_folder


def _read_patient_versions(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read each patient's distinct versions of `columns` from the patient table and the exports."""
    stored = read_table(spark, data_dir, PATIENTS).select("ma_bn", *columns)
    exported = filter_not_null(read_lines(spark, data_dir), ["ma_bn"]).select(
        "ma_bn", *columns
    )
    return drop_exact_duplicates(stored.union(exported))


def patient_identity_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `person_id` of every patient id: the smallest id in its connected component.

    Two ids are linked if they share an insurance card, or both phone digits and birth year.
    """
    records = checkpoint(
        _read_patient_versions(spark, data_dir, ["so_the", "dien_thoai", "nam_sinh"])
    )
    card_number = nullif(lower(trim("so_the")), lit(""))
    phone_digits = nullif(regexp_replace("dien_thoai", "[^0-9]", ""), lit(""))
    match_keys = array(
        concat(lit("card "), card_number),
        concat(
            lit("phone "), phone_digits, lit(" born "), col("nam_sinh").cast("string")
        ),
    )
    tokens = records.select(
        col("ma_bn").alias("node"), explode(match_keys).alias("token")
    )
    linked_ids = group_by_shared_tokens(filter_not_null(tokens, ["token"])).toDF(
        "ma_bn", "person_id"
    )

    persons = (
        records.select("ma_bn")
        .distinct()
        .join(linked_ids, "ma_bn", "left")
        .withColumn("person_id", coalesce("person_id", "ma_bn"))
    )
    clusters = join_skewed(
        persons, linked_ids.groupBy("person_id").count(), ["person_id"], "left"
    ).select("ma_bn", "person_id", (zeroifnull("count") + 1).alias("person_size"))
    return write_table(clusters, resolve_output_folder(spark, output, "persons"))


def similar_patients(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find likely duplicate registrations: pairs of patient ids with a similar name and address.

    Case, accents and spacing are ignored. `similarity` is the Jaccard similarity of the
    character trigrams of the two ids' closest versions.
    """
    columns = ["ho_va_ten", "dia_chi"]
    records = filter_not_null(
        _read_patient_versions(spark, data_dir, columns), columns
    ).select(
        col("ma_bn").alias("owner"), simplify(concat_ws(" ", *columns)).alias("text")
    )
    return find_similar_owners(records, threshold).toDF(
        "ma_bn_a", "ma_bn_b", "similarity"
    )
