"""Impute missing codes and categories from their text descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    right,
    trim,
    when,
)

from wardledger.functions.spelling import simplify, word_ngrams
from wardledger.functions.text import normalize_text_or_null
from wardledger.operators.classification import classify
from wardledger.operators.cleaning import filter_not_null, normalize_text_columns
from wardledger.operators.joins import join_skewed
from wardledger.operators.sets import drop_exact_duplicates
from wardledger.sources.tables import read_lines
from wardledger.workspace import checkpoint


def suggest_icd_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an ICD code for each receipt's uncoded diagnosis, using only the diagnosis text.

    Receipts whose number is divisible by 5 are held out of training and get a suggestion even if
    they are coded, so the result can also be used to measure accuracy.
    """
    cases = checkpoint(
        filter_not_null(read_lines(spark, data_dir), ["so_bien_lai"])
        .filter(trim("chuan_doan") != "")
        .withColumns(
            {name: normalize_text_or_null(name) for name in ("chuan_doan", "ma_icd")}
        )
        .select("so_bien_lai", "chuan_doan", "ma_icd")
        .distinct()
    )
    is_training = isnotnull("ma_icd") & (col("so_bien_lai") % 5 != 0)
    examples = checkpoint(
        cases.groupBy("chuan_doan", when(is_training, col("ma_icd")).alias("label"))
        .agg(count("*").alias("weight"))
        .withColumn("features", word_ngrams(simplify("chuan_doan")))
    )
    suggestions = classify(
        examples.filter(isnull("label")),
        "chuan_doan",
        examples.filter(isnotnull("label")),
    ).withColumnRenamed("label", "suggested_icd")
    return join_skewed(cases.filter(~is_training), suggestions, ["chuan_doan"])


def classify_fee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every service's fee group from its name and unit.

    Services are weighted equally, regardless of billing frequency. Those whose code ends in 0 or 5
    are `held_out` of training for evaluation.
    """
    attribute_columns = ["ten_dich_vu", "dvt", "nhom_vien_phi"]
    lines = filter_not_null(read_lines(spark, data_dir), ["ma_dv", "ten_dich_vu"])
    unit_feature = concat(lit("unit:"), "dvt")
    services = checkpoint(
        normalize_text_columns(
            drop_exact_duplicates(lines.select("ma_dv", *attribute_columns))
        )
        .groupBy("ma_dv")
        .agg(*[F.min(name).alias(name) for name in attribute_columns])
        .select(
            "ma_dv",
            "nhom_vien_phi",
            right("ma_dv", lit(1)).isin("0", "5").alias("held_out"),
            array_compact(
                array_append(word_ngrams(simplify("ten_dich_vu")), unit_feature)
            ).alias("features"),
        )
    )
    training_examples = services.filter(
        "NOT held_out AND nhom_vien_phi IS NOT NULL"
    ).selectExpr("features", "nhom_vien_phi AS label", "1 AS weight")
    return services.join(
        classify(services, "ma_dv", training_examples), "ma_dv"
    ).selectExpr("ma_dv", "nhom_vien_phi", "held_out", "label AS predicted_group")
