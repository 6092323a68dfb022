"""Length-of-stay prediction at admission."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    isnotnull,
    lit,
    log,
    pmod,
    size,
    sort_array,
    when,
)

from wardledger.functions.spelling import simplify, word_ngrams
from wardledger.functions.vectors import sparse_vector
from wardledger.hospital import MAX_STAY_DAYS, MIN_STAY_DAYS
from wardledger.operators.cleaning import filter_not_null, normalize_text_columns
from wardledger.operators.sets import drop_exact_duplicates
from wardledger.sources.tables import read_lines
from wardledger.workspace import checkpoint

CATEGORICAL_COLUMNS = ["ma_icd", "khoa_phong_chi_dinh", "doi_tuong", "phai"]
PREDICTORS = [*CATEGORICAL_COLUMNS, "chuan_doan", "nam_sinh"]
HASH_BUCKETS = 2**15
# L2 penalty: shrink each coefficient as if this many additional stays had shown no effect.
PRIOR_STAYS = 3.0


def _feature_tokens() -> Column:
    """Build tokens from a line's categorical values, patient birth decade and diagnosis text."""
    categories = {name: col(name) for name in CATEGORICAL_COLUMNS} | {
        "born": expr("nam_sinh DIV 10")
    }
    category_tokens = [
        concat(lit(f"{name}:"), value.cast("string"))
        for name, value in categories.items()
    ]
    diagnosis_tokens = word_ngrams(simplify(coalesce("chuan_doan", lit(""))))
    return concat(array_compact(array(*category_tokens)), diagnosis_tokens)


def predict_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted days for held-out stays (receipt number divisible by 5).

    A ridge regression is trained on the remaining stays. The target is log-transformed, so the
    model predicts a typical stay and is not skewed by rare, very long ones. A stay with multiple
    departments, payers or diagnoses gets a feature for each of them.
    """
    stay_lines = (
        filter_not_null(read_lines(spark, data_dir), ["so_bien_lai"])
        .selectExpr("so_bien_lai", "ngay_ra - ngay_vao AS actual_days", *PREDICTORS)
        .filter(col("actual_days").between(MIN_STAY_DAYS, MAX_STAY_DAYS))
    )
    # Hash tokens before collecting them to bound each stay's set size, regardless of line count.
    bucket = when(isnotnull("token"), pmod(F.hash("token"), lit(HASH_BUCKETS)))
    features = sparse_vector(
        HASH_BUCKETS, sort_array("buckets"), array_repeat(lit(1.0), size("buckets"))
    )
    stays = checkpoint(
        normalize_text_columns(drop_exact_duplicates(stay_lines))
        .withColumn("token", explode_outer(_feature_tokens()))
        .groupBy("so_bien_lai")
        .agg(
            F.min("actual_days").alias("actual_days"),
            collect_set(bucket).alias("buckets"),
        )
        .select("so_bien_lai", "actual_days", features.alias("features"))
    )
    is_holdout = col("so_bien_lai") % 5 == 0
    train_df = stays.filter(~is_holdout)
    test_df = stays.filter(is_holdout)

    train_count = train_df.count()
    if not train_count:
        return test_df.drop("features").withColumn(
            "predicted_days", lit(None).cast("double")
        )
    regression = LinearRegression(
        regParam=PRIOR_STAYS / train_count, standardization=False, tol=1e-3
    )
    model = regression.fit(train_df.withColumn("label", log("actual_days")))
    clamped_days = f"least(greatest(exp(prediction), {MIN_STAY_DAYS}), {MAX_STAY_DAYS})"
    return model.transform(test_df).selectExpr(
        "so_bien_lai", "actual_days", f"{clamped_days} AS predicted_days"
    )
