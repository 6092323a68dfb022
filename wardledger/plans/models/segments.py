"""Patient segmentation by billing profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from wardledger.functions.text import normalize_text
from wardledger.functions.vectors import sparse_vector
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.joins import join_skewed
from wardledger.operators.ordered import assign_surrogate_keys
from wardledger.session import map_concurrently
from wardledger.sources.tables import read_lines
from wardledger.workspace import checkpoint

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def segment_patients(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Return each patient's `lines`, `segment`, and `distance` from the segment centroid.

    Features are the shares of a patient's lines in each fee group. Patients are weighted equally.
    """
    fee_group_counts = checkpoint(
        filter_not_null(read_lines(spark, data_dir), ["ma_bn", "nhom_vien_phi"])
        .groupBy("ma_bn", normalize_text("nhom_vien_phi").alias("fee_group"))
        .count()
    )
    assignments = _cluster_profiles(_build_profile_vectors(fee_group_counts), segments)
    shares = join_skewed(fee_group_counts, assignments, ["ma_bn"]).withColumn(
        "share", expr("count / lines")
    )
    return _compute_distances(checkpoint(shares))


def _build_profile_vectors(fee_group_counts: DataFrame) -> DataFrame:
    """Build a sparse vector of line shares per patient, with one dimension per fee group."""
    feature_indices = assign_surrogate_keys(
        fee_group_counts.select("fee_group").distinct(), "axis", ["fee_group"], 0
    )
    entries = sort_array(collect_list(struct("axis", "count")))
    shares = transform("entries.count", lambda line_count: line_count / col("lines"))
    profile = sparse_vector(feature_indices.count(), col("entries.axis"), shares)
    return (
        join_skewed(fee_group_counts, feature_indices, ["fee_group"])
        .groupBy("ma_bn")
        .agg(F.sum("count").alias("lines"), entries.alias("entries"))
        .select("ma_bn", "lines", profile.alias("features"))
    )


def _cluster_profiles(profiles: DataFrame, segments: int) -> DataFrame:
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.select("ma_bn", "lines", lit(0).alias("segment"))
    models = map_concurrently(
        profiles.sparkSession,
        lambda seed: KMeans(k=segments, seed=seed, maxIter=50, tol=2e-3).fit(profiles),
        range(NUM_INITIALIZATIONS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).selectExpr(
        "ma_bn", "lines", "prediction AS segment"
    )


def _compute_distances(shares: DataFrame) -> DataFrame:
    """Compute each profile's Euclidean distance to its centroid using only nonzero entries."""
    share_sums = shares.groupBy("segment", "fee_group").agg(F.sum("share").alias("sum"))
    # Each patient's shares sum to 1, so a segment's shares sum to its patient count.
    segment_totals = share_sums.groupBy("segment").agg(
        F.sum("sum").alias("patients"), F.sum(col("sum") ** 2).alias("squares")
    )
    centroids = join_skewed(share_sums, segment_totals, ["segment"]).selectExpr(
        "segment",
        "fee_group",
        "sum / patients AS mean",
        "squares / pow(patients, 2) AS from_zero",
    )
    squared_distance = expr("max(from_zero) + sum(pow(share - mean, 2) - pow(mean, 2))")
    return (
        join_skewed(shares, centroids, ["segment", "fee_group"])
        .groupBy("ma_bn", "lines", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
