"""Detect receipts that are anomalous relative to others with the same diagnosis.

Each billed item gets three anomaly scores, all on a log-odds scale so that they can be summed.
Baselines use leave-one-out statistics: an extreme outlier in a rare service would otherwise
dominate the baseline it is scored against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    element_at,
    expr,
    greatest,
    lit,
    log,
    log1p,
    log2,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardledger.functions.text import normalize_text, normalize_text_or_null
from wardledger.operators.cleaning import filter_not_null
from wardledger.operators.joins import join_skewed
from wardledger.operators.ordered import assign_surrogate_keys
from wardledger.sources.tables import read_lines
from wardledger.workspace import checkpoint

ANOMALY_KINDS = ["service", "quantity", "waiver"]
# Prior strength: at this many items, a diagnosis's own mean and the overall mean have equal weight.
PRIOR_ITEMS = 10
# Prior standard deviations of the log quantity and the waiver ratio; they dominate in small samples.
PRIOR_SPREAD = {"quantity": 1.0, "waiver": 0.4}
# Floors so that a zero quantity or billed amount yields an extreme value rather than a null.
MIN_QUANTITY = 0.001
MIN_BILLED_AMOUNT = 1.0


def score_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all receipts that have a service for audit, by their most anomalous item.

    Returns that item's diagnosis and service, with the three components of its `score`: the rarity
    of the service for the diagnosis, the deviation from the expected quantity, and the deviation
    from the expected waiver ratio for the payer. `reason` names the largest component. Items
    without a diagnosis code are compared with each other.
    """
    billed_amount = when(
        F.abs("so_tien") >= MIN_BILLED_AMOUNT, col("so_tien")
    ).otherwise(MIN_BILLED_AMOUNT)
    waiver_ratio = zeroifnull("mien_giam") / billed_amount
    items = checkpoint(
        filter_not_null(read_lines(spark, data_dir), ["so_bien_lai", "ma_dv"])
        .select(
            "so_bien_lai",
            normalize_text_or_null("ma_icd").alias("ma_icd"),
            normalize_text("ma_dv").alias("ma_dv"),
            normalize_text("doi_tuong").alias("payer"),
            log(F.abs("so_luong") + MIN_QUANTITY).alias("quantity"),
            (signum(waiver_ratio) * log2(1 + F.abs(waiver_ratio))).alias("waiver"),
        )
        .distinct()
    )
    enriched = items
    for measure, group_column in (("quantity", "ma_dv"), ("waiver", "payer")):
        moments = _compute_group_moments(items, measure, group_column)
        enriched = join_skewed(
            enriched, moments, ["ma_icd", group_column], nulls_equal=True
        )
    diagnosis_counts = items.groupBy("ma_icd").agg(count("*").alias("diagnosis_items"))
    enriched = join_skewed(enriched, diagnosis_counts, ["ma_icd"], nulls_equal=True)

    scores = [
        _rarity_score(items.count()),
        _deviation_score("quantity"),
        _deviation_score("waiver"),
    ]
    score_columns = [f"{kind}_surprise" for kind in ANOMALY_KINDS]
    top_item = F.max(
        struct(
            expr(" + ".join(score_columns)).alias("score"),
            "ma_icd",
            "ma_dv",
            *score_columns,
        )
    )
    receipts = (
        enriched.withColumns(
            {name: F.round(score, 6) for name, score in zip(score_columns, scores)}
        )
        .groupBy("so_bien_lai")
        .agg(top_item.alias("worst"))
        .select("so_bien_lai", "worst.*")
    )
    reason_index = array_position(array(*score_columns), greatest(*score_columns)).cast(
        "int"
    )
    ranked = assign_surrogate_keys(
        receipts, "audit_rank", [desc("score"), "so_bien_lai"]
    )
    return ranked.withColumn("reason", element_at(lit(ANOMALY_KINDS), reason_index))


def _compute_group_moments(
    items: DataFrame, measure: str, group_column: str
) -> DataFrame:
    """Compute each group's moments of `measure`, per diagnosis (`_near`) and overall (`_wide`)."""
    moment_columns = ["items", "n", "sum", "squares"]
    per_diagnosis = items.groupBy("ma_icd", group_column).agg(
        count("*").alias("items"),
        count(measure).alias("n"),
        F.sum(measure).alias("sum"),
        F.sum(col(measure) ** 2).alias("squares"),
    )
    overall = per_diagnosis.groupBy(group_column).agg(
        struct(*[F.sum(name).alias(name) for name in moment_columns]).alias(
            f"{measure}_wide"
        )
    )
    per_diagnosis = per_diagnosis.select(
        "ma_icd", group_column, struct(*moment_columns).alias(f"{measure}_near")
    )
    return join_skewed(per_diagnosis, overall, [group_column], nulls_equal=True)


def _rarity_score(total_items: int) -> Column:
    """Score how much rarer the service is for this diagnosis than expected under independence."""
    expected = expr("(quantity_wide.items - 1D) * (diagnosis_items - 1)") / max(
        total_items - 1, 1
    )
    return greatest(log((expected + 1) / col("quantity_near.items")), lit(0.0))


def _deviation_score(measure: str) -> Column:
    """Score how unlikely the item's `measure` is under a Student's t with 4 degrees of freedom."""
    value = col(measure)
    per_diagnosis = col(f"{measure}_near")
    overall = col(f"{measure}_wide")
    peer_count = overall["n"] - 1
    mean = try_divide(overall["sum"] - value, peer_count)
    sum_sq_deviations = greatest(
        overall["squares"] - value**2 - peer_count * mean**2, lit(0.0)
    )
    variance = (sum_sq_deviations + PRIOR_ITEMS * PRIOR_SPREAD[measure] ** 2) / (
        peer_count + PRIOR_ITEMS
    )
    smoothed_mean = (per_diagnosis["sum"] - value + PRIOR_ITEMS * mean) / (
        per_diagnosis["n"] - 1 + PRIOR_ITEMS
    )
    return zeroifnull(2.5 * log1p((value - smoothed_mean) ** 2 / variance / 4))
