"""A text classifier whose model is a DataFrame, so it scales to any number of labels and features.

Each feature votes for the labels it co-occurs with, weighted by frequency and exclusivity.
Training is an aggregation and inference is a join, so unlike a label-by-feature matrix, the model
never has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    isnotnull,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardledger.operators.joins import join_skewed, prevent_broadcast

# A feature votes for a label only if the label covers at least this fraction of its examples.
# Words that occur with every label are uninformative, and pruning them keeps the model sparse.
MIN_INFORMATIVE_SHARE = 0.1


def learn_votes(training_df: DataFrame) -> DataFrame:
    """Compute a `vote` per `feature` and `label` from rows of `features`, `label` and `weight`."""
    cooccurrence_df = (
        training_df.select(explode("features").alias("feature"), "label", "weight")
        .groupBy("feature", "label")
        .agg(F.sum("weight").alias("together"))
    )
    totals_df = cooccurrence_df.groupBy("feature").agg(
        F.sum("together").alias("overall")
    )
    pair_weight = col("together")
    feature_weight = col("overall")
    return (
        join_skewed(cooccurrence_df, prevent_broadcast(totals_df), ["feature"])
        .filter(pair_weight >= MIN_INFORMATIVE_SHARE * feature_weight)
        .select(
            "feature",
            "label",
            ((pair_weight / (feature_weight + 1)) ** 2).alias("vote"),
        )
    )


def classify(df: DataFrame, key: str, training_df: DataFrame) -> DataFrame:
    """Predict a `label` from each row's `features`, with its share of the votes as `confidence`.

    `key` identifies a row. Rows with no informative feature get the most frequent label with
    confidence 0. Both columns are null if `training_df` is empty.
    """
    default_label_df = (
        training_df.groupBy("label")
        .agg(F.sum("weight").alias("weight"))
        .agg(min_by("label", struct(-col("weight"), "label")))
    )
    votes_df = learn_votes(training_df)
    features_df = df.select(key, explode_outer("features").alias("feature"))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    scores_df = (
        join_skewed(features_df, votes_df, ["feature"], "left")
        .groupBy(key, coalesce("label", default_label_df.scalar()).alias("label"))
        .agg(F.sum(zeroifnull("vote").cast("decimal(8, 7)")).alias("votes"))
    )
    predictions_df = scores_df.groupBy(key).agg(
        min_by("label", struct(-col("votes"), "label")).alias("label"),
        zeroifnull(try_divide(F.max("votes"), F.sum("votes")))
        .cast("double")
        .alias("share"),
    )
    confidence = when(isnotnull("label"), col("share"))
    return predictions_df.select(key, "label", confidence.alias("confidence"))
