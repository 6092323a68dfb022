"""Near-duplicate text detection without an all-pairs comparison.

Texts are deduplicated, then bucketed with MinHash LSH. Oversized buckets are split by prefix
filtering on rare n-grams, and only texts that still share a bucket are compared.
"""

from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)

from wardledger.functions.minhash import band_keys, jaccard_similarity
from wardledger.functions.spelling import char_ngrams
from wardledger.operators.joins import join_many_to_many, join_skewed, prevent_broadcast
from wardledger.workspace import checkpoint

# Baseline similarity of unrelated texts that share boilerplate, such as common address words.
BACKGROUND_SIMILARITY = 0.3
# Buckets that would generate more candidate pairs than this are split.
CROWDED_PAIRS = 5_000


def find_similar_owners(
    records: DataFrame, threshold: float, recall: float = 0.995
) -> DataFrame:
    """Return pairs `owner_a < owner_b` whose texts have similar character trigrams.

    `records` must have `owner` and `text` columns. `similarity` is the exact Jaccard similarity of
    the two owners' most similar texts, and is at least `threshold`. A pair at the threshold is
    found with probability `recall`. The probability rises with similarity, and pairs with
    identical texts are always found.
    """
    records = checkpoint(records.select("owner", "text").distinct()).filter(
        length("text") >= 3
    )
    # Texts with the same `party` are not compared. A text with multiple owners gets its own party.
    party = xxhash64(F.min("owner"), when(count("*") > 1, col("text")))
    texts = checkpoint(
        records.groupBy("text")
        .agg(party.alias("party"), count("*").alias("owners"))
        .withColumn("id", monotonically_increasing_id())
    )
    exact_matches = texts.filter("owners > 1").select("text", "text", lit(1.0))
    pairs = checkpoint(
        _find_similar_texts(texts, threshold, recall).union(exact_matches)
    )
    for side in "ab":
        owners = records.toDF(f"owner_{side}", f"text_{side}")
        pairs = join_many_to_many(pairs, owners, [f"text_{side}"])
    matches = checkpoint(_max_similarity_per_pair(pairs))
    return _max_similarity_per_pair(
        matches.unionByName(_score_remaining_texts(matches, records, threshold))
    )


def choose_lsh_bands(
    num_texts: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for a corpus of `num_texts` texts.

    Hashes per band grow with the corpus, so each text collides with about one unrelated text per
    band regardless of corpus size. The number of bands then grows to maintain the target recall.
    """
    hashes_per_band = max(4, ceil(log(max(num_texts, 1)) / -log(BACKGROUND_SIMILARITY)))
    collision_prob = threshold**hashes_per_band
    return (
        1
        if collision_prob >= recall
        else ceil(log(1 - recall) / log(1 - collision_prob))
    ), hashes_per_band


def _max_similarity_per_pair(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("owner_a != owner_b")
        .groupBy(
            least("owner_a", "owner_b").alias("owner_a"),
            greatest("owner_a", "owner_b").alias("owner_b"),
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def _find_similar_texts(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return `text_a`, `text_b` and `similarity` for similar texts from different parties."""
    text_lookup = prevent_broadcast(texts.select("id", "text"))
    bucket_keys = band_keys("text", *choose_lsh_bands(texts.count(), threshold, recall))
    members = _filter_multi_party_buckets(
        texts.select("id", "party", explode_outer(bucket_keys).alias("bucket"))
    )
    oversized = members.filter(col("pairs") > CROWDED_PAIRS)
    if not oversized.isEmpty():
        rebucketed = _filter_multi_party_buckets(
            _split_by_rare_grams(join_skewed(oversized, text_lookup, ["id"]), threshold)
        )
        members = members.filter(col("pairs") <= CROWDED_PAIRS).unionByName(rebucketed)

    pairs = _generate_candidate_pairs(members)
    with_grams = text_lookup.withColumn("grams", char_ngrams("text"))
    for side in "ab":
        side_grams = with_grams.toDF(f"id_{side}", f"text_{side}", f"grams_{side}")
        pairs = join_skewed(pairs, side_grams, [f"id_{side}"])
    scored = pairs.select(
        "text_a", "text_b", jaccard_similarity("grams_a", "grams_b").alias("similarity")
    )
    return scored.filter(col("similarity") >= threshold)


def _filter_multi_party_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-party buckets, adding any `majority` party and estimated `pairs`."""
    members = checkpoint(members)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(party) < max(party) AS mixed"))
        .filter("mixed")
    )
    members = checkpoint(
        join_skewed(members, prevent_broadcast(mixed_buckets), ["bucket"], "left_semi")
    )
    bucket_stats = (
        members.groupBy("bucket", "party")
        .count()
        .groupBy("bucket")
        .agg(
            expr("if(2 * max(count) > sum(count), max_by(party, count), NULL)").alias(
                "majority"
            ),
            expr("double(sum(count)) * (sum(count) - max(count))").alias("pairs"),
        )
    )
    return checkpoint(join_skewed(members, prevent_broadcast(bucket_stats), ["bucket"]))


def _split_by_rare_grams(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to sub-buckets keyed by its rarest n-grams within the original bucket.

    This is the prefix filter of Chaudhuri et al. (2006), which has no false negatives: a similar
    text lacks at most `1 - threshold` of a text's n-grams, so it must overlap any longer prefix.
    """
    grams = members.withColumn("gram", explode(char_ngrams("text")))
    member_window = Window.partitionBy("bucket", "id")
    gram_index = row_number().over(member_window.orderBy("count", "gram")) - 1
    num_grams = count("*").over(member_window)
    gram_frequencies = grams.groupBy("bucket", "gram").count()
    return (
        join_skewed(grams, prevent_broadcast(gram_frequencies), ["bucket", "gram"])
        .withColumn("best_case", (num_grams - gram_index) / num_grams)
        .filter(col("best_case") >= threshold)
        .select("id", "party", xxhash64("bucket", "gram").alias("bucket"))
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return distinct pairs of ids that share a bucket and belong to different parties.

    A bucket's majority party appears on only one side of the self-join, which avoids a join
    explosion when one owner has many variants of a text.
    """
    minority_members = members.filter("party IS DISTINCT FROM majority").selectExpr(
        "bucket", "id AS other_id", "party AS other_party"
    )
    return (
        join_many_to_many(members, prevent_broadcast(minority_members), ["bucket"])
        .filter("party = majority OR party < other_party")
        .selectExpr("least(id, other_id) AS id_a", "greatest(id, other_id) AS id_b")
        .distinct()
    )


def _score_remaining_texts(
    matches: DataFrame, records: DataFrame, threshold: float
) -> DataFrame:
    """Score every text pair that could raise the `similarity` of already matched owners.

    MinHash may match two owners on texts other than their most similar pair. Their texts are
    matched again with the exact prefix filter, starting from the owner with fewer texts.
    """
    to_rescore = matches.filter("similarity < 1")
    text_counts = records.groupBy("owner").count()
    for side in "ab":
        side_counts = text_counts.toDF(f"owner_{side}", f"texts_{side}")
        to_rescore = join_skewed(to_rescore, side_counts, [f"owner_{side}"])
    to_rescore = checkpoint(
        to_rescore.filter("greatest(texts_a, texts_b) > 1").selectExpr(
            "if(texts_a <= texts_b, owner_a, owner_b) AS owner_a",
            "if(texts_a <= texts_b, owner_b, owner_a) AS owner_b",
        )
    )
    owners = to_rescore.select(
        explode(array("owner_a", "owner_b")).alias("owner")
    ).distinct()
    texts = join_skewed(records, owners, ["owner"], "left_semi").selectExpr(
        "struct(owner, text) AS id", "owner AS party", "0 AS bucket", "text"
    )
    prefix_index = checkpoint(
        _split_by_rare_grams(texts, threshold).select("bucket", "id.*")
    )

    index_a, index_b = (
        prevent_broadcast(prefix_index).toDF("bucket", f"owner_{side}", f"text_{side}")
        for side in "ab"
    )
    pairs = join_many_to_many(to_rescore, index_a, ["owner_a"])
    pairs = join_many_to_many(pairs, index_b, ["bucket", "owner_b"])
    similarity = jaccard_similarity(char_ngrams("text_a"), char_ngrams("text_b")).alias(
        "similarity"
    )
    return pairs.drop("bucket").distinct().select("owner_a", "owner_b", similarity)
