"""Staff workload and referral reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, zeroifnull

from wardledger.functions.times import truncate_to_month
from wardledger.hospital import BILL_KEY, RECEIPTS, STAFF_ROLES, STAFFS, VISITS
from wardledger.operators.joins import join_skewed
from wardledger.operators.pagerank import page_rank
from wardledger.sources.tables import read_table


def staff_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, receipts and patients by staff member, role and payment month.

    Counts are exact. A staff member with two roles is counted under both. Visits with no matching
    receipt are excluded.
    """
    receipts = read_table(spark, data_dir, RECEIPTS).select(
        "so_bien_lai", "nguoi_thu_id", truncate_to_month("ngay_thu").alias("paid_month")
    )
    workload = (
        join_skewed(read_table(spark, data_dir, VISITS), receipts, ["so_bien_lai"])
        .withColumnsRenamed({f"{role}_id": role for role in STAFF_ROLES})
        .unpivot([*BILL_KEY, "paid_month"], STAFF_ROLES, "role", "staff_id")
        .filter(isnotnull("staff_id"))
        .groupBy("staff_id", "role", "paid_month")
        .agg(
            count("*").alias("visits"),
            count_distinct("so_bien_lai").alias("receipts"),
            count_distinct("ma_bn").alias("patients"),
        )
    )
    return workload.join(
        read_table(spark, data_dir, STAFFS), "staff_id", "left"
    ).select(
        "staff_id", "role", "paid_month", "staff_name", "visits", "receipts", "patients"
    )


def referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by the referrals they receive, directly or through other doctors.

    A referral is a visit ordered by one doctor and performed by another. `score` is the doctor's
    PageRank in the referral graph.
    """
    referrals = (
        read_table(spark, data_dir, VISITS)
        .selectExpr("bac_si_chi_dinh_id AS source", "bac_si_thuc_hien_id AS target")
        .filter("source != target")
    )
    edges = referrals.groupBy("source", "target").agg(count("*").alias("weight"))
    inbound_counts = referrals.groupBy(col("target").alias("staff_id")).count()
    return (
        page_rank(edges)
        .withColumnRenamed("node", "staff_id")
        .join(inbound_counts, "staff_id", "left")
        .join(read_table(spark, data_dir, STAFFS), "staff_id", "left")
        .select(
            "staff_id", "staff_name", zeroifnull("count").alias("referrals_in"), "score"
        )
    )
