"""Revenue reports. Each charge is counted once, even if it is stored under multiple visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lit,
    row_number,
    to_date,
    when,
)

from wardledger.functions.amounts import total
from wardledger.functions.text import normalize_text
from wardledger.functions.times import truncate_to_month
from wardledger.hospital import (
    BILL_KEY,
    CHARGE_KEY,
    RECEIPTS,
    SERVICE_DETAILS,
    SERVICES,
    STAFFS,
    VISITS,
)
from wardledger.operators.cleaning import normalize_text_columns
from wardledger.operators.joins import join_skewed
from wardledger.operators.ordered import add_running_values
from wardledger.operators.sets import values_to_df
from wardledger.plans.reports.charges import (
    AMOUNT_COLUMNS,
    amount_totals,
    join_details_to_visits,
    read_charges,
)
from wardledger.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate charges by month, fee group and fee type, with subtotals and a grand total.

    `depth` is the number of dimensions a row is grouped by. It distinguishes a subtotal from a
    group whose key is null because a receipt or a service is missing.
    """
    dimensions = ["paid_month", "nhom_vien_phi", "loai_vien_phi"]
    measures = ["charges", *AMOUNT_COLUMNS]
    services = normalize_text_columns(
        read_table(spark, data_dir, SERVICES).select("ma_dv", *dimensions[1:])
    )
    receipt_months = read_table(spark, data_dir, RECEIPTS).select(
        "so_bien_lai", truncate_to_month("ngay_thu").alias("paid_month")
    )
    charges = join_skewed(
        read_charges(spark, data_dir), receipt_months, ["so_bien_lai"], "left"
    )
    # Pre-aggregate at the finest grain to avoid exploding individual charges for each depth.
    base_totals = (
        join_skewed(charges, services, ["ma_dv"], "left")
        .groupBy(*dimensions)
        .agg(count("*").alias("charges"), *amount_totals())
    )
    totals_by_depth = base_totals.withColumn(
        "depth", explode(lit([0, 1, 2, 3]))
    ).withColumns(
        {
            name: when(col("depth") > index, col(name))
            for index, name in enumerate(dimensions)
        }
    )
    grand_total = values_to_df(spark, "depth", [0])
    return (
        totals_by_depth.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("depth", *dimensions)
        .agg(*[total(name).alias(name) for name in measures])
    )


def department_payer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by department and payer, allocating each charge evenly across its visits.

    Allocations are not rounded, so they sum to the total of all charges. `visits` counts the
    visits with at least one charge.
    """
    group_columns = ["khoa_phong_chi_dinh", "doi_tuong"]
    details, visits = (
        read_table(spark, data_dir, table) for table in (SERVICE_DETAILS, VISITS)
    )
    visit_counts = (
        join_details_to_visits(details, visits, *group_columns)
        .groupBy(*CHARGE_KEY, *group_columns)
        .agg(count_distinct("visit_id").alias("holders"))
    )
    # Each charge's window partition is bounded by the number of rows in the report.
    share = col("holders") / F.sum("holders").over(Window.partitionBy(*CHARGE_KEY))
    allocations = visit_counts.select(
        *group_columns, *AMOUNT_COLUMNS.values(), share.alias("share")
    )
    charged_visits = visits.join(
        details.select("visit_id").distinct(), "visit_id", "left_semi"
    )
    return (
        allocations.unionByName(
            normalize_text_columns(charged_visits.select("visit_id", *group_columns)),
            allowMissingColumns=True,
        )
        .groupBy(*group_columns)
        .agg(count("visit_id").alias("visits"), *amount_totals(col("share")))
    )


def cashier_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cashier's daily receipt count, amount collected and month-to-date total.

    Receipts without charges are included. `month_to_date` resets each calendar month.
    """
    receipt_totals = (
        read_charges(spark, data_dir).groupBy("so_bien_lai").agg(*amount_totals())
    )
    daily_totals = (
        read_table(spark, data_dir, RECEIPTS)
        .join(receipt_totals, "so_bien_lai", "left")
        .groupBy("nguoi_thu_id", to_date("ngay_thu").alias("paid_on"))
        .agg(count("*").alias("receipts"), total("collected").alias("collected"))
    )
    cashiers = read_table(spark, data_dir, STAFFS).withColumnRenamed(
        "staff_id", "nguoi_thu_id"
    )
    month_window = Window.partitionBy(
        "nguoi_thu_id", truncate_to_month("paid_on")
    ).orderBy("paid_on")
    return daily_totals.join(cashiers, "nguoi_thu_id", "left").select(
        "nguoi_thu_id",
        "paid_on",
        "staff_name",
        "receipts",
        "collected",
        F.sum("collected").over(month_window).alias("month_to_date"),
    )


def top_services(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top services by revenue in each fee group, with their margin over purchase price.

    Revenue is net of refunds. Ties are broken by ascending service code, and `margin` is null if
    the purchase price is missing.
    """
    sales = (
        read_charges(spark, data_dir)
        .groupBy("ma_dv")
        .agg(total("so_luong").alias("quantity"), total("thuc_thu").alias("collected"))
    )
    services = read_table(spark, data_dir, SERVICES).withColumns(
        {name: normalize_text(name) for name in ("ma_dv", "nhom_vien_phi")}
    )
    # Spark applies the top-N limit within each input partition before shuffling for this window.
    rank_window = Window.partitionBy("nhom_vien_phi").orderBy(
        desc("collected"), "ma_dv"
    )
    return (
        sales.join(services, "ma_dv")
        .select(
            "nhom_vien_phi",
            row_number().over(rank_window).alias("place"),
            "ma_dv",
            "ten_dich_vu",
            "quantity",
            "collected",
            expr("collected - quantity * gia_mua").alias("margin"),
        )
        .filter(col("place") <= places)
    )


def patient_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's receipts in sequence, with the days between them and a running total.

    Avoids a window partitioned by patient, because the walk-in account can cause heavy skew.
    """
    payments = read_charges(spark, data_dir).select(*BILL_KEY, "thuc_thu")
    visits = read_table(spark, data_dir, VISITS).select(*BILL_KEY, "visit_id")
    bills = (
        payments.unionByName(visits, allowMissingColumns=True)
        .groupBy(*BILL_KEY)
        .agg(total("thuc_thu").alias("collected"), count("visit_id").alias("visits"))
        .filter("visits > 0")
        .select(*BILL_KEY, "collected", lit(1).alias("one"))
    )
    receipts = read_table(spark, data_dir, RECEIPTS).select("so_bien_lai", "ngay_thu")
    return add_running_values(
        join_skewed(bills, receipts, ["so_bien_lai"]),
        ["ma_bn"],
        ["ngay_thu", "so_bien_lai"],
        totals={"receipt_no": "one", "collected_to_date": "collected"},
        previous={"paid_before": "ngay_thu"},
    ).select(
        "ma_bn",
        "so_bien_lai",
        "ngay_thu",
        "receipt_no",
        datediff("ngay_thu", "paid_before").alias("days_since_previous"),
        "collected",
        "collected_to_date",
    )
