"""Deduplicate staff records whose names are spelling variants of each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    struct,
    zeroifnull,
)

from wardledger.functions.spelling import one_edit_patterns, simplify
from wardledger.hospital import RECEIPTS, STAFFS, VISITS
from wardledger.model import Table
from wardledger.operators.components import group_by_shared_tokens
from wardledger.operators.joins import join_skewed, lookup_optional
from wardledger.operators.sets import union_all
from wardledger.session import map_concurrently
from wardledger.sinks.parts import write_table
from wardledger.sources.tables import read_table
from wardledger.workspace import checkpoint, resolve_output_folder


def _staff_columns(table: Table) -> list[str]:
    return [
        field.name for field in table.foreign_keys if field.refers_to == STAFFS.label
    ]


def choose_survivors(staffs: DataFrame, references: DataFrame) -> DataFrame:
    """Map each staff id to its surviving record and count its `uses` in `references`.

    Names within one edit of each other are clustered transitively, ignoring case, accents and
    spacing. The most referenced record in each cluster survives; ties go to the smallest id.
    """
    names = staffs.select(
        col("staff_id").alias("node"), simplify("staff_name").alias("name")
    )
    patterns = checkpoint(names).select(
        "node", explode(one_edit_patterns("name")).alias("token")
    )
    clusters = group_by_shared_tokens(patterns).toDF("staff_id", "group")
    members = checkpoint(
        staffs.join(clusters, "staff_id", "left")
        .join(references.groupBy("staff_id").count(), "staff_id", "left")
        .select(
            "staff_id",
            "staff_name",
            zeroifnull("count").alias("uses"),
            coalesce("group", "staff_id").alias("group"),
        )
    )
    survivors = members.groupBy("group").agg(
        F.min(struct(-col("uses"), "staff_id", "staff_name")).alias("survivor"),
        count("*").alias("group_size"),
    )
    return join_skewed(members, survivors, ["group"]).selectExpr(
        "staff_id",
        "uses",
        "survivor.staff_id AS survivor_id",
        "survivor.staff_name AS survivor_name",
        "group_size",
    )


def merge_staff_aliases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated staff table, plus receipts and visits with remapped staff ids.

    Returns each staff row's survivor. Ids that are not in the staff table are left unchanged.
    """
    folder = resolve_output_folder(spark, output, "merged-staff")
    source_dfs = {
        table: read_table(spark, data_dir, table)
        for table in (STAFFS, RECEIPTS, VISITS)
    }
    references = union_all(
        source_dfs[table].select(
            explode(array(*_staff_columns(table))).alias("staff_id")
        )
        for table in (RECEIPTS, VISITS)
    )
    survivor_mapping = checkpoint(choose_survivors(source_dfs[STAFFS], references))
    duplicates = survivor_mapping.filter("staff_id != survivor_id")

    def rewrite_table(table: Table) -> None:
        df = source_dfs[table]
        if table == STAFFS:
            df = df.join(duplicates, "staff_id", "left_anti")
        for column in _staff_columns(table):
            df = lookup_optional(
                df, duplicates, (column, "staff_id"), "survivor_id", "survivor"
            )
            df = df.withColumn(column, coalesce("survivor", column)).drop("survivor")
        write_table(df, folder / f"{table.name}.parquet")

    map_concurrently(spark, rewrite_table, source_dfs)
    return survivor_mapping
