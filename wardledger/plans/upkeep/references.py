"""Foreign key remapping between warehouses that use different ids for the same parent rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardledger.model import Table
from wardledger.operators.joins import join_skewed


def translate_references(
    df: DataFrame, table: Table, id_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap each foreign key whose parent table is in `id_mappings`.

    `id_mappings` maps table labels to (old id, new id) pairs. Unmatched ids become null.
    """
    for field in table.foreign_keys:
        if field.refers_to in id_mappings:
            id_mapping = id_mappings[field.refers_to].toDF(field.name, "_translated")
            df = join_skewed(df, id_mapping, [field.name], "left")
            df = df.withColumn(field.name, col("_translated")).drop("_translated")
    return df
