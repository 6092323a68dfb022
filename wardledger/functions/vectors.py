"""Build MLlib vectors using built-in Spark expressions."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, struct, to_json
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of length `size` from ascending `indices` and their `values`."""
    # Spark has no vector constructor expression, but can parse the UDT's storage struct from JSON.
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = concat(lit('{"vector": '), to_json(vector_struct), lit("}"))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
