"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer can prune from query plans."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).filter(F.lit(False))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as a month."""
    return sorted(df.agg(F.collect_set(column)).first()[0])
