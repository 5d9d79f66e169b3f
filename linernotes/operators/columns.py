"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def evaluate_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that reads it, unless the projection is nondeterministic.
    Adding the partition id makes it nondeterministic, and the always-true filter stops that id from being pruned.
    """
    with_partition_id = rows.withColumns(
        {**columns, "_partition": F.spark_partition_id()}
    )
    return with_partition_id.where(F.col("_partition") >= 0).drop("_partition")


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that downstream consumers expect."""
    decimal_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        rows.withColumns({name: F.col(name).cast("double") for name in decimal_columns})
        if decimal_columns
        else rows
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_columns).where(F.lit(False))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that later actions need no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
