"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def prepend_constants(df: DataFrame, **constants: Any) -> DataFrame:
    """Add literal columns before the existing columns of `df`."""
    return df.select(
        *[lit(value).alias(name) for name, value in constants.items()], "*"
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with `schema` that the optimizer can prune from a query plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


def inline_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that emits one row per record.

    Each record maps field names to columns or literals.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def constant_rows(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(inline_records(records))
