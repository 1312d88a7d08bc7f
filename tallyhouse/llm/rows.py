"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.expressions import digest, text_or_empty


def document_key() -> Column:
    """Return a non-null join key shared only by rows with the same ID and text.

    Hashing both prevents a frequent text or a duplicate ID alone from creating a hot key.
    """
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return digest(concat(doc_id, lit(":"), text_or_empty()))


def pack_rows(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add the derived columns alongside it."""
    aliased_cols = [column.alias(name) for name, column in derived_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(packed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the rows packed by `pack_rows`, adding or replacing the given columns."""
    row = col("row")
    for name, column in new_cols.items():
        row = row.withField(name, column)
    return packed_df.select(row.alias("row")).select("row.*")


def row_hash(seed: int) -> Column:
    """Hash a whole packed row into a random sort key, stable across retries and file splits."""
    return xxhash64(lit(seed), col("row").cast("string"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, replacing existing columns of the same name.

    The struct is expanded by a generator so that a downstream filter can't evaluate it twice.
    """
    fields = inline(array(struct_col))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *[f"`{name.replace('`', '``')}`" for name in passthrough_cols], fields
    )


def first_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row per key. Hot keys are safe, as Spark prunes rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
