"""Per-column table statistics, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.operators.sketches import distinct_sketch, sketch_columns

# The statistics from `aggregate_column_stats`, one entry per column in schema order.
ColumnStats = Sequence[Mapping[str, Any]]

_FIXED_WIDTH = 8


def build_empty_stats(schema: StructType) -> ColumnStats:
    defaults = {
        "row_count": 0,
        "null_count": 0,
        "min_value": None,
        "max_value": None,
        "bytes": 0,
    }
    return [{"column_name": name, **defaults} for name in schema.fieldNames()]


def aggregate_column_stats(schema: StructType, previous_stats: ColumnStats) -> Column:
    """Build an aggregate that merges column statistics with `previous_stats` and returns JSON.

    Each column gets an exact `row_count` and `null_count`, its min and max as strings, and its
    uncompressed size in `bytes`. Binary and nested columns have no min or max. The expression can
    also be passed to `observe`.
    """

    def build_field_stats(field: StructField, previous: Mapping[str, Any]) -> Column:
        name = f"`{field.name}`"
        data_type = field.dataType
        has_length = isinstance(data_type, (StringType, BinaryType))
        width = f"octet_length({name})" if has_length else _FIXED_WIDTH

        def merge_min_or_max(agg_func: str, merge_func: str) -> Column:
            if isinstance(data_type, BinaryType) or not isinstance(
                data_type, AtomicType
            ):
                return expr(f"string(NULL) AS {agg_func}_value")
            if (previous_value := previous[f"{agg_func}_value"]) is None:
                return expr(f"string({agg_func}({name})) AS {agg_func}_value")
            previous_literal = lit(previous_value).cast(data_type)
            merged = call_function(
                merge_func, expr(f"{agg_func}({name})"), previous_literal
            )
            return merged.cast("string").alias(f"{agg_func}_value")

        return struct(
            lit(field.name).alias("column_name"),
            expr(f"count(*) + {previous['row_count']} AS row_count"),
            expr(f"count(*) - count({name}) + {previous['null_count']} AS null_count"),
            merge_min_or_max("min", "least"),
            merge_min_or_max("max", "greatest"),
            expr(f"coalesce(sum({width}), 0) + {previous['bytes']} AS bytes"),
        )

    return to_json(
        array(*map(build_field_stats, schema, previous_stats)),
        {"ignoreNullFields": "false"},
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact `non_null_rows` and a `distinct_estimate` capped at that count."""

    def merge_sketches(partials: Column) -> Column:
        count = zeroifnull(F.sum(partials["values"]))
        estimate = least(hll_sketch_estimate(hll_union_agg(partials["sketch"])), count)
        return struct(count.alias("non_null_rows"), estimate.alias("distinct_estimate"))

    def build_sketch(column: Column) -> Column:
        return struct(
            F.count(column).alias("values"), distinct_sketch(column).alias("sketch")
        )

    return sketch_columns(df, df.columns, build_sketch, merge_sketches).select(
        "column_name", "merged.*"
    )
