"""Single-pass sketches with bounded size and bounded error."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    hll_sketch_agg,
    inline,
    kll_merge_agg_bigint,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.frames import inline_records

# 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with k counters has a count error of at most this factor times rows / k.
_FREQUENT_ITEMS_ERROR = 3.5
# Maximum KLL sketch size: a rank error of about 0.005% of the rows, in under 2 MB.
_QUANTILE_SKETCH_SIZE = 2**16 - 1
_MERGE_BUCKETS = 256


def merge_bucket_key() -> Column:
    """Return a grouping key that assigns per-partition sketches to a fixed set of merge buckets."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def sketch_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[Column], Column],
    merge_sketches: Callable[[Column], Column],
) -> DataFrame:
    """Sketch each column per bucket, merge across buckets and return `column_name` and `merged`."""
    by_bucket = df.select(*columns, merge_bucket_key()).groupBy("_lane")
    partials = by_bucket.agg(*[build_sketch(col(name)).alias(name) for name in columns])
    merged = partials.agg(*[merge_sketches(col(name)).alias(name) for name in columns])
    return merged.select(
        inline_records({"column_name": name, "merged": col(name)} for name in columns)
    )


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, mergeable with `hll_union_agg`.

    Values are hashed first to support every data type, as well as empty strings, which the sketch
    would otherwise skip.
    """
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), _DISTINCT_SKETCH_BITS
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's values, including null, with a frequency of at least `min_support`.

    Returns `column_name`, `key_value` and `estimated_rows`; the columns must have the same type.
    Regardless of row order, there are no false negatives, no value below `min_support / 2` is
    returned, and the estimation error is at most `min_support / 4` times the row count.
    """
    max_error = min_support / 4
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    max_candidates = math.ceil(2 / min_support)

    def build_sketch(column: Column) -> Column:
        state = call_function("approx_top_k_accumulate", column, lit(num_counters))
        return struct(F.count("*").alias("rows"), state.alias("state"))

    def merge_sketches(partials: Column) -> Column:
        state = call_function(
            "approx_top_k_combine", partials["state"], lit(num_counters)
        )
        return struct(F.sum(partials["rows"]).alias("rows"), state.alias("state"))

    candidates = call_function(
        "approx_top_k_estimate", col("merged.state"), lit(max_candidates)
    )
    return (
        sketch_columns(df, columns, build_sketch, merge_sketches)
        .select(col("merged.rows").alias("all_rows"), "column_name", inline(candidates))
        .filter(col("count") >= col("all_rows") * (min_support - max_error))
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )


def compute_equal_depth_bounds(
    df: DataFrame, column: str, num_buckets: int
) -> DataFrame:
    """Return the `num_buckets + 1` bounds of an equal-depth histogram as `bound_no` and `bound`.

    The column must hold integers, and every bound is one of its values. The outer bounds are exact;
    the inner bounds have a rank error of about 0.005%. An empty or all-null column has no bounds.
    """
    if num_buckets < 2:
        raise ValueError("a histogram needs at least two buckets")

    def build_sketch(values: Column) -> Column:
        state = kll_sketch_agg_bigint(values, _QUANTILE_SKETCH_SIZE)
        low = F.min(values).alias("low")
        high = F.max(values).alias("high")
        return struct(low, state.alias("state"), high)

    def merge_sketches(partials: Column) -> Column:
        ranks = lit([k / num_buckets for k in range(1, num_buckets)])
        inner_bounds = kll_sketch_get_quantile_bigint(
            kll_merge_agg_bigint(partials["state"]), ranks
        )
        low = F.min(partials["low"])
        high = F.max(partials["high"])
        return when(low.isNotNull(), concat(array(low), inner_bounds, array(high)))

    bounds = sketch_columns(df, [column], build_sketch, merge_sketches)
    return bounds.select(posexplode("merged").alias("bound_no", "bound"))


def compute_count_and_median(df: DataFrame, value: Column) -> tuple[int, float | None]:
    """Return the exact non-null count and the approximate median (rank error of about 0.005%)."""

    def build_sketch(values: Column) -> Column:
        state = kll_sketch_agg_double(values, _QUANTILE_SKETCH_SIZE)
        return struct(F.count(values).alias("rows"), state.alias("state"))

    def merge_sketches(partials: Column) -> Column:
        count = zeroifnull(F.sum(partials["rows"]))
        state = kll_merge_agg_double(partials["state"])
        median = kll_sketch_get_quantile_double(state, lit(0.5))
        return struct(count, when(count > 0, median))

    values = df.select(value.cast("double").alias("value"))
    return tuple(
        sketch_columns(values, ["value"], build_sketch, merge_sketches).first().merged
    )
