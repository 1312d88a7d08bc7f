"""Row-level reconciliation of two tables by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StructField

FLOAT_TOLERANCE = 1e-12


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: float = FLOAT_TOLERANCE,
) -> DataFrame:
    """Compare two tables by key. Keys must be unique and non-null in each table.

    Returns one row per key in either table, with the keys, `outcome` ('only_left', 'only_right',
    'same' or 'different'), `differing_columns` (comma-separated, for 'different' only), and the two
    rows as the structs `left` and `right`. Floating-point columns match within an absolute
    `tolerance`; all others must match exactly. Null matches only null, and NaN only NaN.
    """
    value_fields = [field for field in left.schema if field.name not in keys]
    joined = _join_sides(left, right, keys, [field.name for field in value_fields])
    mismatches = list_mismatched_fields(value_fields, tolerance)
    outcome = (
        when(col("right").isNull(), "only_left")
        .when(col("left").isNull(), "only_right")
        .when(mismatches == "", "same")
        .otherwise("different")
    )
    return joined.select(
        *keys,
        outcome.alias("outcome"),
        when(outcome == "different", mismatches).alias("differing_columns"),
        "left",
        "right",
    )


def _join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`, with each side's `value_cols` as a struct (null if it has no row).

    The structs are built after the join because flat columns shuffle fewer bytes.
    """
    flagged_right = right.select(*keys, *value_cols, lit(True).alias("_in_right"))
    joined = left.alias("l").join(flagged_right.alias("r"), list(keys), "full")
    in_right = col("_in_right").isNotNull()
    in_left = ~in_right | col(f"l.{keys[0]}").isNotNull()
    return joined.select(
        *keys,
        when(in_left, struct(*[f"l.{name}" for name in value_cols])).alias("left"),
        when(in_right, struct(*[f"r.{name}" for name in value_cols])).alias("right"),
    )


def list_mismatched_fields(
    fields: Iterable[StructField], tolerance: float = FLOAT_TOLERANCE
) -> Column:
    """List the fields that differ between the `left` and `right` structs, comma-separated."""
    return concat_ws(
        ",", *[when(~_field_matches(field, tolerance), field.name) for field in fields]
    )


def _field_matches(field: StructField, tolerance: float) -> Column:
    left = col("left")[field.name]
    right = col("right")[field.name]
    is_equal = left.eqNullSafe(right)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return is_equal | coalesce(F.abs(left - right) <= tolerance, lit(False))
    return is_equal
