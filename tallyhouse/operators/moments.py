"""Exact, mergeable statistics of 64-bit integer columns.

A *state* is a partial aggregate holding a count, sum, sum of squares, minimum and maximum. All are
exact integers, so the statistics are identical regardless of row order, worker count or merge
order. The sum of squares can exceed 38 digits and is split into high and low words:
`squares_high * 2**64 + squares_low`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import IntegralType

STATISTICS = ("n", "total_sum", "mean", "variance", "minimum", "maximum")

_MERGE_FUNCTIONS = {
    "n": F.sum,
    "total_sum": F.sum,
    "squares_high": F.sum,
    "squares_low": F.sum,
    "minimum": F.min,
    "maximum": F.max,
}
_DIGIT_BITS = 16
_HIGH_WEIGHT = f"{2**64}BD"
_MIDDLE_WEIGHT = f"{2**33}BD"


def _build_exact_sum_sql(value: str, bits: int = 64) -> str:
    """Build SQL that sums longs of at most `bits` bits as decimal(38,0), or 0 if there are none.

    Adding decimals row by row is several times slower than adding longs. Instead, each 16-bit
    digit of the value is summed in its own long, which fits 2^47 rows without overflow, and the
    digit sums are combined once per group.
    """
    terms = []
    for shift in range(0, bits, _DIGIT_BITS):
        mask = f" & {2**_DIGIT_BITS - 1}" if shift + _DIGIT_BITS < bits else ""
        terms.append(f"sum(({value} >> {shift}){mask}) * {2**shift}BD")
    return f"CAST(coalesce({' + '.join(terms)}, 0) AS DECIMAL(38, 0))"


def _with_split_terms(rows: DataFrame, value: str) -> DataFrame:
    """Add columns that decompose the value and its square into longs that cannot overflow.

    `value == _upper * 2**32 + _lower` and `value**2 == _high * 2**64 + _middle * 2**33 + _low`.
    For a value that fits in 32 bits, `_upper`, `_high` and `_middle` are null instead of 0, which
    skips more than half of the arithmetic.
    """
    return rows.selectExpr(
        "*",
        f"({value} << 32) >> 32 AS _lower",
        f"if({value} = _lower, NULL, ({value} >> 32) - (_lower >> 32)) AS _upper",
        "_upper * _upper + ((_upper * _lower) >> 31) AS _high",
        f"(_upper * _lower) & {2**31 - 1} AS _middle",
        "_lower * _lower AS _low",
    )


def states(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `column` into one state per group, ignoring nulls. Supports streaming input."""
    dtype = rows.schema[column].dataType
    if not isinstance(dtype, IntegralType):
        raise TypeError(
            f"exact statistics need integers, but {column} is {dtype.simpleString()}"
        )
    values = rows.select(*by, rows[column].cast("long").alias("_value"))
    total = f"{_build_exact_sum_sql('_upper', bits=32)} * {2**32}BD + {_build_exact_sum_sql('_lower', bits=32)}"
    squares_low = f"{_build_exact_sum_sql('_middle', bits=32)} * {_MIDDLE_WEIGHT} + {_build_exact_sum_sql('_low')}"
    return (
        _with_split_terms(values, "_value")
        .groupBy(*by)
        .agg(
            count("_value").alias("n"),
            expr(total).alias("total_sum"),
            expr(_build_exact_sum_sql("_high")).alias("squares_high"),
            expr(squares_low).alias("squares_low"),
            F.min("_value").alias("minimum"),
            F.max("_value").alias("maximum"),
        )
    )


def merge(partial: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial states into one per group, equivalent to aggregating the underlying rows."""
    return partial.groupBy(*by).agg(
        *[agg(name).alias(name) for name, agg in _MERGE_FUNCTIONS.items()]
    )


def merge_over_window(partial: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each state with the result of merging all states in its window frame."""
    return partial.withColumns(
        {name: agg(name).over(window) for name, agg in _MERGE_FUNCTIONS.items()}
    )


def to_storage_format(partial: DataFrame) -> DataFrame:
    """Combine the high and low words into `sum_squares`. The query fails beyond 38 digits."""
    squares_sql = f"try_add(try_multiply(squares_high, {_HIGH_WEIGHT}), squares_low)"
    checked_sql = f"coalesce({squares_sql}, raise_error('a sum of squares needs more than 38 digits'))"
    return partial.select(
        *_get_group_columns(partial),
        "n",
        "total_sum",
        expr(checked_sql).alias("sum_squares"),
        "minimum",
        "maximum",
    )


def from_storage_format(stored: DataFrame) -> DataFrame:
    """Split `sum_squares` into high and low words, reversing `to_storage_format`."""
    return stored.selectExpr(
        "*",
        f"CAST(sum_squares DIV {_HIGH_WEIGHT} AS DECIMAL(38, 0)) AS squares_high",
        f"CAST(sum_squares % {_HIGH_WEIGHT} AS DECIMAL(38, 0)) AS squares_low",
    ).drop("sum_squares")


def with_central_moments(partial: DataFrame) -> DataFrame:
    """Add `mean`, population `variance` and their exact integer intermediates to each state.

    `centre` is the mean rounded to the nearest integer, `drift` is the sum of deviations from it,
    and `scatter` is the sum of squared deviations. Centring avoids catastrophic cancellation for
    large, close values and makes the variance exactly shift-invariant. If `scatter` exceeds 38
    digits it is null, and the variance is computed from its high and low words, which cannot
    cancel at that magnitude.
    """
    with_centre = partial.selectExpr(
        "*",
        "CAST(nullif(n, 0) AS DECIMAL(19, 0)) AS _n",
        "(total_sum + if(total_sum < 0, -n, n) DIV 2) DIV _n AS centre",
        "CAST(total_sum - _n * centre AS BIGINT) AS drift",
    )
    return (
        _with_split_terms(with_centre, "centre")
        .selectExpr(
            "*",
            "squares_high - _n * coalesce(_high, 0) AS _scatter_high",
            f"squares_low - _n * (coalesce(_middle, 0) * {_MIDDLE_WEIGHT} + _low)"
            " - 2BD * drift * centre AS _scatter_low",
            f"try_add(try_multiply(_scatter_high, {_HIGH_WEIGHT}), _scatter_low) AS scatter",
            "double(total_sum) / _n AS mean",
            f"coalesce(double(scatter), double(_scatter_high) * {_HIGH_WEIGHT} + _scatter_low) / _n"
            " - pow(double(drift) / _n, 2) AS variance",
        )
        .select(*partial.columns, "centre", "drift", "scatter", "mean", "variance")
    )


def statistics(partial: DataFrame) -> DataFrame:
    """Compute the `STATISTICS` for each state. An empty state has n = 0 and nulls for the rest."""
    return (
        with_central_moments(partial)
        .withColumn("total_sum", expr("if(n > 0, total_sum, NULL)"))
        .select(*_get_group_columns(partial), *STATISTICS)
    )


def _get_group_columns(partial: DataFrame) -> list[str]:
    return [name for name in partial.columns if name not in _MERGE_FUNCTIONS]
