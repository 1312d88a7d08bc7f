"""Required columns and unique keys, checked by a job because Parquet tables don't enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tallyhouse.operators.frames import inline_records, prepend_constants, union_all
from tallyhouse.workspace import materialize_with_metrics


class ConstraintError(ValueError):
    """Rows were refused. `violations` lists why."""

    def __init__(self, count: int, violations: DataFrame):
        super().__init__(f"{count} constraint violations")
        self.violations = violations


@dataclass(frozen=True)
class Constraints:
    """The columns that may not be null, and the named sets of columns that may not repeat."""

    required: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self):
        if not self.required and not self.unique:
            raise ValueError("name at least one required column or unique key")

    def violations(self, rows: DataFrame) -> DataFrame:
        """One row per violation: `check_name`, the columns of all keys, and `row_count`.

        A required column with nulls gives one row named `null_<column>`. A repeated key gives one
        row under the key's name; keys that contain a null don't count as repeated.
        """
        found = [self._repeats(rows, name, key) for name, key in self.unique.items()]
        if self.required:
            found.append(self._nulls(rows))
        key_columns = list(
            dict.fromkeys(name for key in self.unique.values() for name in key)
        )

        def widened(part: DataFrame) -> DataFrame:
            absent = {
                name: lit(None) for name in key_columns if name not in part.columns
            }
            return part.withColumns(absent).select(
                "check_name", *key_columns, "row_count"
            )

        return union_all(map(widened, found))

    def enforce(self, rows: DataFrame) -> None:
        """Raise `ConstraintError` unless the rows are clean. Call it before writing them."""
        violations, measured = materialize_with_metrics(
            self.violations(rows), count=F.count("*")
        )
        if measured["count"]:
            raise ConstraintError(measured["count"], violations)

    def _nulls(self, rows: DataFrame) -> DataFrame:
        nulls = rows.agg(
            *[count_if(isnull(name)).alias(name) for name in self.required]
        )
        checks = (
            {"check_name": f"null_{c}", "row_count": col(c)} for c in self.required
        )
        return nulls.select(inline_records(checks)).filter(col("row_count") > 0)

    @staticmethod
    def _repeats(rows: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
        counted = (
            rows.dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.count("*").alias("row_count"))
        )
        return prepend_constants(counted.filter(col("row_count") > 1), check_name=name)
