"""Strict parsing of JSON objects, once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get,
    is_valid_utf8,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyhouse.operators.sizing import repartition_for_parallelism
from tallyhouse.schemas import TEXT, columns

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UNQUOTED_NUMBER_HINT_PATTERN = r'"\s*+:\s*+-?\d'
# Captures the text up to the next numeric field value (skipping string literals), then the number.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?\d))*+:\s*+)({_NUMBER_PATTERN})'
)


def with_json_object(
    df: DataFrame, input_col: str, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse the bytes in `input_col` with `schema` and add the result as `output_col`.

    The result is null unless the input is exactly one UTF-8 JSON object.

    `from_json` stops after the first value and ignores trailing text. To detect that, the input is
    parsed as the first element of an array and is valid only if the parser reaches a second,
    sentinel element holding the input's checksum. `from_json` also reformats unquoted numbers read
    as strings (`96.50` becomes `96.5`), so all numeric field values are quoted first.
    """
    text = col(input_col).cast("string")
    checksum = xxhash64(input_col).cast("string")
    field = schema.names[0] if isinstance(schema, StructType) else "checksum"
    quoted = regexp_replace(text, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    payload = when(text.rlike(_UNQUOTED_NUMBER_HINT_PATTERN), quoted).otherwise(text)
    parts = [lit('{"items":['), payload, lit(f',{{"{field}":"'), checksum, lit('"}]}')]
    wrapped = when(is_valid_utf8(text), concat(*parts))
    parsed = from_json(
        wrapped, columns(items=ArrayType(schema), broken=TEXT), _STRICT_JSON_OPTIONS
    )
    is_valid = isnull("_parsed.broken") & (get("_parsed.items", 1)[field] == checksum)
    # A single-row generator blocks predicate pushdown, which would otherwise parse the value again
    # for each downstream filter.
    record = explode_outer(when(is_valid, F.slice("_parsed.items", 1, 1))).alias(
        output_col
    )
    return (
        repartition_for_parallelism(df)
        .withColumn("_parsed", parsed)
        .select(*df.columns, record)
    )
