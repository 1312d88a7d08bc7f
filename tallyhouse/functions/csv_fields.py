"""Strict parsing of individual CSV records.

Spark's CSV parser is too permissive for a validated load: it accepts unclosed quotes, pads short
records and parses `1,250.00` as a number. These expressions follow database bulk loader semantics
instead. Quotes are escaped by doubling, an unquoted empty field is null, and a quoted empty field
is an empty string.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tallyhouse.functions.numbers import DECIMAL_PATTERN

_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'
# In free text, a quote is special only at the start of a field.
_TEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,\n]*+),'
_TYPE_PATTERNS = {
    IntegerType: r"\A\s*+[+-]?\d++\s*+\z",
    LongType: r"\A\s*+[+-]?\d++\s*+\z",
    DecimalType: rf"\A\s*+{DECIMAL_PATTERN}\s*+\z",
    DateType: r"\A(?!0000)\d{4}-\d\d-\d\d\z",
}


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text contains an odd number of quotes."""
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if a quote is unclosed."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN))
    return when(~record.contains('"'), split(record, ",")).when(
        ~has_unclosed_quote(record), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null."""
    content = replace(
        regexp_replace(field, _QUOTED_TEXT_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.contains('"'), content).when(field != "", field)


def split_text_fields(record: Column) -> Column:
    """Like `split_fields`, but allow free text such as `5" reels`. Stop before a misquoted field."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_TEXT_FIELD_PATTERN))
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote_text_field(field: Column) -> Column:
    """Unquote and unescape a field from `split_text_fields`. Empty fields become null."""
    content = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), content).otherwise(field)
    )


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    return when(text.rlike(_TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type))


def parse_typed_row(fields: Column, schema: StructType) -> Column:
    """Parse unquoted fields by position into a struct matching `schema`."""
    values = [
        parse_typed_value(get(fields, index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return struct(*values)


def malformed_reason(
    record: Column, fields: Column, row: Column, schema: StructType
) -> Column:
    """Return the record's first validation error: 'quoting', 'field_count' or 'bad_value'.

    The expression has no `otherwise`, so callers can chain further `when` clauses.
    """
    cast_failures = [
        get(fields, index).isNotNull() & row[field.name].isNull()
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    return (
        when(fields.isNull(), "quoting")
        .when(size(fields) != len(schema), "field_count")
        .when(reduce(operator.or_, cast_failures, ~is_valid_utf8(record)), "bad_value")
    )
