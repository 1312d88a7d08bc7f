"""Column expressions for the keys, JSON payloads and ids of topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import integer_divide
from tallyhouse.functions.text import empty_to_null

_OFFSET_BITS = 48
_PARTITION_BITS = 15


def message_key(seq_no: Column, group_size: int) -> Column:
    """Build the UTF-8 key `<group>-<position>` from `seq_no`. All three numbers are zero-based."""
    return concat_ws("-", integer_divide(seq_no, group_size), seq_no % group_size).cast(
        "binary"
    )


def encode_json_message(fields: Sequence[str]) -> Column:
    """Serialize string columns as a UTF-8 JSON object, writing empty and null values as null."""
    record = struct(*[empty_to_null(col(name)).alias(name) for name in fields])
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def message_id(partition: Column, offset: Column) -> Column:
    """Derive a deterministic id from the partition and offset, so it is stable across replays.

    The two values are bit-packed into a positive long. If they do not fit (beyond 32,768
    partitions or 2^48 offsets), they are hashed to a negative long instead.
    """
    in_range = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2**_OFFSET_BITS - 2
    )
    packed = shiftleft(partition.cast("long"), _OFFSET_BITS) + offset + 1
    return when(in_range, packed).otherwise(
        xxhash64(partition, offset).bitwiseOR(-(2**63))
    )
