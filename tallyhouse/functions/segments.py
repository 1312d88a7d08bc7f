"""Column expressions for segments, the hash buckets that a warehouse table is distributed over."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

DEFAULT_SEGMENTS = 4


def segment_for_key(key: Column | str, num_segments: int = DEFAULT_SEGMENTS) -> Column:
    """Compute the segment a row is assigned to when its table is distributed on `key`."""
    return pmod(F.hash(key), lit(num_segments))


def stored_segment() -> Column:
    """Extract the segment a row was actually read from, using its bucket file name."""
    return regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")
