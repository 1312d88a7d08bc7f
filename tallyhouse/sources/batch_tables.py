"""Parquet tables written by a stream in micro-batches.

Each batch is written to a directory named after its id, so a replay replaces the earlier attempt.
Combined with the stream's checkpoint, this gives exactly-once results. The latest commit marker
maps directories to batch id ranges (segments), and a stream only extends the last one. Writes and
restarts therefore need no directory listing, and their cost does not grow with the stream's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit
from pyspark.sql.types import StructField, StructType

from tallyhouse import files
from tallyhouse.operators.frames import empty_frame, union_all
from tallyhouse.operators.ranking import get_latest_rows
from tallyhouse.schemas import LONG
from tallyhouse.sources.versions import Version, VersionStore

BATCH_ID = "batch_id"
COMPACT_AFTER = 50
ALL_BATCHES = range(-(2**62), 2**62)

_LOOSE = "loose"
_REWRITTEN = "rewritten"
_COMPACTED = "compacted"
_BATCH_FOLDER = "batch"


@dataclass(frozen=True)
class _BatchRangeFolder:
    """A segment holding batch ids in [start, stop). Loose segments use a subdirectory per batch."""

    folder: str
    kind: str
    start: int
    stop: int

    def within(self, batch_range: range) -> list[_BatchRangeFolder]:
        start = max(self.start, batch_range.start)
        stop = min(self.stop, batch_range.stop)
        return [replace(self, start=start, stop=stop)] if start < stop else []


class BatchTable:
    """A table with `schema` plus a `batch_id` column identifying the batch that wrote each row."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = StructType([StructField(BATCH_ID, LONG), *schema.toNullable()])
        self._versions = VersionStore(spark, location)

    def create_if_absent(self) -> None:
        files.make_dir(self._spark, self._location)

    def is_written(self) -> bool:
        return self._versions.current() is not None

    def is_streamed(self) -> bool:
        """Return whether a stream has written to the table and therefore owns its batch ids."""
        version = self._versions.current()
        return bool(version and version.facts["streamed"])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. An empty batch stores nothing and leaves a gap in the ids.

        A stream only replays its last batch, so an earlier id means the checkpoint was lost. Such
        a write is rejected to avoid overwriting batches that had different boundaries.
        """
        last_segment = next(reversed(self._parts()), None)
        if last_segment and last_segment.stop > batch_id + 1:
            raise ValueError(
                f"the table has batches after {batch_id}: is this its checkpoint?"
            )
        batch_df = df.withColumn(BATCH_ID, lit(batch_id)).to(self._schema)
        with files.temporary_folder(
            self._spark, self._location, "_writing"
        ) as staging_dir:
            output_df = batch_df.withColumn(_BATCH_FOLDER, lit(batch_id))
            output_df.write.parquet(staging_dir, "append", partitionBy=_BATCH_FOLDER)
            staged_path = f"{staging_dir}/{_BATCH_FOLDER}={batch_id}"
            if files.exists(self._spark, staged_path):
                segment = _BatchRangeFolder(
                    self._folder_for(batch_id, last_segment),
                    _LOOSE,
                    batch_id,
                    batch_id + 1,
                )
                files.move(self._spark, staged_path, self._path(segment, batch_id))
                self._publish(segment)

    def rewrite(self, df: DataFrame, batch_range: range) -> None:
        """Overwrite all batches in `batch_range` with `df`, which must include `batch_id`."""
        self._store(df, _REWRITTEN, batch_range)

    def read(
        self, batch_range: range = ALL_BATCHES, file_column: str | None = None
    ) -> DataFrame:
        """Read the batches in `batch_range`, optionally adding the source file as `file_column`."""
        dfs = [self._read(segment) for segment in self._parts(batch_range)]
        dfs = dfs or [empty_frame(self._spark, self._schema)]
        if file_column:
            dfs = [df.withColumn(file_column, input_file_name()) for df in dfs]
        return union_all(dfs)

    def newest(self, min_rows: int) -> DataFrame:
        """Read enough recent batches to cover `min_rows` rows, or all if the table has fewer."""
        loose_segments = [
            segment for segment in self._parts() if segment.kind == _LOOSE
        ]
        lookback = max(min_rows, 1)
        while (
            loose_segments
            and lookback < loose_segments[-1].stop - loose_segments[0].start
        ):
            recent_range = range(loose_segments[-1].stop - lookback, ALL_BATCHES.stop)
            if len(self.loose_batches(recent_range)) >= min_rows:
                return self.read(recent_range)
            lookback *= 4
        return self.read()

    def loose_batches(self, batch_range: range = ALL_BATCHES) -> list[int]:
        """Return the ids of stored micro-batches that have not been compacted yet."""
        loose_segments = [
            segment for segment in self._parts(batch_range) if segment.kind == _LOOSE
        ]
        return [
            batch_id
            for segment in loose_segments
            for batch_id in self._batch_ids(segment)
        ]

    def folders_in_use(self) -> list[str]:
        """Return the data directories that a retention policy must keep."""
        return sorted(
            {path for segment in self._parts() for path in self._folders(segment)}
        )

    def compact(
        self,
        transform: Callable[[DataFrame], DataFrame],
        batch_range: range = ALL_BATCHES,
        at_least: int = 1,
    ) -> None:
        """Compact the batches in `batch_range`, applying `transform` before writing.

        This is a no-op until uncompacted segments cover `at_least` batch ids. Readers see the old
        files until the new ones are complete, and the stream can keep writing later batches.
        """
        segments = self._parts(batch_range)
        if (
            sum(
                segment.stop - segment.start
                for segment in segments
                if segment.kind != _COMPACTED
            )
            >= at_least
        ):
            stored_range = range(segments[0].start, segments[-1].stop)
            self._store(transform(self.read(stored_range)), _COMPACTED, stored_range)

    def _store(self, df: DataFrame, kind: str, batch_range: range) -> None:
        segment = _BatchRangeFolder(
            self._new_folder(), kind, batch_range.start, batch_range.stop
        )
        df.to(self._schema).write.parquet(self._path(segment), "append")
        self._publish(segment)

    def _publish(self, new_segment: _BatchRangeFolder) -> None:
        def merge_segment(version: Version | None) -> Version:
            segments = _get_batch_folders(version, before(new_segment.start))
            if segments and segments[-1].folder == new_segment.folder:
                segments[-1] = replace(segments[-1], stop=new_segment.stop)
            else:
                segments.append(new_segment)
            segments += _get_batch_folders(
                version, range(new_segment.stop, ALL_BATCHES.stop)
            )
            is_streamed = new_segment.kind == _LOOSE or bool(
                version and version.facts["streamed"]
            )
            return Version(
                new_segment.folder,
                {"parts": list(map(asdict, segments)), "streamed": is_streamed},
            )

        self._versions.publish_change(merge_segment)

    def _folder_for(self, batch_id: int, last_segment: _BatchRangeFolder | None) -> str:
        """Reuse the last segment's directory if it is loose and has no attempt at this batch."""
        if (
            last_segment
            and last_segment.kind == _LOOSE
            and not self._holds(last_segment, batch_id)
        ):
            return last_segment.folder
        return self._new_folder()

    def _new_folder(self) -> str:
        return self._versions.new_folder().rpartition("/")[2]

    def _parts(self, batch_range: range = ALL_BATCHES) -> list[_BatchRangeFolder]:
        return _get_batch_folders(self._versions.current(), batch_range)

    def _path(self, segment: _BatchRangeFolder, batch_id: int | None = None) -> str:
        segment_dir = f"{self._location}/{segment.folder}"
        return (
            segment_dir
            if batch_id is None
            else f"{segment_dir}/{_BATCH_FOLDER}={batch_id}"
        )

    def _holds(self, segment: _BatchRangeFolder, batch_id: int) -> bool:
        return files.exists(self._spark, self._path(segment, batch_id))

    def _batch_ids(self, segment: _BatchRangeFolder) -> list[int]:
        """Return a loose segment's batch ids. Probe short ranges to avoid a large listing."""
        batch_range = range(segment.start, segment.stop)
        if len(batch_range) <= COMPACT_AFTER:
            return [
                batch_id for batch_id in batch_range if self._holds(segment, batch_id)
            ]
        names = files.child_names(self._spark, self._path(segment))
        return sorted(
            filter(
                batch_range.__contains__,
                (int(name.partition("=")[2]) for name in names),
            )
        )

    def _folders(self, segment: _BatchRangeFolder) -> list[str]:
        if segment.kind != _LOOSE:
            return [self._path(segment)]
        return [self._path(segment, batch_id) for batch_id in self._batch_ids(segment)]

    def _read(self, segment: _BatchRangeFolder) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(*self._folders(segment))
        return df.filter(col(BATCH_ID).between(segment.start, segment.stop - 1))


def before(batch_id: int) -> range:
    """Return the range of all batch ids before `batch_id`."""
    return range(ALL_BATCHES.start, batch_id)


def _get_batch_folders(
    version: Version | None, batch_range: range
) -> list[_BatchRangeFolder]:
    segments = (
        [_BatchRangeFolder(**entry) for entry in version.facts["parts"]]
        if version
        else []
    )
    return [clipped for segment in segments for clipped in segment.within(batch_range)]


class UpsertTable:
    """A merge-on-read table for streaming upserts, with one current row per key.

    The current row is the one with the highest `version` column values, by default the latest
    batch id. An upsert only writes the incoming rows. Superseded rows are filtered out on read
    and dropped by compaction, which runs once `compact_after` batches have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (BATCH_ID,),
        compact_after: int = COMPACT_AFTER,
    ):
        self._log = BatchTable(spark, location, schema)
        self._keys = keys
        self._version = version
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replaying the same batch is idempotent."""
        self._log.compact(self._latest, before(batch_id), at_least=self._compact_after)
        self._log.write(df, batch_id)

    def read(self, batch_range: range = ALL_BATCHES) -> DataFrame:
        """Return the latest row per key from the batches in `batch_range`."""
        return self._latest(self._log.read(batch_range)).drop(BATCH_ID)

    def offered(self) -> DataFrame:
        """Return all stored rows with `batch_id`, including superseded rows, without a shuffle."""
        return self._log.read()

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self._keys, self._version)
