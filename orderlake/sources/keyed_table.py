"""A bucketed Parquet table that supports upserts by key through atomic, versioned commits."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.columns import ColumnNames, key_hash, names
from orderlake.schemas import BOOLEAN, LONG, make_fields
from orderlake.sources.buckets import BucketSpec, default_bucket_count
from orderlake.sources.files import (
    list_partition_values,
    read_state_file,
    write_state_file,
)
from orderlake.sources.literals import create_empty_df

# Pre-image column: the stored row that an incoming row replaces.
PREVIOUS = "_previous"

# Rows are grouped by hash first and then by key, because the hash is much faster to sort on.
_HASH = "_hash"
_VERSION = "_version"
_DELETED = "_deleted"
_METADATA_FIELDS = make_fields(**{_HASH: LONG, _VERSION: LONG, _DELETED: BOOLEAN})

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_COMMIT = "_commit"


class Version(NamedTuple):
    """A table version and the last streaming micro-batch it includes."""

    number: int
    stream: str | None = None
    batch: int = -1


class _Segment(NamedTuple):
    """A snapshot or changes directory of the table. Segments sort in write order."""

    version: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}={self.version}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later changes.

    Version N is written to `changes=N` or `snapshot=N` under `path` and becomes visible once its
    `_commit` marker is written. Earlier segments are never modified, so a failed write leaves the
    previous version readable. After `compact_after` upserts, the segments are compacted into a new
    snapshot. Concurrent writers are not supported.

    All segments share the same bucketing, so joins with a batch, reads and compaction never shuffle
    the table. Rows are bucketed by `group`, which is the key or a prefix of it. The bucket count is
    fixed at `default_bucket_count` on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: ColumnNames,
        group: ColumnNames | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = names(key)
        self.group = names(group or key)
        self.compact_after = compact_after
        self._bucket_count = None

    def last_version(self) -> Version:
        """Return the latest committed version, or version -1 if there is none."""
        commit = self._last_commit()
        return Version(**commit["version"]) if commit else Version(-1)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version `as_of`, which defaults to the latest."""
        segments = self._parts(as_of)
        return self._current(self._scan(segments), segments).select(*self.schema.names)

    def by_group(self, df: DataFrame) -> GroupedData:
        """Group `df` by the bucket columns so that aggregates match the table's bucketing."""
        return self._hashed(df).groupBy(_HASH, *self.group)

    def with_previous(self, as_of: int, batch_df: DataFrame) -> DataFrame:
        """Add `PREVIOUS` to a batch, which must have one row per key and no nulls in `group`."""
        if not (segments := self._parts(as_of)):
            return batch_df.withColumn(PREVIOUS, F.lit(None).cast(self.schema))
        preimage = F.when(~F.col(_DELETED), F.struct(*self.schema.names))
        stored_df = self._scan(segments).select(
            _HASH, *self.key, _VERSION, preimage.alias(PREVIOUS)
        )
        key_suffix = self.key[len(self.group) :]
        return self._newest(
            self._buckets().join(self._hashed(batch_df), stored_df, "left", key_suffix),
            segments,
        )

    def rows_of(
        self, as_of: int, batch_df: DataFrame, with_deleted: bool = False
    ) -> DataFrame:
        """Return the current rows for the groups present in `batch_df`.

        If `with_deleted` is set, include tombstones for keys deleted since the last snapshot.
        """
        segments = self._parts(as_of)
        groups_df = self._hashed(batch_df).select(_HASH, *self.group)
        if _HASH not in batch_df.columns:
            # The batch is not bucketed yet, so deduplicate to keep hot keys from skewing the shuffle.
            groups_df = groups_df.distinct()
        matched_df = self._buckets().semi_join(self._scan(segments), groups_df)
        df = (
            self._newest(matched_df, segments)
            if with_deleted
            else self._current(matched_df, segments)
        )
        return df.select(*self.schema.names)

    def changes(self, version: int) -> DataFrame:
        """Read the rows of one upsert, including tombstones and `PREVIOUS` if it was written.

        The hash column and bucketing are preserved, so joining to the table needs no shuffle.
        """
        schema = StructType(
            [*self.schema, *make_fields(**{PREVIOUS: self.schema, _HASH: LONG})]
        )
        return self._buckets().read(
            self.spark, self.path, [str(_Segment(version, _CHANGES))], schema
        )

    def upsert(
        self, version: Version, df: DataFrame, delete_where: Column | bool = False
    ) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `delete_where` are deleted."""
        # This version may still be retried, so only compact up to the previous one.
        prior_segments = self._parts(version.number - 1)
        if len(prior_segments) > self.compact_after:
            prior_version = Version(**self._commit_of(prior_segments[-1])["version"])
            self.replace(
                prior_version, self._current(self._scan(prior_segments), prior_segments)
            )
        self._write(version, _CHANGES, df, F.lit(delete_where))

    def replace(self, version: Version, df: DataFrame) -> None:
        """Replace the table contents with `df` by writing a snapshot."""
        self._write(version, _SNAPSHOT, df, F.lit(False))

    def obsolete_folders(self, keep_versions: int = 3) -> list[str]:
        """List directories not needed by the last `keep_versions` versions. Nothing is deleted."""
        retained = self._parts(self.last_version().number - keep_versions + 1)
        return [
            f"{self.path}/{segment}"
            for segment in self._listing()
            if retained and segment < retained[0]
        ]

    def _write(
        self, version: Version, kind: str, df: DataFrame, is_deleted: Column
    ) -> None:
        data_cols = (
            [*self.schema.names, PREVIOUS]
            if PREVIOUS in df.columns
            else self.schema.names
        )
        metadata_cols = [
            F.lit(version.number).cast(LONG).alias(_VERSION),
            is_deleted.alias(_DELETED),
        ]
        segment_path = f"{self.path}/{_Segment(version.number, kind)}"
        bucket_spec = self._buckets()
        bucket_spec.write(
            self._hashed(df).select(*data_cols, _HASH, *metadata_cols), segment_path
        )
        commit = {"version": version._asdict(), "buckets": bucket_spec.count}
        write_state_file(self.spark, f"{segment_path}/{_COMMIT}", commit)

    def _buckets(self) -> BucketSpec:
        if self._bucket_count is None:
            commit = self._last_commit()
            self._bucket_count = (
                commit["buckets"] if commit else default_bucket_count(self.spark)
            )
        return BucketSpec([_HASH, *self.group], self._bucket_count)

    def _hashed(self, df: DataFrame) -> DataFrame:
        has_hash = _HASH in df.columns
        return (
            df if has_hash else df.withColumn(_HASH, key_hash(self.schema, self.group))
        )

    def _last_commit(self) -> dict | None:
        return next(filter(None, map(self._commit_of, reversed(self._listing()))), None)

    def _commit_of(self, segment: _Segment) -> dict | None:
        return read_state_file(self.spark, f"{self.path}/{segment}/{_COMMIT}")

    def _parts(self, as_of: int | None) -> list[_Segment]:
        """Return a version's committed segments: its latest snapshot, then any later changes."""
        segments = []
        for segment in reversed(self._listing()):
            in_range = as_of is None or segment.version <= as_of
            if in_range and self._commit_of(segment):
                segments.insert(0, segment)
                if segment.kind == _SNAPSHOT:
                    break
        return segments

    def _listing(self) -> list[_Segment]:
        return sorted(
            _Segment(int(version), kind)
            for kind in (_CHANGES, _SNAPSHOT)
            for version in list_partition_values(self.spark, self.path, kind)
        )

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        storage_schema = StructType([*self.schema, *_METADATA_FIELDS])
        if not segments:
            return create_empty_df(self.spark, storage_schema)
        return self._buckets().read(
            self.spark, self.path, list(map(str, segments)), storage_schema
        )

    def _newest(self, df: DataFrame, segments: list[_Segment]) -> DataFrame:
        if len(segments) < 2:
            return df.drop(_VERSION)
        version_window = Window.partitionBy(_HASH, *self.key).orderBy(F.desc(_VERSION))
        ranked_df = df.withColumn(_VERSION, F.row_number().over(version_window))
        return ranked_df.where(F.col(_VERSION) == 1).drop(_VERSION)

    def _current(self, df: DataFrame, segments: list[_Segment]) -> DataFrame:
        return self._newest(df, segments).where(~F.col(_DELETED)).drop(_DELETED)
