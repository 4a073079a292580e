"""An append-only, merge-on-read Parquet table. Updates are atomic, and their cost scales with the size of the change."""

import logging
import re
import uuid
from collections.abc import Callable
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cellfade.operators.scopes import in_list_predicate
from cellfade.operators.skew import exceeds_row_count, skew_aware_join
from cellfade.schema import SOURCE_FILE
from cellfade.settings import MAX_BROADCAST_ROWS
from cellfade.sources import filesystem
from cellfade.sources.tables import empty_table

_log = logging.getLogger(__name__)

REMOVED = "removed"
_BATCH = "_batch"
_WRITE_FOLDER = re.compile(r"/(?P<kind>batch|bundle|snapshot)-(?P<batch>\d+)-\w+\Z")
# Parquet stores min/max statistics per page, so a scan can skip the pages that its filter rules out.
_SORTED_PAGE_ROWS = 200

RowFilter = Callable[[DataFrame], DataFrame]


class _WriteKind(IntEnum):
    """The scope of a write: one batch, all batches since the previous bundle or snapshot, or the whole table."""

    BATCH = 0
    BUNDLE = 1
    SNAPSHOT = 2


class _Write(NamedTuple):
    batch: int
    kind: _WriteKind
    added: str | None
    removed: str | None


class StoredTable:
    """A directory of numbered batches, each holding inserted rows and tombstones that delete earlier rows by key.

    Every write goes to a new subdirectory and is committed by Spark's ``_SUCCESS`` marker. Partial writes are therefore
    invisible, and a replayed batch, such as after a stream restart, is skipped. Files are never deleted: after
    ``compact`` the older subdirectories are no longer read and can be expired. Concurrent writers are not supported.

    With ``sort_by``, each batch is range-partitioned and sorted to enable data skipping on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.sort_by = sort_by
        self._finished: dict[str, _Write] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted({write.batch for write in self._writes()})

    def batches_behind(self, source: "StoredTable") -> list[int]:
        """Return the batch IDs of the upstream ``source`` that this table has not processed yet."""
        latest_batch = max(self.batches(), default=-1)
        return [batch for batch in source.batches() if batch > latest_batch]

    def read(
        self, through: int | None = None, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of batch ``through``.

        ``narrow`` filters both rows and tombstones before any shuffle. It may reference the key columns and, for
        batches written by ``merge``, columns that are functionally dependent on the key.
        """
        writes = self._since_snapshot(through)
        df = self._scan([write.added for write in writes])
        if narrow:
            df = narrow(df)
        if (tombstones := self._removals(writes, narrow)) is not None:
            key_condition = " AND ".join(
                f"stored.{name} = removal.{name}" for name in self.key
            )
            is_superseded = F.expr(
                f"{key_condition} AND stored.{_BATCH} < removal.{_BATCH}"
            )
            df = self._join(
                df.alias("stored"),
                tombstones.alias("removal"),
                "left_anti",
                is_superseded,
            )
        return df.selectExpr(*self.schema.names)

    def added(self, batch: int) -> DataFrame:
        """Return the rows inserted by a batch."""
        return self._scan([write.added for write in self._writes_of(batch)]).drop(
            _BATCH
        )

    def removed_keys(self, batch: int) -> DataFrame:
        """Return the keys deleted by a batch."""
        return self._scan([write.removed for write in self._writes_of(batch)]).select(
            *self.key
        )

    def replaced(self, batch: int, narrow: RowFilter | None = None) -> DataFrame | None:
        """Return the previous rows for the keys a batch deleted, or None if it can't have replaced anything.

        ``narrow`` restricts the scan, as in ``read``.
        """
        if batch == self.batches()[0] or not any(
            write.removed for write in self._writes_of(batch)
        ):
            return None
        keys = self.removed_keys(batch)
        key_predicate = (
            in_list_predicate(keys, self.key[0])
            if self.sort_by[:1] == self.key[:1]
            else F.lit(True)
        )

        def filter_to_keys(df: DataFrame) -> DataFrame:
            return self._join(
                (narrow(df) if narrow else df).filter(key_predicate), keys, "left_semi"
            )

        return self.read(batch - 1, filter_to_keys)

    def changes(self, batch: int) -> DataFrame:
        """Return a batch's inserts and tombstones, distinguished by the ``removed`` flag."""
        return self._contents(self._writes_of(batch)).drop(_BATCH)

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Append rows and return the batch ID. As with every write, ``batch`` defaults to the next ID."""
        return self._write(df.withColumn(REMOVED, F.lit(False)), batch)

    def replace(self, keys: DataFrame, df: DataFrame, batch: int | None = None) -> int:
        """Delete all rows matching ``keys`` and insert ``df``, which need not cover every key."""
        tombstones = keys.select(*self.key, F.lit(True).alias(REMOVED))
        inserts = df.select(*self.schema.names, F.lit(False).alias(REMOVED))
        return self._write(
            inserts.unionByName(tombstones, allowMissingColumns=True), batch
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> int:
        """Insert or replace rows by key. Unless the table is sorted, ``df`` is evaluated only once."""
        changes = df.withColumn(REMOVED, F.explode(F.lit([False, True])))
        value_cols = [name for name in self.schema.names if name not in self.key]
        return self._write(
            changes.withColumns(
                {name: F.when(~F.col(REMOVED), F.col(name)) for name in value_cols}
            ),
            batch,
        )

    def merge(
        self, old_df: DataFrame, new_df: DataFrame, batch: int | None = None
    ) -> int:
        """Replace ``old_df``, a subset of a table with unique keys, with ``new_df``, writing only the changed rows."""
        columns = self.schema.names
        signed_df = new_df.select(*columns, F.lit(1).alias("sign")).unionByName(
            old_df.select(*columns, F.lit(-1).alias("sign"))
        )
        diff_df = (
            signed_df.groupBy(columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        return self._write(diff_df.withColumn(REMOVED, F.col("sign") < 0), batch)

    def replace_all(self, df: DataFrame, batch: int | None = None) -> int:
        """Overwrite the table by writing ``df`` as a snapshot."""
        return self._write(
            df.withColumn(REMOVED, F.lit(False)), batch, _WriteKind.SNAPSHOT
        )

    def tidy(self, compaction_threshold: int) -> None:
        """Compact incrementally to limit the number of subdirectories that a read scans.

        Every ``compaction_threshold`` batches are combined into one bundle, which rewrites only those batches. The
        whole table is rewritten only once that many bundles have accumulated.
        """
        writes = self._since_snapshot()
        uncompacted = [write for write in writes if write.kind is _WriteKind.BATCH]
        if len(uncompacted) < compaction_threshold:
            return
        if len(writes) - len(uncompacted) < compaction_threshold:
            self._write(
                self._contents(uncompacted), uncompacted[-1].batch, _WriteKind.BUNDLE
            )
        else:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot, so that reads no longer scan the earlier batches."""
        if batches := self.batches():
            self.replace_all(self.read(), batches[-1])

    def _join(
        self, df: DataFrame, keys: DataFrame, how: str, condition: Column | None = None
    ) -> DataFrame:
        return df.join(keys, list(self.key) if condition is None else condition, how)

    def _write(
        self, changes: DataFrame, batch: int | None, kind: _WriteKind = _WriteKind.BATCH
    ) -> int:
        writes = self._writes()
        if batch is None:
            batch = writes[-1].batch + 1 if writes else 0
        if any((write.batch, write.kind) == (batch, kind) for write in writes):
            _log.info("Batch %d of %s is stored already", batch, self.location)
            return batch
        write_dir = (
            f"{self.location}/{kind.name.lower()}-{batch:08}-{uuid.uuid4().hex[:12]}"
        )
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        df = changes.selectExpr(
            *cast_exprs,
            _BATCH if kind is _WriteKind.BUNDLE else f"bigint({batch}) AS {_BATCH}",
            REMOVED,
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.sort_by:
            # Salt with the input partition ID so that rows with equal sort keys can be split across partitions.
            partitioned_df = df.withColumn(
                "_task", F.spark_partition_id()
            ).repartitionByRange(*self.sort_by, "_task")
            df = partitioned_df.drop("_task").sortWithinPartitions(
                REMOVED, *self.sort_by
            )
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        df.write.options(**options).partitionBy(REMOVED).parquet(write_dir)
        _log.info("Stored %s", write_dir)
        return batch

    def _writes(self) -> list[_Write]:
        """Return the committed writes in order. They are immutable, so each subdirectory is cached once committed."""
        write_dirs = filesystem.children(self.spark, self.location)
        for write_dir in set(write_dirs) - set(self._finished):
            match = _WRITE_FOLDER.search(write_dir)
            if match and f"{write_dir}/_SUCCESS" in (
                entries := filesystem.children(self.spark, write_dir)
            ):
                partition_dirs = (
                    f"{write_dir}/{REMOVED}={flag}" for flag in ("false", "true")
                )
                added, removed = (
                    path if path in entries else None for path in partition_dirs
                )
                self._finished[write_dir] = _Write(
                    int(match["batch"]),
                    _WriteKind[match["kind"].upper()],
                    added,
                    removed,
                )
        writes = (
            self._finished[write_dir]
            for write_dir in write_dirs
            if write_dir in self._finished
        )
        return sorted(writes, key=lambda write: (write.batch, write.kind))

    def _since_snapshot(self, through: int | None = None) -> list[_Write]:
        writes = [
            write
            for write in self._writes()
            if through is None or write.batch <= through
        ]
        writes = writes[
            max(
                (
                    i
                    for i, write in enumerate(writes)
                    if write.kind is _WriteKind.SNAPSHOT
                ),
                default=0,
            ) :
        ]
        last_bundled_batch = max(
            (write.batch for write in writes if write.kind is _WriteKind.BUNDLE),
            default=-1,
        )
        return [
            write
            for write in writes
            if write.kind is not _WriteKind.BATCH or write.batch > last_bundled_batch
        ]

    def _removals(
        self, writes: list[_Write], narrow: RowFilter | None = None
    ) -> DataFrame | None:
        """Return the tombstones, if any. The first write has no earlier rows to delete, unless it is a bundle."""
        candidate_writes = (
            write
            for i, write in enumerate(writes)
            if i or write.kind is _WriteKind.BUNDLE
        )
        tombstone_dirs = [write.removed for write in candidate_writes if write.removed]
        if not tombstone_dirs:
            return None
        tombstones = self._scan(tombstone_dirs)
        return (narrow(tombstones) if narrow else tombstones).select(*self.key, _BATCH)

    def _writes_of(self, batch: int) -> list[_Write]:
        return [
            write
            for write in self._writes()
            if write.batch == batch and write.kind is _WriteKind.BATCH
        ]

    def _contents(self, writes: list[_Write]) -> DataFrame:
        inserts = self._scan([write.added for write in writes]).withColumn(
            REMOVED, F.lit(False)
        )
        return inserts.union(
            self._scan([write.removed for write in writes]).withColumn(
                REMOVED, F.lit(True)
            )
        )

    def _scan(self, directories: list[str | None]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH, LongType())])
        paths = [
            filesystem.escape_glob(directory) for directory in directories if directory
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )


class FileKeyedTable(StoredTable):
    """A stored table keyed by ``source_file``. The key can be skewed, as one file may hold a large share of the rows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        sort_by: tuple[str, ...] = (),
    ):
        super().__init__(spark, location, schema, (SOURCE_FILE,), sort_by)

    def is_costly_to_read(self) -> bool:
        """Return whether the tombstones since the last compaction exceed the broadcast limit, forcing reads to shuffle."""
        tombstones = self._removals(self._since_snapshot())
        return tombstones is not None and exceeds_row_count(
            tombstones, MAX_BROADCAST_ROWS.of(self.spark)
        )

    def _join(
        self, df: DataFrame, keys: DataFrame, how: str, condition: Column | None = None
    ) -> DataFrame:
        return skew_aware_join(df, keys, self.key, how, condition)

    def _removals(
        self, writes: list[_Write], narrow: RowFilter | None = None
    ) -> DataFrame | None:
        """Return the tombstones unfiltered, as there is only one per file. This lets ``narrow`` use any column."""
        return super()._removals(writes)
