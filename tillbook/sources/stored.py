"""Parquet tables that are updated incrementally, one batch at a time.

Each batch is written once to its own numbered folder and is committed only when its marker file
exists. A job that fails mid-write therefore leaves the previous state readable, and a replayed
batch is skipped. Concurrent writes to a table are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.files import HadoopFiles, parquet_writer, read_parquet
from tillbook.operators.frames import union_all
from tillbook.operators.joins import join_null_safe, get_distinct_keys
from tillbook.operators.top import top_n_per_group

_WRITE, _PART = "_write", "_part"
_MAX_PARTS = 1 << 16


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._files = HadoopFiles(spark)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        writer = parquet_writer(df).partitionBy(*partition_by)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        self._files.publish(folder, writer.parquet)

    def _read(self, folders: Sequence[str], *extra_fields: StructField) -> DataFrame:
        return read_parquet(
            self._spark, StructType([*self.schema, *extra_fields]), *folders
        )


class _BatchTable(_StoredTable):
    _MARKER = "_SUCCESS"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = self._files.glob(self.path, f"batch_*/{self._MARKER}")
        return sorted(
            int(marker.split("/")[-2].partition("_")[2]) for marker in markers
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch_{batch}"


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch: int) -> None:
        """Append the rows, unless this batch is already committed."""
        folder = self._folder(batch)
        if not self._files.exists(f"{folder}/{self._MARKER}"):
            self._write(self._typed(df), folder)

    def read(self) -> DataFrame:
        return self._read([self._folder(batch) for batch in self.batches()])


class UpsertTable(_StoredTable):
    """A merge-on-read table with one row per key, taken from the highest batch ID.

    Writes are numbered from 1 and compacted in tiers: every ``compact_after``-th write merges the
    writes since the previous compaction, and the same rule applies at each higher tier. Folders
    read, write amplification and marker checks are therefore all logarithmic in the write count.

    ``part`` is an integer partitioning expression that must never change for a key, such as its
    hash or date. Large compactions are partitioned by it into folders of about ``rows_per_part``
    rows, so a lookup scans only the partitions of the requested keys.
    """

    _MARKER = "_batch.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        part: Column | None = None,
        compact_after: int = 8,
        rows_per_part: int = 1_000_000,
    ):
        if compact_after < 2:
            raise ValueError("compact_after must be at least 2")
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._part = part
        self._compact_after = compact_after
        self._rows_per_part = rows_per_part

    def last_batch(self) -> int | None:
        n_writes = self._count_writes()
        return self._batch_of(n_writes) if n_writes else None

    def next_batch(self) -> int:
        last_batch = self.last_batch()
        return 0 if last_batch is None else last_batch + 1

    def has_applied(self, batch: int) -> bool:
        """Return whether a batch is committed. Raise ``ValueError`` if its ID was skipped."""
        write_ids = range(1, self._count_writes() + 1)
        index = bisect_left(write_ids, batch, key=self._batch_of)
        if index < len(write_ids) and self._batch_of(write_ids[index]) != batch:
            raise ValueError(
                f"batch {batch} comes after batch {self.last_batch()} in {self.path}"
            )
        return index < len(write_ids)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df``, which must be unique by key, unless this batch is already committed."""
        if self.has_applied(batch):
            return
        write_id = self._count_writes() + 1
        df = self._typed(df).withColumn(_WRITE, _long_literal(write_id))
        folder = self._folder(write_id)
        n_partitions = 1
        if to_compact := [
            w for w in self._live(write_id - 1) if w not in self._live(write_id)
        ]:
            prev_df = self._versions(to_compact)
            df = self._latest(prev_df.unionByName(df))
            n_partitions = self._parts_for(prev_df)
        if n_partitions > 1:
            partitioned_df = df.withColumn(
                _PART, F.pmod(self._part, F.lit(n_partitions))
            )
            self._write(partitioned_df.hint("rebalance", _PART), folder, _PART)
        else:
            self._write(df, folder)
        marker = json.dumps({"batch": batch, "parts": n_partitions})
        self._files.write_text(f"{folder}/{self._MARKER}", marker)

    def read(self, among: Column | str = "true") -> DataFrame:
        """Return the latest row for each key that satisfies the ``among`` predicate.

        Avoids sorting the oldest write, which is usually by far the largest.
        """
        live_ids = self._live(self._count_writes())
        base_df, delta_df = (
            self._versions(ids).filter(among) for ids in (live_ids[:1], live_ids[1:])
        )
        if len(live_ids) <= 1:
            return base_df.drop(_WRITE)
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(self._latest(delta_df)).drop(_WRITE)

    def lookup(self, keys_df: DataFrame, among: Column | str = "true") -> DataFrame:
        """Filter by the ``among`` predicate, then return the latest rows matching ``keys_df``.

        ``keys_df`` should be materialized and contain some or all key columns, plus any that
        ``part`` references. The predicate is pushed down to the scan, where it can skip files.
        """
        join_keys = [name for name in self.key if name in keys_df.columns]
        versions_df = self._versions(self._live(self._count_writes()), keys_df).filter(
            among
        )
        matched_df = join_null_safe(
            versions_df, get_distinct_keys(keys_df, *join_keys), join_keys, "left_semi"
        )
        return self._latest(matched_df).drop(_WRITE)

    def _folder(self, write_id: int) -> str:
        return f"{self.path}/write_{write_id}"

    def _marker(self, write_id: int) -> dict[str, int]:
        return json.loads(
            self._files.read_text(f"{self._folder(write_id)}/{self._MARKER}")
        )

    def _batch_of(self, write_id: int) -> int:
        return self._marker(write_id)["batch"]

    def _count_writes(self) -> int:
        def is_missing(write_id: int) -> bool:
            return not self._files.exists(f"{self._folder(write_id)}/{self._MARKER}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _live(self, write_id: int) -> list[int]:
        """Return the IDs of writes not superseded by compaction as of ``write_id``, ascending."""
        live_ids, span = [], 1
        while write_id:
            while write_id % (span * self._compact_after) == 0:
                span *= self._compact_after
            live_ids.append(write_id)
            write_id -= span
        return live_ids[::-1]

    def _parts_for(self, df: DataFrame) -> int:
        """Return a power-of-two partition count, so finer partitions map to coarser by modulo."""
        if self._part is None:
            return 1
        return min(1 << (df.count() // self._rows_per_part).bit_length(), _MAX_PARTS)

    def _versions(
        self, write_ids: Sequence[int], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the row versions in the given writes, pruning partitions by ``keys_df`` if set."""
        partition_counts = {
            self._folder(w): self._marker(w)["parts"] for w in write_ids
        }
        max_partitions = max(partition_counts.values(), default=1)
        partition_ids: Collection[int] = range(max_partitions)
        if keys_df is not None and max_partitions > 1:
            partitions_df = keys_df.select(
                F.pmod(self._part, F.lit(max_partitions))
            ).distinct()
            partition_ids = [part_id for (part_id,) in partitions_df.collect()]
        folders = []
        for folder, count in partition_counts.items():
            subfolders = sorted(
                {f"{folder}/{_PART}={part_id % count}" for part_id in partition_ids}
            )
            folders += filter(self._files.exists, subfolders) if count > 1 else [folder]
        return self._read(folders, StructField(_WRITE, LongType())).drop(_PART)

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, 1, self.key, [F.desc(_WRITE)]).select(
            *self.schema.names, _WRITE
        )


class PartitionedTable(_BatchTable):
    """A table partitioned by a low-cardinality column, such as month, with partition overwrites.

    With ``gather``, rows are shuffled before writing so that a small partition gets one file.
    Otherwise, each task writes one file per partition, which suits large tables with wide rows.
    """

    _MARKER = "_replaced.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str,
        gather: bool = True,
    ):
        super().__init__(spark, path, schema)
        self.column = partition_col
        self._gather = gather

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``df``, cast to strings."""
        values_df = df.select(F.col(self.column).cast("string")).distinct()
        return {value for (value,) in values_df.collect()}

    def replace(
        self, df: DataFrame, partitions: Collection[str | None] | None = None
    ) -> None:
        """Atomically overwrite the given partitions with the matching rows of ``df``.

        A listed partition with no matching rows becomes empty; unlisted ones are not rewritten.
        If ``partitions`` is ``None``, the whole table is overwritten.
        """
        if partitions is not None:
            if not partitions:
                return
            df = df.filter(self._is_in(partitions))
            partitions = list(partitions)
        df = self._typed(df)
        folder = self._folder(self.next_batch())
        if self._gather:
            # Rebalancing gives a small partition one file and still splits a large one.
            df = df.hint("rebalance", self.column)
        self._write(df, folder, self.column)
        self._files.write_text(f"{folder}/{self._MARKER}", json.dumps(partitions))

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all), unaffected by later writes."""
        batch_dfs, superseded = [], set()
        for folder in map(self._folder, reversed(self.batches())):
            replaced = json.loads(self._files.read_text(f"{folder}/{self._MARKER}"))
            if replaced is None or not superseded.issuperset(replaced):
                batch_dfs.append(self._read([folder]).filter(~self._is_in(superseded)))
            if replaced is None:
                break
            superseded.update(replaced)
        df = union_all(batch_dfs or [self._read([])]).select(*self.schema.names)
        return df if partitions is None else df.filter(self._is_in(partitions))

    def _is_in(self, partitions: Collection[str | None]) -> Column:
        value = F.col(self.column).cast("string")
        non_null_values = [
            partition for partition in partitions if partition is not None
        ]
        return F.when(value.isNull(), None in partitions).otherwise(
            value.isin(non_null_values)
        )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
