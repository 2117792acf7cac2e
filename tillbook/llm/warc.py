"""Write and read deterministic, sharded WARC archives.

Pages are range-partitioned by ``page_id`` using an exact running total of their sizes rather than
sampling. One task writes each range in order, with one gzip member per record, and rolls over to
a new file before exceeding the size limit. The same pages and settings therefore produce the same
file names and bytes, regardless of input partitioning.

Each file is written under a temporary name unique to the attempt and renamed once complete. A
retried task produces identical bytes, so it can safely overwrite the file. The manifest is
committed last, and readers open only the files it lists. Tasks access the folder through Arrow
filesystems: local, HDFS, S3, GCS or Azure.
"""

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.files import HadoopFiles, literal_path
from tillbook.llm.rows import deduplicate_by_key, text_or_empty
from tillbook.llm.warc_records import (
    CorruptArchiveError,
    Page,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tillbook.operators.frames import scatter, union_all
from tillbook.operators.joins import join_aggregate
from tillbook.operators.ranges import RangeWindow
from tillbook.workspace import short_lived_scratch, stage

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "pages": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class ArchiveLayout(NamedTuple):
    """Settings that, together with the pages, fully determine an archive's bytes.

    ``shard_bytes`` is the target shard size. It is increased if needed to stay within
    ``max_shards``, which caps the list of shard boundaries sent to tasks. ``file_bytes`` limits a
    file's compressed size; only a file with a single page record can exceed it. Payloads smaller
    than ``revisit_bytes`` are never deduplicated. Every record is dated ``captured_at``, since
    pages have no timestamp and the current time would be nondeterministic.
    """

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    shard_bytes: int = 16 << 20
    max_shards: int = 100_000
    file_bytes: int = 256 << 20
    revisit_bytes: int = 100
    compression_level: int = 4


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in ``folder`` and return the manifest.

    Among pages with identical payloads, the one with the smallest id becomes the response record
    and the rest become revisit records. Null html becomes an empty payload and a missing URL
    becomes ``about:blank``. Spaces, control characters and non-ASCII characters in URLs are
    percent-encoded. Rows with a null id are dropped, and the rest are deduplicated by id. Empty
    input produces an empty manifest. An existing archive stays in place until the new one is
    complete, and is then retained alongside it.
    """
    spark = pages.sparkSession
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    pages = deduplicate_by_key(pages, "page_id", "payload", "url")

    def write(path: str) -> None:
        folder_uri = HadoopFiles(spark).make_folder(path)
        with short_lived_scratch():
            manifest = _shard_pages(pages, layout).mapInArrow(
                lambda batches: _write_shards(batches, folder_uri, layout),
                from_arrow_schema(_MANIFEST_SCHEMA),
            )
            manifest.write.json(f"{path}/{MANIFEST}")

    HadoopFiles(spark).publish(folder, write)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive, with their id ranges, sizes and digests."""
    if not HadoopFiles(spark).exists(f"{folder}/{MANIFEST}/_SUCCESS"):
        raise CorruptArchiveError(f"{folder} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        literal_path(f"{folder}/{MANIFEST}")
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream and validate an archive, returning one row per page with the :class:`Page` fields."""
    manifest = scatter(read_manifest(spark, folder), "file")
    folder_uri = HadoopFiles(spark).make_folder(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_entry in batch.to_pylist():
                yield from _to_record_batches(_read_file(folder_uri, manifest_entry))

    return manifest.mapInArrow(read_partition, from_arrow_schema(_PAGES_SCHEMA))


def _shard_pages(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Partition pages into sorted shards, with a ``refers_to`` marker row before each revisit.

    The markers are unioned and sorted with the pages, not joined, so payloads are shuffled once.
    """
    size = F.length("payload").cast("long")
    digest = F.unhex(F.sha2("payload", 256))
    page_metadata = stage(
        pages.select("page_id", size.alias("size"), digest.alias("digest"))
    )
    boundaries = _compute_shard_boundaries(page_metadata, layout)[1:]

    @F.arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, page_ids.to_numpy(), "right").astype(np.int32)
        )

    revisit_markers = _find_revisits(
        page_metadata.where(F.col("size") >= layout.revisit_bytes)
    )
    sharded = union_all([pages, revisit_markers]).withColumn(
        "shard", assign_shard("page_id")
    )
    return sharded.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
        "page_id", F.col("refers_to").asc_nulls_last()
    )


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    payloads = page_metadata.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    joined = join_aggregate(
        page_metadata, payloads.where(F.col("copies") > 1), "digest"
    )
    return joined.where(F.col("page_id") != F.col("refers_to")).select(
        "page_id", "refers_to"
    )


def _compute_shard_boundaries(
    page_metadata: DataFrame, layout: ArchiveLayout
) -> np.ndarray:
    """Return the first page id of each shard, in ascending order."""
    weights = page_metadata.select(
        "page_id", (F.col("size") + _HEADER_BYTES).alias("weight")
    )
    total_bytes = weights.agg(F.sum("weight")).first()[0] or 0
    shard_bytes = max(layout.shard_bytes, math.ceil(total_bytes / layout.max_shards))
    window = RangeWindow(["page_id"])
    running_totals = window.running_sums(
        window.split(weights), {"through": F.col("weight")}
    )
    shard_starts = running_totals.groupBy(
        F.expr(f"(through - weight) div {shard_bytes}")
    ).agg(F.min("page_id"))
    return np.sort(np.array([row[1] for row in shard_starts.collect()], np.int64))


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder_uri: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    date = layout.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(record: bytes) -> bytes:
        return zlib.compress(record, layout.compression_level, _GZIP_WBITS)

    def build_gzip_members(rows: Iterable[dict]) -> Iterator[tuple[int, bytes]]:
        for page_id, group in groupby(rows, itemgetter("page_id")):
            *revisit_markers, page = group
            refers_to = revisit_markers[0]["refers_to"] if revisit_markers else None
            record = build_page_record(
                page_id, page["url"], page["payload"], refers_to, date
            )
            yield page_id, compress(record)

    def assign_files(
        shard: int, rows: Iterable[dict]
    ) -> Iterator[tuple[str, int | None, bytes]]:
        """Yield a shard's (file name, page id, gzip member) tuples; the id is None for warcinfo."""
        file_index, remaining_bytes = 0, 0
        for page_id, member in build_gzip_members(rows):
            if len(member) > remaining_bytes:
                name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
                warcinfo = compress(build_warcinfo_record(name, date))
                file_index = file_index + 1
                remaining_bytes = layout.file_bytes - len(warcinfo)
                yield name, None, warcinfo
            remaining_bytes -= len(member)
            yield name, page_id, member

    partition_rows = (row for batch in batches for row in batch.to_pylist())
    for shard, rows in groupby(partition_rows, itemgetter("shard")):
        for name, members in groupby(assign_files(shard, rows), itemgetter(0)):
            yield pa.RecordBatch.from_pylist(
                [_write_file(folder_uri, name, members)], _MANIFEST_SCHEMA
            )


def _write_file(
    folder_uri: str, name: str, members: Iterable[tuple[str, int | None, bytes]]
) -> dict:
    fs, folder = _locate(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    manifest_entry = {"file": name, "pages": 0, "bytes": 0}
    digest = hashlib.sha256()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for _, page_id, member in members:
            stream.write(member)
            digest.update(member)
            manifest_entry["bytes"] += len(member)
            if page_id is not None:
                manifest_entry.setdefault("first_page_id", page_id)
                manifest_entry.update(
                    last_page_id=page_id, pages=manifest_entry["pages"] + 1
                )
    fs.move(temp_path, f"{folder}/{name}")
    return manifest_entry | {"sha256": digest.hexdigest()}


class _HashingReader:
    """A stream wrapper that computes the SHA-256 digest of the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.digest.update(content)
        return content


def _read_file(folder_uri: str, manifest_entry: dict) -> Iterator[Page]:
    fs, folder = _locate(folder_uri)
    path = f"{folder}/{manifest_entry['file']}"
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        reader = _HashingReader(stream)
        try:
            yield from read_pages(gzip.GzipFile(fileobj=reader, mode="rb"))
        except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise CorruptArchiveError(f"{path} cannot be unpacked: {exc}") from exc
    if reader.digest.hexdigest() != manifest_entry["sha256"]:
        raise CorruptArchiveError(f"{path} is not the file that the manifest lists")


def _to_record_batches(pages: Iterator[Page]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for page in pages:
        buffer.append(page._asdict())
        buffered_bytes += _HEADER_BYTES + len(page.payload or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _PAGES_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PAGES_SCHEMA)
