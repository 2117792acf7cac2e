import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_df,
    prose,
    run_corpus_sql,
)
from tillbook.llm.queries import warc_round_trip
from tillbook.llm.warc import ArchiveLayout, read_archive, write_archive
from tillbook.llm.warc_records import CorruptArchiveError, build_page_record, read_pages
from tillbook.statements import load_statement

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILES = ArchiveLayout(shard_bytes=20_000, file_bytes=4000)

DUPLICATE_TEXT = prose(0, 50)
HTML = dict(
    enumerate(
        [
            *(DUPLICATE_TEXT if i % 3 == 0 else prose(i, 150) for i in range(60)),
            *EDGE_CASE_TEXTS,
            *2 * ["é" * 50, "x" * 99],
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
            prose(1, 100_000),
        ],
        -6,
    )
)


@pytest.fixture
def pages(spark):
    urls = {1: None, 2: "https://example.org/a b\r\nWARC-Type: é"}
    rows = [
        (i, urls.get(i, f"https://example.org/{i}?q=%20"), html)
        for i, html in HTML.items()
    ]
    df = create_df(spark, [*rows, *rows[:9], (None, None, "no id")], PAGES_SCHEMA)
    return df.withColumns(dict.fromkeys(["payload", "shard", "refers_to"], F.lit("x")))


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in Path(archive_dir).glob("*.warc.gz")
    }


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, pages, tmp_path, as_on_a_cluster
):
    archive_dir = str(tmp_path / "odd [name] 100%")
    write_archive(pages, archive_dir, SMALL_FILES)
    records = index_by_id(read_archive(spark, archive_dir))
    first_id_by_payload = {}
    assert records.keys() == HTML.keys()
    for page_id, html in HTML.items():
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = first_id != page_id and len(payload) >= 100
        assert records[page_id][2:] == (
            "revisit" if is_revisit else "response",
            first_id if is_revisit else None,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            None if is_revisit else payload,
        )
    assert [records[page_id].url for page_id in (1, 2, 3)] == [
        "about:blank",
        "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
        "https://example.org/3?q=%20",
    ]


def test_files_are_ordered_rolled_over_listed_in_manifest_and_deterministic(
    pages, folder
):
    manifest = write_archive(pages, folder, SMALL_FILES).orderBy("file").collect()
    files = read_archives(folder)
    assert (
        len({name.split("-")[1] for name in files}) > 2
        and "pages-000000-00001.warc.gz" in files
    )
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in sorted(files.items())
    ]
    assert all(
        row.bytes <= SMALL_FILES.file_bytes or row.pages == 1 for row in manifest
    )
    id_ranges = [range(row.first_page_id, row.last_page_id + 1) for row in manifest]
    assert [page_id for ids in id_ranges for page_id in ids] == list(HTML)
    assert not list(Path(folder).glob(".*.open"))

    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(files[manifest[0].file]).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo"
    )
    assert gzip.decompress(decompressor.unused_data).startswith(
        b"WARC/1.1\r\nWARC-Type: response"
    )

    write_archive(
        pages.repartition(5).sortWithinPartitions(F.desc("page_id")),
        folder,
        SMALL_FILES,
    )
    assert read_archives(folder) == files


def test_read_archive_uses_manifest_to_select_and_verify_files(spark, pages, folder):
    with pytest.raises(CorruptArchiveError, match="no finished archive"):
        read_archive(spark, folder)
    write_archive(pages, folder, SMALL_FILES._replace(max_shards=1))
    (first_file, content), (second_file, _), *_ = sorted(read_archives(folder).items())
    assert {name.split("-")[1] for name in read_archives(folder)} == {"000000"}

    # Simulate orphaned files left by a failed task.
    Path(folder, f".{first_file}.lost.open").write_bytes(content[:50])
    Path(folder, "pages-999999-00000.warc.gz").write_bytes(content)
    assert index_by_id(read_archive(spark, folder)).keys() == HTML.keys()

    Path(folder, second_file).write_bytes(content)
    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_archive(spark, folder).collect()


def test_rejects_corrupt_records():
    record = build_page_record(
        1, "https://example.org/", b"payload", None, "1970-01-01T00:00:00Z"
    )
    # Deliberately corrupt the record: alter the payload, truncate it, or prepend junk.
    for corrupted in (
        record.replace(b"payload", b"paylord"),
        record[:-6],
        b"junk" + record,
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_pages(io.BytesIO(corrupted)))


def test_handles_empty_input(spark, folder):
    assert write_archive(create_df(spark, [], PAGES_SCHEMA), folder).count() == 0
    assert read_archive(spark, folder).count() == 0


def test_round_trip_query_matches_reference_sql(spark, small_source):
    expected = run_corpus_sql(load_statement("warc_round_trip"), small_source)
    assert_same_rows(warc_round_trip(spark, small_source), expected)
