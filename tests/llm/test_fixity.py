"""Tests for WARC I/O and fixity audits, using synthetic pages and deliberately corrupted files."""

import base64
import gzip
import hashlib
from itertools import accumulate

import pytest

from tests.building import timestamp_at, make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import generate_text, with_extra_columns
from tickfold.llm.fixity import audit_replicas, build_forest
from tickfold.llm.warc import scan_extents, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, body=None):
    block = (body or generate_text(100, record_id)).encode()
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def flip_bit(data):
    return data[:-40] + bytes([data[-40] ^ 1]) + data[-39:]


def write_replicas(root_dir, replicas):
    for replica, files in replicas.items():
        (root_dir / replica).mkdir()
        for name, records in files.items():
            (root_dir / replica / name).parent.mkdir(exist_ok=True)
            (root_dir / replica / name).write_bytes(b"".join(records))
    return {replica: str(root_dir / replica) for replica in replicas}


def test_write_warc_round_trips_pages(spark, tmp_path):
    long_html = "<p>é</p>" * 200_000
    rows = [
        (1, "http://a.invalid/x y\r\n", long_html),
        (None, None, None),
        *[(2, "b", "WARC/1.1")] * 2,
    ]
    output_dir = tmp_path / "é %20"
    files_df = write_warc(
        with_extra_columns(make_df(spark, PAGE_SCHEMA, rows), ["record"]),
        str(output_dir),
        timestamp_at(0),
    )
    content = b"".join(
        gzip.decompress((output_dir / row.file).read_bytes())
        for row in files_df.collect()
    )
    assert (
        f"Content-Length: {len(long_html.encode())}\r\n\r\n{long_html}\r\n\r\n".encode()
        in content
    )
    assert b"WARC-Date: 2024-03-06T09:30:00Z" in content

    expected_urls = ["http://a.invalid/x%20y%20%20", "about:blank", "b", "b"]
    assert_rows_equal(
        scan_extents(spark, str(output_dir)).select("url"), zip(expected_urls)
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_SCHEMA, rows), str(output_dir), timestamp_at(0))


@pytest.mark.parametrize(
    ("name", "store"), [("a.warc", bytes), ("b c/a.warc.gz", gzip.compress)]
)
def test_extents_cover_every_byte_once_regardless_of_split_size(
    spark, tmp_path, name, store
):
    records = [store(make_warc_record(i)) for i in range(12)]
    records[0], records[5], records[11] = (
        b"junk" + records[0][9:],
        flip_bit(records[5]),
        records[11][:-3],
    )
    replica_dir = write_replicas(tmp_path, {"only": {name: records}})["only"]
    record_ids = [None if i in (0, 5, 11) else f"<{i}>" for i in range(12)]
    offsets = accumulate(map(len, records), initial=0)
    expected = [
        (name, offset, len(record), hashlib.sha256(record).digest(), record_id, None)
        for record, offset, record_id in zip(records, offsets, record_ids)
    ]
    for split_bytes in (150, 10**6):
        assert_rows_equal(scan_extents(spark, replica_dir, split_bytes), expected)


def test_audit_locates_each_corruption_type_and_skips_intact_ranges(spark, tmp_path):
    intact = [make_warc_record(i) for i in range(300)]
    offsets = list(accumulate(map(len, intact), initial=0))
    corrupted = list(intact)
    tampered = list(intact)
    swapped = list(intact)
    corrupted[7] = flip_bit(intact[7])
    tampered[100] = make_warc_record(100, generate_text(100, 100).upper())
    swapped[200:202] = intact[201], intact[200]
    file_with_duplicates = {"b.warc": [make_warc_record("b")] * 2}
    replicas = {
        "first": {"a.warc": tampered, **file_with_duplicates},
        "second": {"a.warc": corrupted, **file_with_duplicates},
        "third": {"a.warc": swapped[:-1]},
    }
    forest = build_forest(spark, write_replicas(tmp_path, replicas), range_bytes=2000)
    expected = [
        ("first", "altered", "<100>", offsets[100], "second"),
        ("second", "unreadable", None, offsets[7], None),
        ("second", "missing", "<7>", offsets[7], "first"),
        ("third", "moved", "<201>", offsets[200], "first"),
        ("third", "moved", "<200>", offsets[200] + len(intact[201]), "first"),
        ("third", "missing", "<299>", offsets[299], "first"),
        ("third", "missing", "<b>", 0, "first"),
        ("third", "missing", "<b>", len(make_warc_record("b")), "first"),
    ]
    columns = ("replica", "finding", "record_id", "offset", "restore_from")
    assert_rows_equal(audit_replicas(forest).select(*columns), expected)
    assert forest.suspects().count() < 60 and forest.levels[-1].count() > 900


def test_identical_replicas_have_same_root_hash_and_no_findings(spark, tmp_path):
    files = {"a.warc": [make_warc_record(1), b"the same junk"]}
    forest = build_forest(
        spark, write_replicas(tmp_path, {"one": files, "other": files})
    )
    assert forest.roots()["one"] == forest.roots()["other"] is not None
    assert collect_rows(audit_replicas(forest)) == []


def test_replica_written_from_empty_table_is_missing_all_records(spark, tmp_path):
    assert write_warc(
        make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "empty"), timestamp_at(0)
    ).isEmpty()
    full_replica = write_replicas(tmp_path, {"full": {"a.warc": [make_warc_record(1)]}})
    findings_df = audit_replicas(
        build_forest(spark, {"empty": str(tmp_path / "empty"), **full_replica})
    )
    assert_rows_equal(
        findings_df.select("replica", "finding", "restore_from"),
        [("empty", "missing", "full")],
    )
