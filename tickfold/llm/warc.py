"""Write web pages to WARC files (ISO 28500) and index the byte ranges of existing WARC files.

Spark has no binary writer and cannot read part of a binary file, so tasks open the files through
Arrow's file systems: a shared mount, HDFS or an object store.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha2,
)

from tickfold.operators.frames import get_shuffle_partitions
from tickfold.storage.files import Location, materialize

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**13
_BUFFER_BYTES = 2**22

_EXTENT_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("digest", pa.binary()),
        ("record_id", pa.string()),
        ("url", pa.string()),
    ]
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    compression_level: int = 1,
) -> DataFrame:
    """Write `page_id`, `url` and `html` as resource records and return the files written.

    `output_dir` must not exist. Each non-empty partition becomes one file and each record one gzip
    member. Files are written under a temporary name and renamed once complete. Null HTML is written
    as an empty body, a null URL as `about:blank`, and spaces and control characters in a URL as
    `%20`. Rows are not deduplicated, other columns are ignored, and empty input produces an empty
    directory.
    """
    output_location = Location(pages_df.sparkSession, output_dir)
    if output_location.exists():
        raise FileExistsError(output_dir)
    output_location.make_folder()
    output_uri = output_location.uri()

    body = coalesce("html", lit("")).cast("binary")
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20")
    record_id_hash = md5(concat_ws(" ", "page_id", "url"))
    header = concat(
        lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        regexp_replace(record_id_hash, "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        lit(
            f">\r\nWARC-Date: {captured_at.astimezone(UTC):%FT%TZ}\r\nWARC-Target-URI: "
        ),
        url,
        lit("\r\nWARC-Block-Digest: sha256:"),
        sha2(body, 256),
        lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.length(body).cast("string"),
    )
    record = concat(header.cast("binary"), lit(_BLANK_LINE), body, lit(_BLANK_LINE))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (value.as_py() for batch in batches for value in batch["record"])
        if first_record := next(records, None):
            fs, root = FileSystem.from_uri(output_uri)
            temp_path = f"{root}/_{uuid.uuid4().hex}"
            file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as sink:
                for record_bytes in chain([first_record], records):
                    sink.write(
                        zlib.compress(record_bytes, compression_level, _GZIP_WBITS)
                    )
                size = sink.tell()
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({"file": [file_name], "size": [size]})

    files_df = pages_df.select(record.alias("record")).mapInArrow(
        write_partition, "file string, size long"
    )
    return materialize(files_df, "warc-files")


def scan_extents(
    spark: SparkSession, input_dir: str, split_bytes: int = 2**26
) -> DataFrame:
    """List the valid records and corrupt byte ranges of all `.warc` and `.warc.gz` files.

    Returns `file` (relative to `input_dir`), `offset`, `length`, the SHA-256 `digest` of the stored
    bytes, `record_id` and `url`. A record is valid if its gzip checksum, content length and block
    digest all match. Corrupt bytes up to the next valid record are reported as one row with a null
    `record_id`. Each input split covers about `split_bytes` of a file. Empty files produce no rows.
    """
    root_uri = Location(spark, input_dir).uri().rstrip("/")
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    files_df = spark.read.load(input_dir, "binaryFile", **options)
    split_starts = explode(sequence(lit(0), col("length"), lit(split_bytes))).alias(
        "start"
    )
    splits_df = files_df.select(
        col("_metadata.file_path").alias("uri"), "length", split_starts
    )

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            fs, path = FileSystem.from_uri(quote(uri, safe=punctuation))
            relative_path = path.removeprefix(FileSystem.from_uri(root_uri)[1]).lstrip(
                "/"
            )
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as source:
                reader = _WarcReader(source, size, is_compressed=path.endswith(".gz"))
                rows = [
                    (relative_path, *extent)
                    for extent in reader.extents(start, start + split_bytes)
                ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), _EXTENT_SCHEMA)

    schema = "file string, offset long, length long, digest binary, record_id string, url string"
    return splits_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        scan_splits, schema
    )


class _WarcReader:
    """Reader for one WARC file that resynchronises at the next valid record after corruption."""

    def __init__(self, source: BinaryIO, size: int, is_compressed: bool):
        self.source, self.size = source, size
        self.magic = _GZIP_MAGIC if is_compressed else _VERSION
        self.read_record = self._read_member if is_compressed else self._read_plain

    def extents(self, start: int, stop: int) -> Iterator[tuple]:
        """Yield the records that begin in `[start, stop)` and any corrupt ranges following them."""
        offset = start and self._next_record(start)
        while offset < self.size:
            if fields := self._fields_at(offset):
                if offset >= stop:
                    return
                end = self.source.tell()
            else:
                end = self._next_record(offset + 1)
            identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
            yield offset, end - offset, self._digest(offset, end), *identifiers
            offset = end

    def _next_record(self, start: int) -> int:
        for window_start in range(start, self.size, _READ_BYTES):
            self.source.seek(window_start)
            window = self.source.read(_READ_BYTES + len(self.magic) - 1)
            for match in re.finditer(re.escape(self.magic), window):
                if self._fields_at(window_start + match.start()):
                    return window_start + match.start()
        return self.size

    def _fields_at(self, start: int) -> dict[str, str]:
        """Return the header fields of the record at `start`, or an empty dict if it is invalid.

        For a valid record, the file position is left at the end of the record.
        """
        self.source.seek(start)
        record = self.read_record()
        header, _, remainder = record.partition(_BLANK_LINE)
        fields = _parse_header(header)
        block = remainder.removesuffix(_BLANK_LINE)
        is_complete = (
            len(remainder) - len(_BLANK_LINE) == len(block) == _content_length(fields)
        )
        has_valid_header = record.startswith(_VERSION) and "warc-record-id" in fields
        return (
            fields
            if is_complete and has_valid_header and _matches_digest(block, fields)
            else {}
        )

    def _read_member(self) -> bytes:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        try:
            while not decompressor.eof and (
                compressed := self.source.read(_READ_BYTES)
            ):
                chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            return b""
        self.source.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        return b"".join(chunks) if decompressor.eof else b""

    def _read_plain(self) -> bytes:
        start = self.source.tell()
        header = self.source.read(8 * _READ_BYTES).partition(_BLANK_LINE)[0]
        length = (
            len(header) + _content_length(_parse_header(header)) + 2 * len(_BLANK_LINE)
        )
        self.source.seek(start)
        return self.source.read(length) if start + length <= self.size else b""

    def _digest(self, start: int, end: int) -> bytes:
        hasher = hashlib.sha256()
        self.source.seek(start)
        for offset in range(start, end, _BUFFER_BYTES):
            hasher.update(self.source.read(min(_BUFFER_BYTES, end - offset)))
        return hasher.digest()


def _parse_header(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _content_length(fields: dict[str, str]) -> int:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else -1


def _matches_digest(block: bytes, fields: dict[str, str]) -> bool:
    """Check the block against its hex or Base32 digest. Missing or unsupported digests pass."""
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
