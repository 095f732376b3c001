"""Read and write WARC files (ISO 28500). Executors stream the files one record at a time."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmart.llm.frames import prepare_for_python_workers
from fleetmart.operators.skew import get_shuffle_partitions
from fleetmart.storage.files import Folder
from fleetmart.storage.scratch import stage
from fleetmart.storage.task_files import list_files, open_folder

_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "fault": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "block": pa.binary(),
    }
)
_FILE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8 * 1024
_BATCH_BYTES = 4 * 1024 * 1024


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 10**9
) -> DataFrame:
    """Write rows (page_id, url, html) as gzipped resource records; return file_name, n_records and n_bytes per file.

    `captured_at` is in UTC. Each task rolls over to a new file after `file_bytes`. Files are written under
    a temporary name and renamed when complete. Retried tasks reuse the same final names, so `folder` must
    be new. Null html becomes an empty block and a null url becomes about:blank. Every row produces a
    record, including duplicates. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names("*.warc*"):
        raise FileExistsError(f"{folder} holds WARC files already.")
    uri = target.uri
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_folder(uri)
        records = (
            _build_resource_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
            )
            temp_name = f"{uuid4().hex}.open"
            with fs.open_output_stream(
                temp_name, compression=None, buffer_size=_BATCH_BYTES
            ) as file:
                count = size = 0
                for record in chain([first_record], records):
                    count, size = count + 1, size + file.write(record)
                    if size >= file_bytes:
                        break
            fs.move(temp_name, file_name)
            yield pa.record_batch([[file_name], [count], [size]], _FILE_SCHEMA)

    target.create()
    rows = pages.selectExpr(
        "page_id", "make_valid_utf8(url) AS url", "binary(coalesce(html, '')) AS html"
    )
    return stage(
        prepare_for_python_workers(rows).mapInArrow(
            write_partition, from_arrow_schema(_FILE_SCHEMA)
        )
    )


def read_warc(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """Recursively read the .warc and per-record gzipped .warc.gz files in `folder`, one row per record.

    Columns: file_name; offset, length and sha256 of the stored bytes; fault; record_id, record_type,
    target_uri; and the content `block`, which is null if `blocks` is false. A file's rows cover all its
    bytes: a corrupt range becomes one row with fault 'unreadable', and reading resumes at the next valid
    record. A WARC-Block-Digest mismatch has fault 'wrong_digest'. Empty files produce no rows.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            with open_folder(uri).open_input_file(file_name) as source:
                rows, buffered_bytes = [], 0
                for row in _WarcReader(
                    io.BufferedReader(source, _BATCH_BYTES),
                    source.size(),
                    file_name.endswith(".gz"),
                ):
                    rows.append(
                        row
                        | {
                            "file_name": file_name,
                            "block": row.get("block") if blocks else None,
                        }
                    )
                    buffered_bytes += row["length"] + len(rows[-1]["block"] or b"")
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        list_files(spark, folder, recursive=True)
        .where("file_name RLIKE '[.]warc([.]gz)?$'")
        .select("file_name")
    )
    return files.repartition(get_shuffle_partitions(files)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _build_resource_record(
    date: str, page_id: int | None, url: str | None, html: bytes
) -> bytes:
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{page_id} {target_uri} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    ).encode()
    return zlib.compress(header + _BLANK_LINE + html + _BLANK_LINE, wbits=31)


class _WarcReader:
    """Iterates over the records and corrupt byte ranges of one file."""

    def __init__(self, file: BinaryIO, size: int, gzipped: bool):
        self._file = file
        self._size = size
        self._gzipped = gzipped

    def __iter__(self) -> Iterator[dict]:
        offset = 0
        while offset < self._size:
            row, end = self._record_at(offset) or (
                {"fault": "unreadable"},
                self._next_record(offset + 1),
            )
            digest = hashlib.sha256()
            self._file.seek(offset)
            for start in range(offset, end, _BATCH_BYTES):
                digest.update(self._file.read(min(_BATCH_BYTES, end - start)))
            yield row | {
                "offset": offset,
                "length": end - offset,
                "sha256": digest.digest(),
            }
            offset = end

    def _record_at(self, offset: int) -> tuple[dict, int] | None:
        """Return the record at `offset` and its end offset, or None if it cannot be parsed."""
        self._file.seek(offset)
        if not self._gzipped:
            record = _parse_record(self._file, self._size - offset)
            return record and (record, self._file.tell())
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        try:
            while not decompressor.eof and (chunk := self._file.read(_READ_BYTES)):
                content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        stream = io.BytesIO(content)
        record = _parse_record(stream, len(content)) if decompressor.eof else None
        return (
            (record, self._file.tell() - len(decompressor.unused_data))
            if record and not stream.read(1)
            else None
        )

    def _next_record(self, offset: int) -> int:
        magic = _GZIP_MAGIC if self._gzipped else _WARC_MAGIC
        for start in range(offset, self._size, _READ_BYTES):
            self._file.seek(start)
            for match in re.finditer(
                re.escape(magic), self._file.read(_READ_BYTES + len(magic) - 1)
            ):
                if self._record_at(start + match.start()):
                    return start + match.start()
        return self._size


def _parse_record(stream: BinaryIO, available_bytes: int) -> dict | None:
    if not stream.readline(16).startswith(_WARC_MAGIC):
        return None
    fields = {}
    while line := stream.readline(_BATCH_BYTES).rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.lower()] = value.strip().decode(errors="replace")
    length = fields.get(b"content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > available_bytes:
        return None
    block = stream.read(int(length))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    return {
        "fault": (
            None
            if _matches_digest(block, fields.get(b"warc-block-digest", ""))
            else "wrong_digest"
        ),
        "record_id": fields.get(b"warc-record-id"),
        "record_type": fields.get(b"warc-type"),
        "target_uri": fields.get(b"warc-target-uri"),
        "block": block,
    }


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a base32 or hex digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
