"""Tests for WARC round trips and fixity audits. All pages and file corruptions are synthetic."""

import gzip
import hashlib
import shutil
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from fleetmart.llm.fixity import audit_replicas, build_merkle_levels
from fleetmart.llm.warc import read_warc, write_warc
from tests.builders import frame
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import in_order, collect_sorted_rows

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
CAPTURE_TIME = datetime(2024, 2, 1)
SMALL_RANGES = (1024, 4096)


def make_warc_record(record_id, text=None):
    block = (text or prose(record_id, 40)).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}"
    return (
        f"{header}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def flipped(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def write_replicas(root, **replicas):
    for replica, files in replicas.items():
        (root / replica).mkdir()
        for name, content in files.items():
            (root / replica / name).write_bytes(content)
    return {replica: str(root / replica) for replica in replicas}


GZIP_MEMBERS = [
    gzip.compress(make_warc_record(record_id), mtime=0) for record_id in range(60)
]
OFFSETS = [0, *accumulate(map(len, GZIP_MEMBERS))]
ARCHIVE = b"".join(GZIP_MEMBERS)


def test_pages_round_trip_with_file_rollover(spark, tmp_path):
    pages = [
        (page_id, f"http://a.test/{page_id}", prose(page_id)) for page_id in range(30)
    ]
    pages += [
        (None, None, None),
        *[(1, "http://a.test/x y\r\nForged: 1", make_warc_record(1).decode())] * 2,
    ]
    pages.append((2, "http://a.test/long", prose(2, 200_000)))
    pages_df = with_clashing_columns(
        frame(spark, PAGE_COLUMNS, pages), "date", "file_name"
    ).coalesce(2)
    output_dir = tmp_path / "new folder"
    files = write_warc(
        pages_df, str(output_dir), CAPTURE_TIME, file_bytes=3000
    ).collect()
    assert len(files) > 4 and sum(file.n_records for file in files) == len(pages)
    assert {file.file_name: file.n_bytes for file in files} == {
        path.name: path.stat().st_size for path in output_dir.iterdir()
    }
    assert gzip.decompress((output_dir / files[0].file_name).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )

    records = read_warc(spark, str(output_dir)).collect()
    assert sorted(bytes(record.block) for record in records) == sorted(
        (html or "").encode() for *_, html in pages
    )
    assert {record.target_uri for record in records} > {
        "about:blank",
        "http://a.test/x%20y%0D%0AForged:%201",
    }
    assert {record.fault for record in records} == {None}
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir), CAPTURE_TIME)

    shutil.copytree(output_dir, tmp_path / "copy")
    verdicts_df = audit_replicas(
        spark, {"a": str(output_dir), "b": str(tmp_path / "copy")}
    ).select("file_name", "verdict")
    assert collect_sorted_rows(verdicts_df) == in_order(
        (file.file_name, "intact") for file in files
    )


def test_reader_resumes_after_corruption_and_covers_every_byte(spark, tmp_path):
    parts = [
        b"junk",
        make_warc_record(0),
        flipped(make_warc_record(1), 200),
        make_warc_record(2).replace(b"length: ", b"length: 9"),
        make_warc_record(3),
    ]
    (tmp_path / "_plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [record.fault for record in records] == [
        "unreadable",
        None,
        "wrong_digest",
        "unreadable",
        None,
    ]
    assert [bytes(record.sha256) for record in records] == [
        hashlib.sha256(part).digest() for part in parts
    ]


def test_single_bit_flip_changes_one_merkle_node_per_level(spark, tmp_path):
    write_replicas(
        tmp_path,
        a={"f.warc.gz": ARCHIVE},
        b={"f.warc.gz": flipped(ARCHIVE, OFFSETS[33] + 50)},
    )
    records_df = read_warc(spark, str(tmp_path)).withColumns(
        {"replica": col("file_name"), "file_name": lit("f")}
    )
    for level_df in build_merkle_levels(records_df, SMALL_RANGES):
        nodes = {(node.offset, bytes(node.sha256)) for node in level_df.collect()}
        assert len(nodes) == len({offset for offset, _ in nodes}) + 1


def test_audit_reports_replica_and_offset_for_each_corruption_type(spark, tmp_path):
    tampered_archive = ARCHIVE[: OFFSETS[59]] + gzip.compress(
        make_warc_record(59, "rewritten"), mtime=0
    )
    corrupt_archive = flipped(ARCHIVE, OFFSETS[7] + 30)
    base_files = {
        f"{name}.warc.gz": ARCHIVE for name in ("intact", "flipped", "cut", "forged")
    } | {"rotten.warc.gz": corrupt_archive}
    damaged_files = {
        "flipped.warc.gz": flipped(flipped(ARCHIVE, 0), OFFSETS[41] - 1),
        "cut.warc.gz": ARCHIVE[: OFFSETS[58] + 9],
        "forged.warc.gz": tampered_archive,
    }
    replicas = write_replicas(
        tmp_path,
        a=base_files | {"two.warc": make_warc_record(1)},
        b=base_files | damaged_files,
        c=base_files | {"two.warc": make_warc_record(1, "other")},
    )
    findings_df = audit_replicas(spark, replicas, SMALL_RANGES)
    assert collect_sorted_rows(
        findings_df.drop("length", "target_uri", "root_sha256")
    ) == in_order(
        [
            ("intact.warc.gz", "intact", None, None, None, None),
            ("flipped.warc.gz", "corrupt", "b", 0, "<0>", "a"),
            ("flipped.warc.gz", "corrupt", "b", OFFSETS[40], "<40>", "a"),
            ("cut.warc.gz", "corrupt", "b", OFFSETS[58], "<58>", "a"),
            ("cut.warc.gz", "missing", "b", OFFSETS[59], "<59>", "a"),
            ("forged.warc.gz", "altered", "b", OFFSETS[59], "<59>", "a"),
            *(
                ("rotten.warc.gz", "corrupt", replica, OFFSETS[7], None, None)
                for replica in "abc"
            ),
            *(("two.warc", "disputed", replica, 0, "<1>", None) for replica in "ac"),
            ("two.warc", "missing", "b", 0, "<1>", None),
        ]
    )


def test_empty_input_produces_no_files_or_findings(spark, tmp_path):
    assert (
        write_warc(
            frame(spark, PAGE_COLUMNS, []), str(tmp_path), CAPTURE_TIME
        ).collect()
        == []
    )
    assert audit_replicas(spark, {"only": str(tmp_path)}).collect() == []
