"""Tests for parsing payment and waybill files and reading them from drop folders. All test data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from fleetmart.defaults import AS_OF
from fleetmart.plans.nightly import run_warehouse
from fleetmart.quality.queries import source_column_profile
from fleetmart.sources import drops
from fleetmart.sources.inputs import Sources
from fleetmart.sources.payment_lines import parse_payment_lines, payment_file_name
from fleetmart.sources.tables import ParquetTables, SchemaMismatch
from fleetmart.sources.waybill_xml import get_accepted_waybills, parse_waybill_files
from fleetmart.warehouse.tables import (
    FACT_PAYMENTS,
    FACT_WAYBILLS,
    PAYMENT_REJECTS,
    WAYBILL_REJECTS,
)
from tests.builders import (
    build_arrow_table,
    at,
    frame,
    build_waybill_xml,
    write_sources,
)
from tests.support import collect_sorted_rows

RAW_TIMESTAMP = "01.02.2024 10:00:00"
WAYBILL_XML = build_waybill_xml("A1", "00 7", at("08:00"), at("16:00"))


def test_payment_lines_are_classified_by_first_matching_rule(spark):
    invalid_amounts = (
        "",
        "5,1",
        "5.",
        ".5",
        "+5",
        "5.123",
        "1e3",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "1" * 11,
    )
    expected_outcomes = {
        f"{RAW_TIMESTAMP}\t1\t-9999999999.99": "loaded",
        f"{RAW_TIMESTAMP}\t\t5\r": "loaded",
        "29.02.2024 23:59:59\t1\t5.1": "loaded",
        "": "empty",
        "\r": "empty",
        " ": "field_count",
        f"{RAW_TIMESTAMP};1;5": "field_count",
        f"{RAW_TIMESTAMP}\t1\t5\t": "field_count",
        "\t\t": "bad_time",
        "29.02.2023 10:00:00\t1\tx": "bad_time",
        "1.2.2024 10:00:00\t1\t5": "bad_time",
        "01.02.2024 24:00:00\t1\t5": "bad_time",
        "01.02.2024 23:59:60\t1\t5": "bad_time",
        f"{RAW_TIMESTAMP} \t1\t5": "bad_time",
        f"{RAW_TIMESTAMP}\t1\t5\r\r": "bad_amount",
        **{f"{RAW_TIMESTAMP}\t1\t{amount}": "bad_amount" for amount in invalid_amounts},
    }
    parsed_df = parse_payment_lines(
        frame(spark, {"line_text": "string"}, [(line,) for line in expected_outcomes])
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("line_text", "outcome")))
        == expected_outcomes
    )


def test_payment_fields_are_preserved_even_in_session_timezone_dst_gap(cluster_like):
    lines_df = frame(
        cluster_like, {"line_text": "string"}, [('10.03.2024 02:15:00\t "1 2" \t-0.5',)]
    )
    parsed_df = parse_payment_lines(lines_df).selectExpr(
        "* EXCEPT (line_text)", payment_file_name("transaction_dt")
    )
    assert collect_sorted_rows(parsed_df) == [
        (
            at("03-10 02:15"),
            ' "1 2" ',
            Decimal("-0.5"),
            "loaded",
            "payment_2024-03-10_02-30.csv",
        )
    ]


def test_payment_file_name_rounds_minutes_up_to_half_hour(spark):
    expected_names = {
        at("10:00:59"): "payment_2024-02-01_10-00.csv",
        at("10:30:59"): "payment_2024-02-01_10-30.csv",
        at("10:31:00"): "payment_2024-02-01_11-00.csv",
        at("12-31 23:31"): "payment_2025-01-01_00-00.csv",
    }
    timestamps_df = frame(
        spark, {"dt": "timestamp_ntz"}, [(timestamp,) for timestamp in expected_names]
    )
    assert (
        dict(
            collect_sorted_rows(timestamps_df.selectExpr("dt", payment_file_name("dt")))
        )
        == expected_names
    )


def test_waybill_files_are_parsed_as_xml(spark):
    prolog = "\N{BYTE ORDER MARK}<?xml version='1.0' encoding='windows-1251'?>"
    expected_outcomes = {
        WAYBILL_XML: (None, 1, 0),
        f"<a xmlns='urn:example:waybills'>{WAYBILL_XML}</a>": (None, 1, 0),
        f"{prolog}<a><b>{WAYBILL_XML}</b>{WAYBILL_XML}</a>": (None, 2, 0),
        f"<a><!-- {WAYBILL_XML} --></a>": ("no_waybill", 0, 0),
        f"<a>{WAYBILL_XML}<waybill/></a>": ("invalid_waybill", 1, 1),
        WAYBILL_XML.replace("A1", "&#160; "): ("invalid_waybill", 0, 1),
        WAYBILL_XML.replace("<car>", "<car/><car>"): ("invalid_waybill", 0, 1),
        WAYBILL_XML.replace("02-01 08", "02-30 08"): ("invalid_waybill", 0, 1),
        WAYBILL_XML.replace("01 08", "01T08"): ("invalid_waybill", 0, 1),
        f"<a>{WAYBILL_XML}": ("unreadable", 0, 0),
        f"{WAYBILL_XML}junk": ("unreadable", 0, 0),
        WAYBILL_XML.replace("A1", "A & B"): ("unreadable", 0, 0),
        "<!DOCTYPE a [<!ENTITY e SYSTEM 'other.xml'>]><a>&e;</a>": ("unreadable", 0, 0),
        "": ("unreadable", 0, 0),
        None: ("unreadable", 0, 0),
    }
    files_df = frame(
        spark,
        drops.WAYBILL_FILE_COLUMNS,
        [(f"{index:02}.xml", text) for index, text in enumerate(expected_outcomes)],
    )
    parsed_df = parse_waybill_files(files_df).select(
        "file_name", "reason", "valid_cnt", "invalid_cnt"
    )
    assert [row[1:] for row in collect_sorted_rows(parsed_df)] == list(
        expected_outcomes.values()
    )


def test_waybill_parser_unescapes_and_trims_text_of_first_matching_child(spark):
    raw_plate = "\n <![CDATA[Х<]]>&amp;1\xa0</car><car>second"
    xml_text = build_waybill_xml(
        raw_plate, " 00\xa07\t", " 2024-02-01 16:00:00\r\n", at("08:00")
    )
    files_df = frame(
        spark,
        drops.WAYBILL_FILE_COLUMNS,
        [("copy_wb_00000000101.xml", xml_text), ("7.xml", xml_text)],
    )
    expected_shift = (datetime(2024, 1, 1), "Х<&1", at("16:00"), at("08:00"), "007")
    assert collect_sorted_rows(
        get_accepted_waybills(parse_waybill_files(files_df)).drop("file_name")
    ) == [
        ("7", *expected_shift),
        ("wb_00000000101", *expected_shift),
    ]


def test_drop_folders_are_loaded_incrementally(spark, warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    folders = drops.WaybillFolder(spark, str(drop_dir)), drops.PaymentFolder(
        spark, str(drop_dir)
    )
    sources = Sources(ParquetTables(spark, str(tmp_path)), *folders)
    files_per_run = [
        {
            "one.xml": WAYBILL_XML,
            "payment_2024-02-01_10-00.csv": f"{RAW_TIMESTAMP}\theader\t9\r\n{RAW_TIMESTAMP}\ta\t1\r\n\nbad\n{RAW_TIMESTAMP}\tb\t2",
        },
        {
            "[two] +%.xml": WAYBILL_XML,
            "cut.xml": "<a>",
            "unfinished.xml.tmp": WAYBILL_XML,
            "payment_2024-02-01_09-00.csv": "\n01.02.2024 09:00:00\tc\t3\n",
        },
        {},
    ]
    for files in files_per_run:
        for name, text in files.items():
            (drop_dir / name).write_bytes(text.encode())
        run_warehouse(sources, warehouse, AS_OF, only=[FACT_WAYBILLS, FACT_PAYMENTS])

    waybills_df = warehouse.read(FACT_WAYBILLS, "run_no").select(
        "run_no", "waybill_num"
    )
    assert collect_sorted_rows(waybills_df) == [(1, "one"), (2, "[two] +%")]
    assert collect_sorted_rows(
        warehouse.read(FACT_PAYMENTS).select("transaction_id", "card_num")
    ) == [(1, "a"), (2, "b"), (3, "c")]
    assert collect_sorted_rows(
        warehouse.read(PAYMENT_REJECTS).select("line_text", "reason")
    ) == [("bad", "field_count")]
    quarantined_df = warehouse.read(WAYBILL_REJECTS, "xml_text", "run_no").select(
        "run_no", "file_name", "xml_text"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "cut.xml", "<a>"),
        (3, "cut.xml", "<a>"),
    ]


def test_folder_matches_archive_including_empty_and_hidden_files(spark, tmp_path):
    files = {
        "empty.xml": "",
        "_b.xml": WAYBILL_XML,
        ".c.xml": WAYBILL_XML,
        "_cut.xml": "<a>",
        "d:e.xml": "<a/>",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    archive = drops.WaybillArchive(
        spark, write_sources(tmp_path / "archive", waybill_files=files.items())
    )
    folder_rows, archive_rows = (
        collect_sorted_rows(
            parse_waybill_files(source.contents("true")).select(
                "file_name", "reason", "valid_cnt"
            )
        )
        for source in (drops.WaybillFolder(spark, str(tmp_path)), archive)
    )
    assert folder_rows == archive_rows and ("empty.xml", "unreadable", 0) in folder_rows


def test_folder_reader_opens_only_requested_files(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text("header\nline")
    requested_df = frame(spark, {"file_name": "string"}, [("new",)])
    content_dfs = [
        folder_cls(spark, str(tmp_path)).contents("true", requested_df)
        for folder_cls in (drops.WaybillFolder, drops.PaymentFolder)
    ]
    (tmp_path / "old").unlink()
    assert [collect_sorted_rows(df.select("file_name")) for df in content_dfs] == [
        [("new",)]
    ] * 2


def test_waybill_file_is_read_with_declared_encoding(spark, tmp_path):
    for name, encoding in (
        ("known.xml", "windows-1251"),
        ("unknown.xml", "no-such-encoding"),
    ):
        xml_text = f"<?xml version='1.0' encoding='{encoding}'?>{WAYBILL_XML.replace('A1', 'Х1')}"
        (tmp_path / name).write_bytes(xml_text.encode("windows-1251"))
    parsed_df = parse_waybill_files(
        drops.WaybillFolder(spark, str(tmp_path)).contents("true")
    )
    assert collect_sorted_rows(
        parsed_df.select("file_name", "shifts.car_plate_num", "reason")
    ) == [
        ("known.xml", ["Х1"], None),
        ("unknown.xml", None, "unreadable"),
    ]


def test_payment_file_split_across_tasks_preserves_line_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drops, "FILE_PART_BYTES", 7)
    lines = [str(index) if index % 4 else "" for index in range(500)]
    (tmp_path / "large.csv").write_text("\n".join(["header", *lines]))
    lines_df = drops.PaymentFolder(spark, str(tmp_path)).contents("true")
    assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == lines


def test_schema_drift_is_reported_by_column(spark, tmp_path):
    source_dir = write_sources(tmp_path)
    pq.write_table(
        build_arrow_table({"movement_id": "string", "ride": "bigint"}, []),
        tmp_path / "movement.parquet",
    )
    expected_message = (
        "movement: movement_id is string, expected bigint; car_plate_num is missing"
    )
    with pytest.raises(SchemaMismatch, match=expected_message):
        source_column_profile(spark, source_dir)
