"""End-to-end CLI tests. All input files are synthetic."""

import pytest

from fleetmart.cli import main
from fleetmart.definitions import load_definition
from fleetmart.streaming.ingestion import (
    LIVE_PAYMENT_REJECTS,
    LIVE_PAYMENTS,
    LIVE_WAYBILL_REJECTS,
    LIVE_WAYBILLS,
)
from fleetmart.warehouse.tables import FACT_PAYMENTS
from tests.builders import at, build_waybill_xml
from tests.support import assert_matches_sql, collect_sorted_rows


def test_query_builds_report_from_loaded_warehouse(
    spark, warehouse, odd_dir, tmp_path, capsys
):
    path_args = ["--data", odd_dir, "--warehouse", warehouse.root]
    output_dir = str(tmp_path / "report")
    main(["load", *path_args, "--as-of", "2024-02-15", "--only", "fact_waybills"])
    main(["query", "shift_overlaps", *path_args, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), load_definition("shift_overlaps"), odd_dir
    )
    main(["status", "--warehouse", warehouse.root])
    assert "fact_waybills" in capsys.readouterr().out


def test_repair_reads_same_drop_folder_as_load(warehouse, odd_dir, tmp_path):
    (tmp_path / "sent again.csv").write_text("header\n01.02.2024 10:00:00\tcard\t5")
    path_args = [
        "--data",
        odd_dir,
        "--payments",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    load_command = ["load", "--as-of", "2024-02-15", "--only", "fact_payments"]
    row_counts = []
    for command in (
        load_command,
        load_command,
        ["query", "fact_payments_repair"],
        load_command,
    ):
        main([*command, *path_args])
        row_counts.append(warehouse.read(FACT_PAYMENTS).count())
    assert row_counts == [1, 2, 1, 1]


def test_streams_ingest_files_from_drop_folders(warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name in ("a", "b"):
        lines = [
            "01.02.2024 09:00:00\theader\t1",
            f"01.02.2024 10:00:00\t{name}\t5",
            f"bad {name}",
        ]
        (drop_dir / f"{name}.csv").write_text("\n".join(lines))
        (drop_dir / f"{name}.xml").write_text(
            build_waybill_xml(name, "007", at("08:00"), at("16:00"))
        )
        (drop_dir / f"cut {name}.xml").write_text("<waybill>")
        for job in ("payments", "waybills"):
            main(
                [
                    "stream",
                    job,
                    f"--{job}",
                    str(drop_dir),
                    "--warehouse",
                    warehouse.root,
                ]
            )

    assert collect_sorted_rows(
        warehouse.read(LIVE_PAYMENTS).select("file_name", "card_num")
    ) == [("a.csv", "a"), ("b.csv", "b")]
    assert collect_sorted_rows(
        warehouse.read(LIVE_PAYMENT_REJECTS).select("line_text")
    ) == [("bad a",), ("bad b",)]
    assert collect_sorted_rows(
        warehouse.read(LIVE_WAYBILLS).select("car_plate_num")
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        warehouse.read(LIVE_WAYBILL_REJECTS).select("file_name")
    ) == [("cut a.xml",), ("cut b.xml",)]


def test_query_rejects_unsupported_option(spark, odd_dir):
    with pytest.raises(SystemExit, match="top_routes doesn't take as_of"):
        main(["query", "top_routes", "--data", odd_dir, "--as-of", "2024-02-15"])
