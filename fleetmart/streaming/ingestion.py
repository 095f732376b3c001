"""Streaming ingestion of payment and waybill files. Each file is identified by name and read once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import MONEY_TOTAL_TYPE
from fleetmart.functions.times import half_hour_slot
from fleetmart.sources.payment_lines import (
    IS_PAYMENT_FILE,
    PAYMENT_FIELDS,
    get_accepted_lines,
    parse_payment_lines,
    get_rejected_lines,
)
from fleetmart.sources.waybill_xml import (
    IS_WAYBILL_FILE,
    get_accepted_waybills,
    parse_waybill_files,
    get_rejected_files,
)
from fleetmart.storage.scratch import cached
from fleetmart.storage.table import Batch, TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.streaming.feeds import PaymentFeed, build_stream_writer
from fleetmart.warehouse.tables import FACT_WAYBILLS, PAYMENT_REJECTS, WAYBILL_REJECTS

LIVE_PAYMENTS = TableSpec("live_payments", {"file_name": "string", **PAYMENT_FIELDS})
LIVE_PAYMENT_REJECTS = TableSpec("live_payment_rejects", PAYMENT_REJECTS.columns)
LIVE_WAYBILLS = TableSpec(
    "live_waybills",
    {"file_name": "string", **FACT_WAYBILLS.columns},
    searched_by=FACT_WAYBILLS.searched_by,
)
LIVE_WAYBILL_REJECTS = TableSpec(
    "live_waybill_rejects", WAYBILL_REJECTS.columns, audit={"xml_text": "string"}
)
PAYMENT_TOTALS = TableSpec(
    "payment_totals",
    {
        "slot_dt": "timestamp_ntz",
        "payment_cnt": "bigint",
        "net_amt": MONEY_TOTAL_TYPE,
        "refund_cnt": "bigint",
    },
)


def ingest_payments(feed: PaymentFeed, warehouse: Warehouse) -> DataStreamWriter:
    """Append the payments from each incoming bank file and quarantine invalid lines."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_parse_bank_files(feed, batch_df)) as parsed:
            warehouse.table(LIVE_PAYMENT_REJECTS).append(
                get_rejected_lines(parsed), batch
            )
            warehouse.table(LIVE_PAYMENTS).append(get_accepted_lines(parsed), batch)

    return build_stream_writer(feed.stream, warehouse, LIVE_PAYMENTS, process_batch)


def ingest_waybills(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the waybills from each incoming XML file and quarantine invalid files."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(parse_waybill_files(batch_df)) as parsed:
            warehouse.table(LIVE_WAYBILL_REJECTS).append(
                get_rejected_files(parsed), batch
            )
            warehouse.table(LIVE_WAYBILLS).append(get_accepted_waybills(parsed), batch)

    return build_stream_writer(
        files.where(IS_WAYBILL_FILE), warehouse, LIVE_WAYBILLS, process_batch
    )


def total_payments(feed: PaymentFeed, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate incoming payments into half-hour totals, regardless of how late they arrive."""
    table = warehouse.table(PAYMENT_TOTALS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        increments = get_accepted_lines(_parse_bank_files(feed, batch_df)).selectExpr(
            f"{half_hour_slot('transaction_dt')} AS slot_dt",
            "1 AS payment_cnt",
            "transaction_amt AS net_amt",
            "int(transaction_amt < 0) AS refund_cnt",
        )
        aggregations = named(
            payment_cnt="sum(payment_cnt)",
            net_amt="sum(net_amt)",
            refund_cnt="sum(refund_cnt)",
        )
        table.replace(
            table.read().unionByName(increments).groupBy("slot_dt").agg(*aggregations),
            batch,
        )

    return build_stream_writer(feed.stream, warehouse, PAYMENT_TOTALS, process_batch)


def _parse_bank_files(feed: PaymentFeed, batch_df: DataFrame) -> DataFrame:
    return parse_payment_lines(feed.to_lines(batch_df.where(IS_PAYMENT_FILE)))
