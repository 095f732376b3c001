"""Ingestion metrics for source data that is extracted, reread, rejected or missed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    day_of,
    timestamp_literal,
    whole_seconds_between,
)
from fleetmart.sources.inputs import Sources
from fleetmart.sources.payment_lines import payment_file_name
from fleetmart.sources.tables import SourceTable


def evaluate_lookback_windows(
    table: SourceTable, df: DataFrame, last_run: datetime, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the rows extracted, reread and permanently missed for each lookback from `last_run`'s high watermark."""
    was_loaded = f"landed_dt <= {timestamp_literal(last_run)}"
    (watermark,) = df.where(was_loaded).selectExpr(f"max({table.stamp})").first()

    def build_metrics_expr(hours: int) -> str:
        is_extracted = (
            "true"
            if watermark is None
            else f"{table.stamp} > {timestamp_literal(watermark - timedelta(hours=hours))}"
        )
        return f"""struct(
            {hours} AS overlap_hours,
            CAST({"NULL" if watermark is None else timestamp_literal(watermark)} AS timestamp_ntz) AS high_mark,
            count_if({is_extracted}) AS taken_cnt,
            count_if({is_extracted} AND {was_loaded}) AS reread_cnt,
            count_if(NOT ({is_extracted} OR {was_loaded})) AS lost_cnt)"""

    metrics_df = df.selectExpr(
        f"array({', '.join(map(build_metrics_expr, lookback_hours))}) AS overlaps"
    )
    return metrics_df.selectExpr(f"'{table.name}' AS source_name", "inline(overlaps)")


def count_late_arrivals(table: SourceTable, df: DataFrame) -> DataFrame:
    """Count the rows that landed more than a minute, an hour and a day late, by event date."""
    delay = whole_seconds_between(table.stamp, "landed_dt")
    return df.groupBy(
        *named(source_name=f"'{table.name}'", stamp_date=day_of(table.stamp))
    ).agg(
        *named(
            row_cnt="count(*)",
            over_minute_cnt=f"count_if({delay} > 60)",
            over_hour_cnt=f"count_if({delay} > {HOUR_SECONDS})",
            over_day_cnt=f"count_if({delay} > {DAY_SECONDS})",
            max_delay_seconds=f"max({delay})",
        )
    )


def list_pending_files(
    sources: Sources,
    loaded_waybills: DataFrame,
    loaded_payments: DataFrame,
    last_run: datetime,
) -> DataFrame:
    """List the waybill and payment files not yet loaded, flagging those that had landed by `last_run`."""
    waybill_files = sources.new_files(sources.waybill_drop, loaded_waybills)
    payment_files = sources.new_files(sources.payment_drop, loaded_payments)
    return (
        waybill_files.selectExpr("'waybills' AS drop_name", "*")
        .union(payment_files.selectExpr("'payments' AS drop_name", "*"))
        .selectExpr("*", f"landed_dt <= {timestamp_literal(last_run)} AS seen_before")
    )


def compute_bank_file_totals(listing: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Compute control totals per listed bank file. `off_slot_cnt` counts payments outside its half-hour window."""
    is_loaded = "outcome = 'loaded'"
    totals = parsed_lines.groupBy("file_name").agg(
        *named(
            lines="count(*)",
            loaded=f"count_if({is_loaded})",
            empty="count_if(outcome = 'empty')",
            amount=f"sum(transaction_amt) FILTER (WHERE {is_loaded})",
            first_dt=f"min(transaction_dt) FILTER (WHERE {is_loaded})",
            last_dt=f"max(transaction_dt) FILTER (WHERE {is_loaded})",
            off_slot=f"count_if({is_loaded} AND {payment_file_name('transaction_dt')} <> file_name)",
        )
    )
    return listing.join(totals, "file_name", "left").selectExpr(
        "file_name",
        "coalesce(lines, 0) AS line_cnt",
        "coalesce(loaded, 0) AS loaded_cnt",
        "coalesce(lines - loaded - empty, 0) AS rejected_cnt",
        "coalesce(empty, 0) AS empty_cnt",
        f"{to_money_total('amount')} AS loaded_amt",
        "first_dt",
        "last_dt",
        "coalesce(off_slot, 0) AS off_slot_cnt",
    )
