"""Erase inactive clients' personal data from the warehouse while preserving all rides, payments and amounts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.text import extract_digits
from fleetmart.functions.times import timestamp_literal
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import scratch_scope, stage
from fleetmart.storage.table import Table, TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import (
    DIM_CLIENTS,
    FACT_PAYMENTS,
    FACT_RIDES,
    REP_CLIENTS_HIST,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureRule:
    """Where `column` holds an expired phone or card, null the `blanked` columns, or delete the row if none are listed."""

    table: TableSpec
    column: str
    subject: str
    blanked: tuple[str, ...] = ()


# Expired clients are derived from the client dimension. Erase it last so that a retry finds the same clients.
ERASURE_RULES = (
    ErasureRule(
        FACT_RIDES,
        "client_phone_num",
        "phone",
        ("client_phone_num", "point_from_txt", "point_to_txt"),
    ),
    ErasureRule(FACT_PAYMENTS, "card_num", "card", ("card_num",)),
    ErasureRule(REP_CLIENTS_HIST, "phone_num", "phone"),
    ErasureRule(DIM_CLIENTS, "phone_num", "phone"),
)


def erase_clients(warehouse: Warehouse, cut_off: datetime) -> DataFrame:
    """Erase phone numbers with no orders since `cut_off`, and cards used only by them, regardless of formatting.

    Returns table_name, erased_cnt (rows), subject_cnt (phones or cards) and row_cnt after erasure. Each
    table is updated atomically. Earlier table versions are deleted only if this `warehouse` instance wrote
    them. Versions from other runs are logged, never deleted, and the operator must expire them.
    """
    summaries = []
    with scratch_scope():
        expired_ids = _find_expired_identifiers(warehouse.require(DIM_CLIENTS), cut_off)
        for rule in ERASURE_RULES:
            table = warehouse.table(rule.table)
            erased_cnt, subject_cnt = _apply_erasure_rule(
                table, rule, expired_ids[rule.subject]
            )
            summaries.append(
                f"('{rule.table.name}', {erased_cnt}L, {subject_cnt}L, {table.read().count()}L)"
            )
            table.discard_own_history()
            for folder in table.unused_folders():
                log.warning(
                    "erased values may remain until this folder is expired: %s", folder
                )
    return warehouse.spark.sql(
        f"VALUES {', '.join(summaries)} AS erased(table_name, erased_cnt, subject_cnt, row_cnt)"
    )


def _find_expired_identifiers(
    clients: DataFrame, cut_off: datetime
) -> dict[str, DataFrame]:
    """Return expired phone and card numbers, normalized into a `digits` column. Values with no digits never expire."""
    card_usage = clients.groupBy(
        *named(phone=extract_digits("phone_num"), card=extract_digits("card_num"))
    )
    card_usage = stage(card_usage.agg(*named(last_dt="max(start_dt)")))
    phones = (
        card_usage.where("phone <> ''")
        .groupBy("phone")
        .agg(*named(expired=f"max(last_dt) < {timestamp_literal(cut_off)}"))
    )
    phones = stage(phones.where("expired"))
    cards = lookup_join(
        card_usage.where("card <> ''"), phones, ["phone"], "left"
    ).groupBy("card")
    cards = stage(
        cards.agg(*named(expired="every(expired IS NOT NULL)")).where("expired")
    )
    return {
        "phone": phones.withColumnRenamed("phone", "digits"),
        "card": cards.withColumnRenamed("card", "digits"),
    }


def _apply_erasure_rule(
    table: Table, rule: ErasureRule, expired_ids: DataFrame
) -> tuple[int, int]:
    def join_expired_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.selectExpr("*", f"{extract_digits(rule.column)} AS digits"),
            expired_ids,
            ["digits"],
            how,
        )

    partition_sql = table.partition_of_row() if table.spec.partition_by else "''"
    matched = join_expired_ids(
        table.read().selectExpr(rule.column, f"{partition_sql} AS part"), "inner"
    )
    totals = matched.selectExpr(
        "count(*)", "count(DISTINCT digits)", "collect_set(part)"
    )
    erased_cnt, subject_cnt, partitions = totals.first()
    if erased_cnt:
        df = join_expired_ids(table.read(partitions), "left")
        select_exprs = (
            f"if(expired, NULL, {name}) AS {name}" if name in rule.blanked else name
            for name in df.columns
        )
        table.replace(
            (
                df.selectExpr(*select_exprs)
                if rule.blanked
                else df.where("expired IS NULL")
            ),
            None,
            partitions,
        )
    return erased_cnt, subject_cnt
