"""Current-state and compact alternatives to the client dimension, which stores one version per order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.text import has_text
from fleetmart.functions.times import OPEN_END, timestamp_literal
from fleetmart.operators.ordered import lead_value, lag_value, running_sum
from fleetmart.storage.table import Batch, TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.dimensions import CLIENT_HISTORY

CURRENT_CLIENTS = TableSpec(
    "current_clients",
    {
        "phone_num": "string",
        "card_num": "string",
        "first_dt": "timestamp_ntz",
        "last_dt": "timestamp_ntz",
        "order_cnt": "bigint",
        "action": "string",
    },
    audit={"card_order": "struct<dt: timestamp_ntz, ride_id: bigint>"},
)
COMPACT_CLIENTS = TableSpec(
    "dim_clients_compact",
    {
        "phone_num": "string",
        "version_no": "bigint",
        "card_num": "string",
        "start_dt": "timestamp_ntz",
        "end_dt": "timestamp_ntz",
        "deleted_flag": "string",
        "order_cnt": "bigint",
    },
)


def upsert_clients(warehouse: Warehouse, orders: DataFrame, batch_no: int) -> None:
    """Upsert a batch of orders into the current clients table (one row per client). Idempotent per `batch_no`.

    Each card is stored with its order's timestamp and id, so a late-arriving older order never overwrites
    a newer card. `action` records whether this batch inserted, updated or kept the row.
    """
    table = warehouse.table(CURRENT_CLIENTS)
    incoming = orders.where("client_phone IS NOT NULL").selectExpr(
        "client_phone AS phone_num",
        "card_num",
        "dt AS first_dt",
        "dt AS last_dt",
        "1L AS order_cnt",
        f"if({has_text('card_num')}, struct(dt, ride_id), NULL) AS card_order",
        "true AS is_new",
    )
    combined = (
        table.read()
        .selectExpr("* EXCEPT (action)", "false AS is_new")
        .unionByName(incoming)
    )
    merged = combined.groupBy("phone_num").agg(
        *named(
            card_num="max_by(card_num, card_order)",
            card_order="max(card_order)",
            first_dt="min(first_dt)",
            last_dt="max(last_dt)",
            order_cnt="sum(order_cnt)",
            action="CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END",
        )
    )
    table.replace(merged, Batch("orders", batch_no))


def build_compact_client_dimension(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 client dimension, collapsing consecutive orders on the same card into one version."""
    versioned = (
        CLIENT_HISTORY.in_order(CLIENT_HISTORY.versions(orders))
        .add(before=lag_value("struct(card_num)"), next_dt=lead_value("start_dt"))
        .add(
            version_no=running_sum(
                "int(before IS NULL OR NOT before.card_num <=> card_num)"
            )
        )
        .rows()
    )
    is_current_sql = "bool_or(next_dt IS NULL)"
    return versioned.groupBy("phone_num", "version_no", "card_num").agg(
        *named(
            start_dt="min(start_dt)",
            end_dt=f"if({is_current_sql}, {timestamp_literal(OPEN_END)}, max(next_dt))",
            deleted_flag=f"if({is_current_sql}, 'N', 'Y')",
            order_cnt="count(*)",
        )
    )
