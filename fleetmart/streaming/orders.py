"""Streaming jobs for order-level live tables.

The three ride jobs follow the same pattern: append the micro-batch to an event log, recompute the
affected orders from that log, and upsert the results. Logs and results are partitioned by blocks
of order IDs, so a micro-batch reads and rewrites only the partitions that contain its orders.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import speed_kmh
from fleetmart.functions.times import seconds_between, whole_seconds_between
from fleetmart.operators.skew import lookup_join
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ORDERS
from fleetmart.storage.scratch import cached
from fleetmart.storage.table import Batch, TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.streaming.feeds import build_stream_writer
from fleetmart.warehouse.dimensions import CLIENT_HISTORY
from fleetmart.warehouse.driver_reports import SPEED_LIMIT_KMH
from fleetmart.warehouse.orders import OrderSet, order_block, order_milestones
from fleetmart.warehouse.rides import (
    ORDER_DETAILS,
    build_event_sequences,
    derive_ride_times,
)
from fleetmart.warehouse.tables import DIM_CLIENTS, FACT_RIDES, FACT_WAYBILLS
from fleetmart.warehouse.waybills import with_driver

LIVE_CLIENTS = replace(DIM_CLIENTS, name="live_clients")

RIDE_EVENT_LOG = TableSpec(
    "live_rides_log", MOVEMENT.columns, partition_by=order_block("ride")
)
LIVE_RIDES = TableSpec(
    "live_rides",
    {"movement_id": "bigint", "ride": "bigint"}
    | {
        name: data_type
        for name, data_type in FACT_RIDES.columns.items()
        if name != "ride_id"
    },
    partition_by=order_block("ride"),
)

TRIP_EVENT_LOG = TableSpec(
    "speed_alerts_log",
    {"ride": "bigint", "event": "string", "dt": "timestamp_ntz"},
    partition_by=order_block("ride"),
)
SPEED_ALERTS = TableSpec(
    "speed_alerts",
    {
        "ride": "bigint",
        "begin_dt": "timestamp_ntz",
        "end_dt": "timestamp_ntz",
        "speed": "double",
    },
    partition_by=order_block("ride"),
)

ARRIVAL_LOG = TableSpec(
    "pickup_waits_log",
    {"ride_id": "bigint", "arrival_dt": "timestamp_ntz"},
    partition_by=order_block("ride_id"),
)
PICKUP_WAITS = TableSpec(
    "pickup_waits",
    {
        "ride_id": "bigint",
        "order_dt": "timestamp_ntz",
        "ready_dt": "timestamp_ntz",
        "wait_seconds": "bigint",
    },
    partition_by=order_block("ride_id"),
)


def track_clients(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge incoming orders into the live client dimension. A late order splits the validity interval it falls in."""
    table = warehouse.table(LIVE_CLIENTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        CLIENT_HISTORY.merge(
            table, CLIENT_HISTORY.versions(batch_df), batch.number, batch
        )

    return build_stream_writer(orders, warehouse, LIVE_CLIENTS, process_batch)


def assemble_rides(
    events: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    waybills: TableSpec = FACT_WAYBILLS,
) -> DataStreamWriter:
    """Build rides incrementally from events, updating or deleting a ride as more of its events arrive.

    Each micro-batch looks up orders in `sources` and drivers in the `waybills` table.
    """
    event_log = warehouse.table(RIDE_EVENT_LOG)
    table = warehouse.table(LIVE_RIDES)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        event_log.append(batch_df, batch)
        affected = OrderSet.of(batch_df, "ride")
        with cached(
            affected.select(event_log.read(affected.blocks), "ride")
        ) as event_history:
            (min_event_dt,) = event_history.selectExpr("min(dt)").first()
            if min_event_dt is None:
                return
            shifts = warehouse.table(waybills).read_since("work_end_dt", min_event_dt)
            orders = affected.narrow(sources.read(ORDERS), "ride_id")
            rides = derive_ride_times(
                build_event_sequences(event_history, orders, *ORDER_DETAILS)
            )
            table.upsert(
                with_driver(rides, shifts, "ride_arrival_dt"),
                affected.ids,
                batch,
                affected.blocks,
            )

    return build_stream_writer(events, warehouse, LIVE_RIDES, process_batch)


def alert_speeding(
    events: DataFrame, sources: Sources, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert an alert as soon as the average speed between an order's earliest BEGIN and END exceeds the limit."""
    event_log = warehouse.table(TRIP_EVENT_LOG)
    table = warehouse.table(SPEED_ALERTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        event_log.append(batch_df, batch)
        affected = OrderSet.of(batch_df, "ride")
        alerts = (
            order_milestones(affected.select(event_log.read(affected.blocks), "ride"))
            .join(
                affected.narrow(sources.read(ORDERS), "ride_id").selectExpr(
                    "ride_id AS ride", "distance"
                ),
                "ride",
            )
            .selectExpr(
                "*",
                f"{speed_kmh('distance', seconds_between('begin_dt', 'end_dt'))} AS speed",
            )
            .where(f"begin_dt < end_dt AND speed > {SPEED_LIMIT_KMH}")
        )
        table.upsert(alerts, affected.ids, batch, affected.blocks)

    return build_stream_writer(
        events.where("event IN ('BEGIN', 'END')"),
        warehouse,
        SPEED_ALERTS,
        process_batch,
    )


def match_pickups(
    orders: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Track each order's wait time to the first car arrival within an hour. Either record may be ingested first."""
    event_log = warehouse.table(ARRIVAL_LOG)
    table = warehouse.table(PICKUP_WAITS)
    order_times = orders.selectExpr("ride_id", "dt AS order_dt")
    arrival_times = events.where("event = 'READY'").selectExpr(
        "ride AS ride_id", "dt AS arrival_dt"
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        event_log.append(batch_df.where("arrival_dt IS NOT NULL"), batch)
        affected = OrderSet.of(batch_df, "ride_id")
        stored = affected.select(
            table.read(affected.blocks).select("ride_id", "order_dt"), "ride_id"
        )
        with cached(
            stored.unionByName(
                batch_df.where("order_dt IS NOT NULL").drop("arrival_dt")
            )
        ) as orders_to_match:
            first_arrivals = (
                lookup_join(
                    affected.narrow(event_log.read(affected.blocks), "ride_id"),
                    orders_to_match,
                    ["ride_id"],
                )
                .where("arrival_dt BETWEEN order_dt AND order_dt + INTERVAL 1 HOUR")
                .groupBy("ride_id")
                .agg(*named(ready_dt="min(arrival_dt)"))
            )
            wait_times = orders_to_match.join(
                first_arrivals, "ride_id", "left"
            ).selectExpr(
                "*", f"{whole_seconds_between('order_dt', 'ready_dt')} AS wait_seconds"
            )
            table.upsert(wait_times, affected.ids, batch, affected.blocks)

    return build_stream_writer(
        order_times.unionByName(arrival_times, allowMissingColumns=True),
        warehouse,
        PICKUP_WAITS,
        process_batch,
    )
