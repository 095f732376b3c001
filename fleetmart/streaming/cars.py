"""Streaming jobs for live tables derived only from car events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetmart.fleet.sessions import (
    SESSION_COLUMNS,
    SESSION_GAP,
    build_hourly_intervals,
    merge_into_sessions,
    filter_events_with_plate,
)
from fleetmart.functions.columns import named, null_safe_equal
from fleetmart.functions.text import trim_white_space
from fleetmart.functions.times import week_start
from fleetmart.storage.reach import AffectedRanges
from fleetmart.storage.scratch import cached, stage
from fleetmart.storage.table import Batch, TableSpec
from fleetmart.storage.warehouse import Warehouse
from fleetmart.streaming.feeds import build_stream_writer

_EVENT_KEY_COLUMNS = {
    "ride": "bigint",
    "event": "string",
    "dt": "timestamp_ntz",
    "car_plate_num": "string",
}

DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    {**_EVENT_KEY_COLUMNS, "movement_id": "bigint"},
    partition_by=week_start("dt"),
)
CAR_STATUS = TableSpec(
    "car_status",
    {
        "car_plate_num": "string",
        "status": "string",
        "last_dt": "timestamp_ntz",
        "last_ride": "bigint",
        "event_cnt": "bigint",
    },
)
CAR_SESSIONS = TableSpec(
    "car_sessions",
    SESSION_COLUMNS,
    partition_by=week_start("end_dt"),
    bucket_by="car_plate_num",
)

# A car's status after each event type.
STATUS_BY_EVENT = {
    "READY": "waiting",
    "BEGIN": "driving",
    "END": "free",
    "CANCEL": "free",
}


def drop_resent_events(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate events, keeping the first. Duplicates share a timestamp, so only that week's partition is read."""
    table = warehouse.table(DISTINCT_EVENTS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated = (
            batch_df.groupBy(*_EVENT_KEY_COLUMNS)
            .agg(*named(movement_id="min(movement_id)"))
            .alias("new")
        )
        stored = table.read(table.partitions_of(batch_df)).alias("stored")
        table.append(
            deduplicated.join(
                stored,
                null_safe_equal("new", "stored", _EVENT_KEY_COLUMNS),
                "left_anti",
            ),
            batch,
        )

    cleaned = events.selectExpr(
        "movement_id",
        "ride",
        "event",
        "dt",
        f"{trim_white_space('car_plate_num')} AS car_plate_num",
    )
    return build_stream_writer(cleaned, warehouse, DISTINCT_EVENTS, process_batch)


def track_car_status(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each car's latest status. State is bounded at one row per car, so it is kept in Spark's state store."""
    table = warehouse.table(CAR_STATUS)
    when_clauses = " ".join(
        f"WHEN '{event}' THEN '{status}'" for event, status in STATUS_BY_EVENT.items()
    )
    latest_status = (
        filter_events_with_plate(events)
        .selectExpr("*", f"CASE event {when_clauses} END AS status")
        .where("status IS NOT NULL")
        .groupBy("car_plate_num")
        .agg(
            *named(
                latest="max(struct(dt, movement_id, ride, status))",
                event_cnt="count(*)",
            )
        )
        .selectExpr(
            "car_plate_num",
            "latest.status",
            "latest.dt AS last_dt",
            "latest.ride AS last_ride",
            "event_cnt",
        )
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        # Spark commits state only once a batch is fully consumed, so count it even if it was already written.
        with cached(updates):
            updates.count()
            table.upsert(updates, updates.select("car_plate_num"), batch)

    return build_stream_writer(
        latest_status, warehouse, CAR_STATUS, process_batch
    ).outputMode("update")


def track_car_sessions(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Sessionize each car's events. A late event can extend a stored session or merge two sessions."""
    table = warehouse.table(CAR_SESSIONS)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        intervals = stage(build_hourly_intervals(batch_df))
        gap = f"INTERVAL {SESSION_GAP.total_seconds()} SECONDS"
        affected_ranges = AffectedRanges.of(
            table, intervals, since=f"start_dt - {gap}", until=f"end_dt + {gap}"
        )
        affected_sessions = stage(affected_ranges.rows())
        partitions = table.partitions_of(affected_sessions)
        sessions = merge_into_sessions(affected_sessions.unionByName(intervals))
        table.replace(
            affected_ranges.other_rows(partitions).unionByName(sessions),
            batch,
            partitions,
        )

    return build_stream_writer(events, warehouse, CAR_SESSIONS, process_batch)
