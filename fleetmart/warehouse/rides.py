"""Build the ride fact table from orders and car events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from fleetmart.functions.columns import null_safe_equal
from fleetmart.functions.text import trim_white_space
from fleetmart.functions.times import timestamp_literal
from fleetmart.operators.intervals import DeduplicationRule
from fleetmart.operators.numbering import number_rows
from fleetmart.operators.ordered import (
    OrderedGroups,
    WindowFunction,
    lead_value,
    last_non_null,
    group_and_sort,
    lag_value,
    running_sum,
    union_timeline,
)
from fleetmart.operators.skew import lookup_join
from fleetmart.sources.inputs import Sources
from fleetmart.storage.table import Table
from fleetmart.warehouse.run import Run
from fleetmart.warehouse.tables import FACT_RIDES, FACT_WAYBILLS
from fleetmart.warehouse.waybills import (
    read_waybills_after,
    with_driver,
    with_waybill_candidates,
)

# Rows that match on these columns (using null-safe equality) are duplicates of the same ride.
RIDE_DEDUP_KEY = ("car_plate_num", "ride_arrival_dt", "ride_end_dt")

# The high-water mark is an arrival time, but orders are placed and shifts begin before the car arrives.
ORDER_LOOKBACK = timedelta(hours=1)
SHIFT_LOOKBACK = timedelta(days=1)

# Order columns included in the fact table.
ORDER_DETAILS = (
    "point_from AS point_from_txt",
    "point_to AS point_to_txt",
    "distance AS distance_val",
    "price AS price_amt",
    "client_phone AS client_phone_num",
)


def build_event_sequences(
    events: DataFrame, orders: DataFrame, *order_columns: str
) -> DataFrame:
    """Return each event of a known order with the next two events received, if they form a finished ride.

    Excludes sequences made of only an order's last event, or its last two if they are READY, BEGIN (in progress)
    or BEGIN, END (already covered by the sequence starting at READY). `order_columns` are joined from the order.
    """
    sequences = _build_finished_sequences(
        group_and_sort(_as_first_events(events), ["ride"], ["movement_id"])
    ).rows()
    return lookup_join(
        sequences,
        orders.selectExpr("ride_id AS ride", *order_columns),
        ["ride"],
        sized_like=events,
    )


def derive_ride_times(sequences: DataFrame) -> DataFrame:
    """Derive arrival, start and end times from event sequences and trim the plate. Cancelled rides have no start."""
    return sequences.selectExpr(
        "* EXCEPT (car_plate_num, first_event, second_event, third_event, first_dt, second_dt, third_dt)",
        f"{trim_white_space('car_plate_num')} AS car_plate_num",
        "first_dt AS ride_arrival_dt",
        "if(second_event = 'CANCEL', NULL, second_dt) AS ride_start_dt",
        "if(second_event = 'CANCEL', second_dt, third_dt) AS ride_end_dt",
    )


def build_candidate_rides(
    events: DataFrame, orders: DataFrame, after_id: int = 0
) -> DataFrame:
    """Build rides from event sequences and assign each a ride_id, without deduplicating. `ride` is the order id.

    Each order sorts before its events, so a single sort finds known orders, builds sequences and assigns ids.
    """
    known_orders = orders.where("ride_id IS NOT NULL").selectExpr(
        "ride_id AS ride", "1 AS placed"
    )
    timeline = union_timeline(_as_first_events(events), known_orders)
    groups = group_and_sort(
        timeline, ["ride"], ["placed NULLS LAST", "movement_id"], by_range=True
    )
    sequences = _build_finished_sequences(
        groups, order_cnt=running_sum("placed")
    ).where("placed IS NULL AND order_cnt > 0")
    per_order = sequences.rows().selectExpr(
        "*", "explode(sequence(1, order_cnt)) AS order_no"
    )
    rides = derive_ride_times(per_order.drop("placed", "order_cnt", "order_no"))
    sort_columns = ["ride", "movement_id"]
    return number_rows(
        rides,
        sort_columns,
        "ride_id",
        after_id,
        groups.in_key_ranges,
        without=["movement_id"],
    )


def deduplicate_rides(candidates: DataFrame) -> DataFrame:
    """Deduplicate on `RIDE_DEDUP_KEY`, keeping the candidate with the smallest ride_id."""
    # Spark also applies this rank limit before the shuffle, so heavily duplicated keys don't skew a task.
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(RIDE_DEDUP_KEY)} ORDER BY ride_id) AS copy_no"
    return (
        candidates.selectExpr("*", row_number_expr).where("copy_no = 1").drop("copy_no")
    )


def deduplicate_and_assign_drivers(
    candidates: DataFrame, waybills: DataFrame
) -> DataFrame:
    """Deduplicate as in `deduplicate_rides` and assign drivers, using a single shuffle by plate number."""
    return with_driver(
        candidates,
        waybills,
        "ride_arrival_dt",
        DeduplicationRule(alike=["ride_end_dt"], by="ride_id"),
    )


def with_order_details(
    rides: DataFrame, orders: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Replace the `ride` column with the `ORDER_DETAILS` columns. `rides` is a subset of `candidates`.

    Addresses make up most of the row size, so they are joined after all other shuffles.
    """
    is_duplicate_expr = (
        "lag(ride) OVER (PARTITION BY ride ORDER BY ride) IS NOT NULL AS is_repeat"
    )
    details = (
        orders.selectExpr("ride_id AS ride", *ORDER_DETAILS)
        .selectExpr("*", is_duplicate_expr)
        .where("NOT is_repeat")
    )
    return lookup_join(rides, details, ["ride"], sized_like=candidates).drop(
        "ride", "is_repeat"
    )


def build_rides(
    events: DataFrame, orders: DataFrame, waybills: DataFrame | None = None
) -> DataFrame:
    """Build the ride fact rows of an initial load. The driver column is omitted if `waybills` is None."""
    candidates = build_candidate_rides(events, orders)
    rides = (
        deduplicate_rides(candidates)
        if waybills is None
        else deduplicate_and_assign_drivers(candidates, waybills)
    )
    return with_order_details(rides, orders, candidates)


def find_duplicate_rides(candidates: DataFrame) -> DataFrame:
    """Return the candidates that `deduplicate_rides` drops, each with the ids of the retained row."""
    return (
        group_and_sort(
            candidates.selectExpr("ride_id", "ride", *RIDE_DEDUP_KEY),
            RIDE_DEDUP_KEY,
            ["ride_id"],
        )
        .add(previous_id=lag_value("ride_id"))
        .add(kept=last_non_null("if(previous_id IS NULL, struct(ride_id, ride), NULL)"))
        .where("previous_id IS NOT NULL")
        .rows()
        .selectExpr(
            "ride_id",
            "ride",
            "kept.ride_id AS kept_ride_id",
            "kept.ride AS kept_ride",
            *RIDE_DEDUP_KEY,
        )
    )


def lookup_arrival_drivers(events: DataFrame, waybills: DataFrame) -> DataFrame:
    """Return each READY event with the count of waybills covering it, and the selected waybill and driver."""
    arrivals = events.where("event = 'READY'").selectExpr(
        "movement_id",
        "ride",
        "dt AS arrival_dt",
        f"{trim_white_space('car_plate_num')} AS car_plate_num",
    )
    return with_waybill_candidates(arrivals, waybills, "arrival_dt")


def extract_since(
    sources: Sources, high_water_mark: datetime | None, exact: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Extract the orders and events needed for an incremental load.

    `high_water_mark` is the latest stored arrival time. If `exact` is false, extra rows may be included.
    """
    return sources.recent_orders_and_events(
        high_water_mark and high_water_mark - ORDER_LOOKBACK, exact
    )


def load_rides(run: Run) -> None:
    """Append rides for recent orders, skipping already stored rides that the lookback window reads again."""
    table = run.warehouse.table(FACT_RIDES)
    high_water_mark, last_id = table.largest("ride_arrival_dt", "ride_id")
    orders, events = extract_since(run.sources, high_water_mark, exact=False)
    candidates = build_candidate_rides(events, orders, last_id or 0)
    rides = deduplicate_and_assign_drivers(
        candidates,
        read_waybills_after(
            run.warehouse, high_water_mark and high_water_mark - SHIFT_LOOKBACK
        ),
    )
    if high_water_mark is not None:
        rides = _exclude_stored_rides(rides, table, candidates)
    run.append(FACT_RIDES, with_order_details(rides, orders, candidates))


def _exclude_stored_rides(
    rides: DataFrame, table: Table, candidates: DataFrame
) -> DataFrame:
    """Anti-join `rides` against `table`, ignoring stored rides that arrived before the earliest candidate."""
    (min_arrival_dt,) = candidates.selectExpr("min(ride_arrival_dt)").first()
    stored = table.read(table.partitions_of(candidates))
    if min_arrival_dt is not None:
        stored = stored.where(f"ride_arrival_dt >= {timestamp_literal(min_arrival_dt)}")
    return rides.alias("new").join(
        stored.alias("stored"),
        null_safe_equal("new", "stored", RIDE_DEDUP_KEY),
        "left_anti",
    )


def _as_first_events(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "movement_id", "ride", "car_plate_num", "event AS first_event", "dt AS first_dt"
    )


def _build_finished_sequences(
    events: OrderedGroups, **extra_columns: WindowFunction
) -> OrderedGroups:
    return (
        events.add(
            second_event=lead_value("first_event"),
            second_dt=lead_value("first_dt"),
            **extra_columns,
        )
        .add(third_event=lead_value("second_event"), third_dt=lead_value("second_dt"))
        .where("""third_event IS NOT NULL OR second_event IS NOT NULL
               AND NOT (first_event = 'READY' AND second_event = 'BEGIN')
               AND NOT (first_event = 'BEGIN' AND second_event = 'END')""")
    )
