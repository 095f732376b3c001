"""Change tracking, daily snapshots and ride compliance checks based on car and driver history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.times import day_of
from fleetmart.operators.intervals import lookup_version
from fleetmart.operators.ordered import (
    lead_value,
    group_and_sort,
    lag_value,
    row_number,
)
from fleetmart.warehouse.dimensions import DRIVER_HISTORY

AUDITED_ATTRIBUTES = (
    "first_name",
    "last_name",
    "middle_name",
    "card_num",
    "driver_license_dt",
    "birth_dt",
)


def find_attribute_changes(driver_states: DataFrame) -> DataFrame:
    """Return one row per driver version and audited attribute that changed from the previous version."""
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string({name})"
        for name in AUDITED_ATTRIBUTES
    )
    return (
        DRIVER_HISTORY.in_order(DRIVER_HISTORY.versions(driver_states))
        .add(
            version_no=row_number(),
            before=lag_value(f"struct({', '.join(AUDITED_ATTRIBUTES)})"),
        )
        .rows()
        .selectExpr(
            "*",
            f"stack({len(AUDITED_ATTRIBUTES)}, {stack_args}) AS (attribute_name, old_value, new_value)",
        )
        .where("version_no > 1 AND NOT old_value <=> new_value")
        .selectExpr(
            "personnel_num",
            "version_no",
            "attribute_name",
            "start_dt AS changed_dt",
            "old_value",
            "new_value",
        )
    )


def build_daily_fleet_snapshot(
    car_pool: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count active and retired cars by model at the end of each day in the date range."""
    order_by = [
        "update_dt",
        "landed_dt",
        "model NULLS LAST",
        "revision_dt NULLS LAST",
        "finished_flg NULLS LAST",
    ]
    car_versions = (
        group_and_sort(car_pool, ["plate_num"], order_by)
        .add(next_dt=lead_value("update_dt"))
        .rows()
    )
    interval_counts = car_versions.groupBy(
        "finished_flg",
        *named(
            model_name="model",
            from_day=f"greatest({day_of('update_dt')}, DATE '{first_day}')",
            to_day=f"least(date_sub({day_of('next_dt')}, 1), DATE '{last_day}')",
        ),
    ).agg(*named(cars="count(*)", revision_dt="min(revision_dt)"))
    return (
        interval_counts.where("from_day <= to_day")
        .selectExpr("*", "explode(sequence(0, datediff(to_day, from_day))) AS day_no")
        .groupBy(*named(snapshot_dt="date_add(from_day, day_no)"), "model_name")
        .agg(
            *named(
                car_cnt="sum(cars)",
                active_cnt="sum(if(finished_flg = 'N', cars, 0))",
                retired_cnt="sum(if(finished_flg = 'Y', cars, 0))",
                oldest_revision_dt="min(if(finished_flg = 'N', revision_dt, NULL))",
            )
        )
    )


def find_compliance_violations(
    rides: DataFrame, drivers: DataFrame, car_pool: DataFrame
) -> DataFrame:
    """Return one row per started ride and violated rule, using the car and driver records as of arrival."""
    driver_versions = drivers.selectExpr(
        "*", "personnel_num AS driver_pers_num", "true AS is_known_driver"
    )
    car_versions = (
        car_pool.groupBy(*named(car_plate_num="plate_num", start_dt="update_dt"))
        .agg(*named(is_retired="bool_or(finished_flg <=> 'Y')"))
        .selectExpr("*", "CAST(NULL AS timestamp_ntz) AS end_dt")
    )
    ride_cols = ("ride_arrival_dt", "driver_pers_num", "car_plate_num")
    started_rides = rides.where("ride_start_dt IS NOT NULL").selectExpr(
        "ride_id", *ride_cols
    )
    enriched = lookup_version(
        started_rides,
        car_versions,
        ["car_plate_num"],
        "ride_arrival_dt",
        ["is_retired"],
    )
    enriched = lookup_version(
        enriched,
        driver_versions,
        ["driver_pers_num"],
        "ride_arrival_dt",
        ["is_known_driver", "driver_license_dt"],
    )
    violations_expr = f"""array(
        CASE WHEN driver_pers_num IS NULL THEN 'no_waybill'
             WHEN is_known_driver IS NULL THEN 'unknown_driver'
             WHEN driver_license_dt < {day_of("ride_arrival_dt")} THEN 'expired_license' END,
        CASE WHEN is_retired IS NULL THEN 'unknown_car'
             WHEN is_retired THEN 'retired_car' END)"""
    return enriched.selectExpr(
        "ride_id", f"explode({violations_expr}) AS finding", *ride_cols
    ).where("finding IS NOT NULL")
