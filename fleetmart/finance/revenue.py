"""The denormalized rides table for analysts, and the revenue aggregates derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import to_money_total
from fleetmart.functions.times import day_of
from fleetmart.operators.intervals import lookup_version
from fleetmart.storage.table import TableSpec

RIDES_STAR = TableSpec(
    "rides_star",
    {
        "ride_id": "bigint",
        "ride_date": "date",
        "ride_start_dt": "timestamp_ntz",
        "price_amt": "decimal(12,2)",
        "car_plate_num": "string",
        "model_name": "string",
        "revision_dt": "date",
        "driver_pers_num": "string",
        "last_name": "string",
        "first_name": "string",
        "driver_license_dt": "date",
        "client_phone_num": "string",
        "client_card_num": "string",
    },
    partition_by="ride_date",
)


def join_car_version(rides: DataFrame, cars: DataFrame) -> DataFrame:
    """Add `ride_date`, plus the model and last inspection date from the active car version as of arrival."""
    active_cars = cars.where("deleted_flag = 'N'").withColumnRenamed(
        "plate_num", "car_plate_num"
    )
    ride_cols = [name for name in rides.columns if name in RIDES_STAR.columns]
    rides_with_date = rides.selectExpr(
        *ride_cols, "ride_arrival_dt", f"{day_of('ride_arrival_dt')} AS ride_date"
    )
    return lookup_version(
        rides_with_date,
        active_cars,
        ["car_plate_num"],
        "ride_arrival_dt",
        ["model_name", "revision_dt"],
    )


def denormalize_rides(
    rides: DataFrame, cars: DataFrame, drivers: DataFrame, clients: DataFrame
) -> DataFrame:
    """Join each ride to the car, driver and client dimensions as of the car's arrival time."""
    drivers = drivers.withColumnRenamed("personnel_num", "driver_pers_num")
    clients = clients.withColumnsRenamed(
        {"phone_num": "client_phone_num", "card_num": "client_card_num"}
    )
    driver_cols = ["last_name", "first_name", "driver_license_dt"]
    enriched = lookup_version(
        join_car_version(rides, cars),
        drivers,
        ["driver_pers_num"],
        "ride_arrival_dt",
        driver_cols,
    )
    enriched = lookup_version(
        enriched, clients, ["client_phone_num"], "ride_arrival_dt", ["client_card_num"]
    )
    return enriched.selectExpr(*RIDES_STAR.columns)


def aggregate_revenue(rides_with_car: DataFrame) -> DataFrame:
    """Aggregate started rides, fares and distinct clients by date and model, with subtotals and a grand total."""
    return (
        rides_with_car.where("ride_start_dt IS NOT NULL")
        .cube("ride_date", "model_name")
        .agg(
            *named(
                level_name="array('date_model', 'date', 'model', 'all')[int(grouping_id())]",
                ride_cnt="count(*)",
                fare_amt=to_money_total("sum(price_amt)"),
                client_cnt="count(DISTINCT client_phone_num)",
            )
        )
        .selectExpr("level_name", "* EXCEPT (level_name)")
    )
