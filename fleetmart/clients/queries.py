"""Client queries over the sources in `data`. Tables are written to `warehouse_dir`, or to scratch storage by default."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmart.clients.accounts import group_accounts_by_shared_card
from fleetmart.clients.activity import (
    DAILY_CLIENT_SKETCHES,
    estimate_active_clients,
    daily_client_sketches,
    compute_weekly_retention,
)
from fleetmart.clients.erasure import erase_clients
from fleetmart.clients.registers import (
    COMPACT_CLIENTS,
    CURRENT_CLIENTS,
    build_compact_client_dimension,
    upsert_clients,
)
from fleetmart.defaults import AS_OF, EARLIER_RUN, ERASURE_CUT_OFF
from fleetmart.functions.times import timestamp_literal
from fleetmart.plans.marts import Marts
from fleetmart.plans.nightly import run_warehouse
from fleetmart.sources.inputs import SourceData, Sources
from fleetmart.storage.warehouse import Warehouse
from fleetmart.warehouse.tables import REP_CLIENTS_HIST


def client_current_upsert(
    spark: SparkSession, data: SourceData, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Return one current row per client, upserted in two batches: orders landed by `earlier_run`, then the rest."""
    orders = Marts.open(spark, data).orders
    warehouse = Warehouse(spark)
    upsert_clients(
        warehouse,
        orders.where(f"landed_dt <= {timestamp_literal(earlier_run)}"),
        batch_no=1,
    )
    upsert_clients(
        warehouse,
        orders.where(f"landed_dt > {timestamp_literal(earlier_run)}"),
        batch_no=2,
    )
    return warehouse.read(CURRENT_CLIENTS)


def dim_clients_compact(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 client dimension that starts a new version only when the card changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(COMPACT_CLIENTS).replace(
        build_compact_client_dimension(Marts.open(spark, data).orders)
    )
    return warehouse.read(COMPACT_CLIENTS)


def client_accounts(spark: SparkSession, data: SourceData) -> DataFrame:
    """Group phone numbers into accounts linked directly or transitively by shared cards."""
    return group_accounts_by_shared_card(Marts.open(spark, data).orders)


def client_retention(spark: SparkSession, data: SourceData) -> DataFrame:
    """Return the share of each weekly cohort of new clients that orders again in later weeks."""
    return compute_weekly_retention(Marts.open(spark, data).orders)


def active_clients_approx(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches and use them to estimate distinct clients per day, week and month."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(DAILY_CLIENT_SKETCHES).replace(
        daily_client_sketches(Marts.open(spark, data).orders)
    )
    return estimate_active_clients(warehouse.read(DAILY_CLIENT_SKETCHES))


def client_erasure(
    spark: SparkSession,
    data: SourceData,
    warehouse_dir: str | None = None,
    cut_off: datetime = ERASURE_CUT_OFF,
) -> DataFrame:
    """Erase clients with no orders since `cut_off`, loading a scratch warehouse first if `warehouse_dir` is None."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        run_warehouse(
            Sources.of(spark, data), warehouse, AS_OF, only=[REP_CLIENTS_HIST]
        )
    return erase_clients(warehouse, cut_off)
