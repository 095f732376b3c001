"""Reconcile the stored ride fact table with a full load, preserving existing ride ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetmart.functions.columns import digest, named, null_safe_equal
from fleetmart.operators.key_filter import KeyBloomFilter
from fleetmart.operators.numbering import number_rows
from fleetmart.storage.scratch import stage, stage_if_costly
from fleetmart.storage.table import Table
from fleetmart.warehouse.rides import RIDE_DEDUP_KEY
from fleetmart.warehouse.tables import FACT_RIDES

_COMPARED_COLUMNS = [name for name in FACT_RIDES.columns if name != "ride_id"]
_DETAIL_COLUMNS_SQL = ", ".join(
    name for name in _COMPARED_COLUMNS if name not in RIDE_DEDUP_KEY
)
_IDENTITY_HASH = f"hash({', '.join(RIDE_DEDUP_KEY)})"


def repair_rides(table: Table, wanted: DataFrame) -> DataFrame:
    """Atomically apply inserts, updates and deletes so that `table` matches `wanted`. Returns the differences.

    Updated rides keep their ride_id. Inserted rides get ids above the stored maximum, ordered by their ids
    in `wanted`, and a null run_no. Only the affected weekly partitions are rewritten.
    """
    differences = stage(
        _differences(*_find_diff_candidates(table.read(), stage_if_costly(wanted)))
    )
    partitions = table.partitions_of(differences)
    if partitions:
        (max_ride_id,) = table.largest("ride_id")
        unchanged = _exclude_ride_ids(
            table.read(partitions),
            differences.where("action <> 'insert'").select("ride_id"),
        )
        updated = differences.where("action = 'update'").selectExpr(
            "ride_id", *RIDE_DEDUP_KEY, "new.*", "run_no"
        )
        missing = differences.where("action = 'insert'").selectExpr(
            *RIDE_DEDUP_KEY, "new.*", "run_no", "wanted_id"
        )
        inserted = number_rows(
            missing, ["wanted_id"], "ride_id", max_ride_id or 0
        ).drop("wanted_id")
        table.replace(
            unchanged.unionByName(updated).unionByName(inserted), partitions=partitions
        )
    return differences.selectExpr(
        "ride_arrival_dt",
        "ride_end_dt",
        "car_plate_num",
        "action",
        "ride_id AS stored_ride_id",
        "old.driver_pers_num AS old_driver",
        "new.driver_pers_num AS new_driver",
        "coalesce(new, old).price_amt AS price_amt",
    )


def _find_diff_candidates(
    stored: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter most unchanged rides out of both inputs, shuffling only their digests.

    Rows are selected by the hash of their deduplication key, so all rows sharing a candidate's key are retained.
    """
    hash_columns = [*named(key=_IDENTITY_HASH), *digest(_COMPARED_COLUMNS)]
    old = stored.select(hash_columns).alias("old")
    new = wanted.select(hash_columns).alias("new")
    joined = old.join(
        new,
        expr(" AND ".join(f"old.{name} = new.{name}" for name in old.columns)),
        "full",
    )
    bloom_filter = KeyBloomFilter.of(
        joined.where("old.key IS NULL OR new.key IS NULL"), "coalesce(old.key, new.key)"
    )
    return bloom_filter.possible(stored, _IDENTITY_HASH), bloom_filter.possible(
        wanted, _IDENTITY_HASH
    )


def _exclude_ride_ids(rides: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join `rides` with `ids` on ride_id. A Bloom filter limits the shuffle even if `ids` is too large to broadcast."""
    bloom_filter = KeyBloomFilter.of(ids, "ride_id")
    false_positives = bloom_filter.possible(rides, "ride_id").join(
        ids, "ride_id", "left_anti"
    )
    return bloom_filter.ruled_out(rides, "ride_id").unionByName(false_positives)


def _differences(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    stored = stored.selectExpr(
        *RIDE_DEDUP_KEY, "ride_id", "run_no", f"struct({_DETAIL_COLUMNS_SQL}) AS old"
    ).alias("stored")
    wanted = wanted.selectExpr(
        *RIDE_DEDUP_KEY, "ride_id AS wanted_id", f"struct({_DETAIL_COLUMNS_SQL}) AS new"
    ).alias("wanted")
    return (
        stored.join(wanted, null_safe_equal("stored", "wanted", RIDE_DEDUP_KEY), "full")
        .where("NOT old <=> new")
        .selectExpr(
            *(
                f"coalesce(stored.{name}, wanted.{name}) AS {name}"
                for name in RIDE_DEDUP_KEY
            ),
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
            "ride_id",
            "wanted_id",
            "run_no",
            "old",
            "new",
        )
    )
