"""Slowly changing dimensions (SCD Type 2) for cars, drivers and clients.

Every source row creates a version, even if no attribute changed. A version is valid from its start_dt
until the start of the next version with the same key; the current version ends at `OPEN_END`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetmart.functions.text import lone_space_as_empty, remove_white_space
from fleetmart.functions.times import OPEN_END, timestamp_literal
from fleetmart.operators.ordered import OrderedGroups, lead_value, group_and_sort
from fleetmart.sources.tables import CAR_POOL, DRIVERS, ORDERS, SourceTable
from fleetmart.storage.reach import AffectedRanges
from fleetmart.storage.scratch import stage
from fleetmart.storage.table import Batch, Table, TableSpec
from fleetmart.warehouse.run import Run
from fleetmart.warehouse.tables import DIM_CARS, DIM_CLIENTS, DIM_DRIVERS

_OPEN_END = timestamp_literal(OPEN_END)
_SCD2_CLOSE_EXPRS = {
    "deleted_flag": "if(next_start_dt IS NULL, 'N', 'Y')",
    "end_dt": f"coalesce(next_start_dt, {_OPEN_END})",
}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A mapping from a source table to an SCD Type 2 dimension.

    `attributes` project a source row to a version. Versions are grouped by `chain_by` and ordered
    by start_dt, then `tie_breaks`. `validity` derives the validity columns from `next_start_dt`.
    """

    table: TableSpec
    source: SourceTable
    attributes: tuple[str, ...]
    chain_by: tuple[str, ...]
    tie_breaks: tuple[str, ...]
    validity: dict[str, str]

    @property
    def key(self) -> str:
        """The business key column that identifies a car, driver or client."""
        return self.chain_by[0]

    def versions(self, source_df: DataFrame) -> DataFrame:
        """Return one version per source row, without the validity columns."""
        return source_df.selectExpr(*self.attributes)

    def in_order(self, versions: DataFrame, *extra_tie_breaks: str) -> OrderedGroups:
        """Group the versions by `chain_by` and sort each group chronologically."""
        sort_keys = [
            "start_dt",
            *(f"{name} NULLS LAST" for name in self.tie_breaks),
            *extra_tie_breaks,
        ]
        return group_and_sort(versions, self.chain_by, sort_keys)

    def chain(self, versions: DataFrame, *extra_tie_breaks: str) -> DataFrame:
        """Add the validity columns."""
        with_next_start = (
            self.in_order(versions, *extra_tie_breaks)
            .add(next_start_dt=lead_value("start_dt"))
            .rows()
        )
        validity_exprs = (f"{expr} AS {name}" for name, expr in self.validity.items())
        return with_next_start.selectExpr("* EXCEPT (next_start_dt)", *validity_exprs)

    def build(self, source_df: DataFrame) -> DataFrame:
        """Build the full dimension from `source_df`."""
        return self.chain(self.versions(source_df)).drop(*self.table.audit)

    def extend(self, table: Table, versions: DataFrame, batch: Batch) -> None:
        """Add `versions` that are newer than all stored ones. Only the open versions are read and rewritten."""
        partitions = table.partitions_since(OPEN_END)
        stored = table.read(partitions).drop(*self.validity)
        table.replace(
            self.chain(stored.unionByName(versions, allowMissingColumns=True)),
            batch,
            partitions,
        )

    def merge(
        self,
        table: Table,
        versions: DataFrame,
        merge_no: int,
        batch: Batch | None = None,
    ) -> None:
        """Merge `versions` of any age, tagged with `merge_no`. Stored versions they shorten get it as revision_no.

        Validity is recomputed only for the affected keys, starting at each key's earliest new start_dt.
        Only partitions that contain a changed version are rewritten.
        """
        affected_ranges = AffectedRanges.of(
            table, versions, f"least(start_dt, {_OPEN_END})"
        )
        validity_struct = f"struct({', '.join(self.validity)})"
        stored = affected_ranges.rows().selectExpr(
            "*",
            f"{validity_struct} AS _before",
            f"{table.partition_of_row()} AS _partition",
        )
        incoming = versions.selectExpr("*", f"{merge_no} AS merge_no")
        merged = self.chain(
            stored.drop(*self.validity).unionByName(incoming, True),
            "_before.end_dt NULLS LAST",
        )
        merged = stage(
            merged.selectExpr(
                "* EXCEPT (_before)", f"_before <> {validity_struct} AS _is_cut"
            )
        )

        partitions = [
            row["_partition"]
            for row in merged.where("_is_cut").select("_partition").distinct().collect()
        ]
        revised = merged.where(
            col("_partition").isNull() | col("_partition").isin(partitions)
        ).selectExpr(
            "* EXCEPT (revision_no, _partition, _is_cut)",
            f"if(_is_cut, {merge_no}, revision_no) AS revision_no",
        )
        table.replace(
            affected_ranges.other_rows(partitions).unionByName(revised),
            batch,
            partitions,
        )


# A car's deleted_flag comes directly from the source. Only in-service versions ('N') close each other:
# a decommissioned version stays open and doesn't close the previous one.
CAR_HISTORY = Dimension(
    DIM_CARS,
    CAR_POOL,
    attributes=(
        "plate_num",
        "update_dt AS start_dt",
        "model AS model_name",
        "revision_dt",
        "finished_flg AS deleted_flag",
        "landed_dt",
    ),
    chain_by=("plate_num", "deleted_flag"),
    tie_breaks=("landed_dt", "model_name", "revision_dt"),
    validity={
        "end_dt": f"coalesce(if(deleted_flag = 'N', next_start_dt, NULL), {_OPEN_END})"
    },
)

# A driver's business key is the licence number with whitespace removed.
DRIVER_HISTORY = Dimension(
    DIM_DRIVERS,
    DRIVERS,
    attributes=(
        f"{remove_white_space('driver_license')} AS personnel_num",
        "update_dt AS start_dt",
        "driver_license AS driver_license_num",
        "first_name",
        "last_name",
        "middle_name",
        "driver_valid_to AS driver_license_dt",
        f"{lone_space_as_empty('card_num')} AS card_num",
        "birth_dt",
        "landed_dt",
        "card_num AS source_card_num",
    ),
    chain_by=("personnel_num",),
    tie_breaks=(
        "landed_dt",
        "driver_license_num",
        "first_name",
        "last_name",
        "middle_name",
        "driver_license_dt",
        "source_card_num",
        "birth_dt",
    ),
    validity=_SCD2_CLOSE_EXPRS,
)

# There is no client source table, so versions are derived from the phone number and card on each order.
CLIENT_HISTORY = Dimension(
    DIM_CLIENTS,
    ORDERS,
    attributes=(
        "client_phone AS phone_num",
        "dt AS start_dt",
        f"{lone_space_as_empty('card_num')} AS card_num",
        "landed_dt",
        "ride_id AS order_id",
    ),
    chain_by=("phone_num",),
    tie_breaks=("order_id",),
    validity=_SCD2_CLOSE_EXPRS,
)


def load_dimension(dimension: Dimension, run: Run) -> None:
    """Load source rows newer than the high-water mark (the latest start_dt) and close the versions they supersede.

    Late-arriving rows with an older timestamp are skipped; see `fleetmart.corrections`.
    """
    table = run.warehouse.table(dimension.table)
    (high_water_mark,) = table.largest("start_dt")
    versions = run.stamp(
        dimension.versions(run.sources.read(dimension.source, after=high_water_mark))
    )
    dimension.extend(table, versions, run.batch)
