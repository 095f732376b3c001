"""Run context passed to each load step."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from fleetmart.sources.inputs import Sources
from fleetmart.storage.table import Batch, TableSpec
from fleetmart.storage.warehouse import Warehouse

NIGHTLY_WRITER = "nightly"


@dataclass(frozen=True)
class Run:
    """Context for one numbered run of the warehouse load."""

    sources: Sources
    warehouse: Warehouse
    as_of: date
    number: int

    @property
    def batch(self) -> Batch:
        """The batch id recorded with writes, so that a restarted run can detect steps already committed."""
        return Batch(NIGHTLY_WRITER, self.number)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's number as the `run_no` audit column."""
        return df.selectExpr("*", f"{self.number} AS run_no")

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append `df` to a table, tagged with this run's number."""
        self.warehouse.table(spec).append(self.stamp(df), self.batch)

    def quarantine(self, spec: TableSpec, df: DataFrame) -> None:
        """Write this run's rejected records, overwriting those from any earlier attempt at the same run."""
        self.warehouse.table(spec).replace(
            self.stamp(df), partitions=[str(self.number)]
        )
