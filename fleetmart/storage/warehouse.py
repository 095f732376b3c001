"""Access to the tables stored under a warehouse root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.storage.scratch import create_scratch_folder
from fleetmart.storage.table import Table, TableSpec


class Warehouse:
    """A collection of tables under `root`. If `root` is omitted, an empty warehouse is created in scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_folder(spark, "warehouse")
        self._tables: dict[TableSpec, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`. It is created in storage on the first write."""
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, self.root, spec)
        return self._tables[spec]

    def read(self, spec: TableSpec, *audit_columns: str) -> DataFrame:
        """Read the table's published columns, followed by the requested `audit_columns`."""
        return (
            self.table(spec)
            .read()
            .drop(*(name for name in spec.audit if name not in audit_columns))
        )

    def require(self, spec: TableSpec) -> DataFrame:
        """Like `read`, but raise FileNotFoundError instead of returning no rows if the table was never loaded."""
        if not self.table(spec).exists():
            raise FileNotFoundError(f"{spec.name} has not been loaded into {self.root}")
        return self.read(spec)
