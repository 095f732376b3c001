"""Find the stored intervals that incoming rows can affect, without a full table scan."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage
from fleetmart.storage.table import Table

_IS_AFFECTED = (
    "coalesce(end_dt >= _since, false) AND coalesce(start_dt <= _until, true)"
)


@dataclass(frozen=True)
class AffectedRanges:
    """The per-key time ranges that incoming rows span in an interval table (start_dt, end_dt).

    The table must be bucketed by that key and partitioned by the period of end_dt. Key matching is null-safe.
    """

    table: Table
    periods: DataFrame

    @classmethod
    def of(
        cls,
        table: Table,
        df: DataFrame,
        since: str,
        until: str = "CAST(NULL AS timestamp_ntz)",
    ) -> AffectedRanges:
        """Compute each key's range from its earliest `since` to its latest `until`, open-ended by default."""
        ranges_df = df.groupBy(table.spec.bucket_by).agg(
            *named(_since=f"min({since})", _until=f"max({until})")
        )
        return cls(table, stage(ranges_df))

    def rows(self) -> DataFrame:
        """Return the stored rows that overlap their key's range. Other buckets and earlier partitions are pruned."""
        return self._select(
            self.table.partitions_reached(self.periods, "_since"), "inner", _IS_AFFECTED
        )

    def other_rows(self, partitions: Collection[str]) -> DataFrame:
        """Return the unaffected rows in `partitions`, i.e. those not returned by `rows`."""
        return self._select(partitions, "left", f"NOT ({_IS_AFFECTED})")

    def _select(
        self, partitions: Collection[str], how: str, condition: str
    ) -> DataFrame:
        df = self.table.read(partitions)
        join_key = f"struct({self.table.spec.bucket_by}) AS _key"
        ranges_df = self.periods.selectExpr(join_key, "_since", "_until")
        return (
            lookup_join(df.selectExpr("*", join_key), ranges_df, ["_key"], how)
            .where(condition)
            .select(df.columns)
        )
