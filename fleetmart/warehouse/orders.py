"""Filter rows by order id and derive order milestones from events."""

from __future__ import annotations

from dataclasses import dataclass
from heapq import nlargest
from itertools import accumulate, batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.columns import named
from fleetmart.operators.skew import lookup_join

# Live tables are partitioned by blocks of consecutive order ids. Block numbers wrap around to cap the partition count.
ORDERS_PER_BLOCK = 2**18
_BLOCK_NUMBERS = 4096

# Every scanned row is tested against every range, so the range count must not grow with the number of orders.
_MAX_SCAN_RANGES = 16


def order_block(id_column: str) -> str:
    """Return a SQL expression for the block number of the order id in `id_column`."""
    return f"pmod({id_column} div {ORDERS_PER_BLOCK}, {_BLOCK_NUMBERS})"


@dataclass(frozen=True)
class OrderSet:
    """Distinct order ids, with the min and max id in each block.

    Ids mostly increase over time, so the ranges enable file skipping, and an old order adds only its own range.
    """

    ids: DataFrame
    range_of_block: dict[str, tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> OrderSet:
        """Build an `OrderSet` from the order ids in `id_column`."""
        ranges = (
            df.groupBy(*named(block=order_block(id_column)))
            .agg(F.min(id_column), F.max(id_column))
            .collect()
        )
        return cls(
            df.selectExpr(id_column).distinct(),
            {str(block): (low, high) for block, low, high in ranges},
        )

    @property
    def blocks(self) -> list[str]:
        """The partitions that hold these orders in a table partitioned by `order_block`."""
        return list(self.range_of_block)

    @property
    def ranges(self) -> list[tuple[int, int]]:
        """Up to `_MAX_SCAN_RANGES` id ranges that cover these orders and skip the widest gaps between blocks."""
        if not self.range_of_block:
            return []
        lows, highs = zip(*sorted(self.range_of_block.values()))
        gaps = [
            (end, start)
            for end, start in zip(accumulate(highs, max), lows[1:])
            if start > end + 1
        ]
        widest_gaps = sorted(
            nlargest(_MAX_SCAN_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        return list(
            batched([lows[0], *chain.from_iterable(widest_gaps), max(highs)], 2)
        )

    def narrow(self, df: DataFrame, id_column: str) -> DataFrame:
        """Pre-filter `df` to the id ranges. This is sufficient when a join with these orders follows."""
        predicates = [
            f"{id_column} >= {low} AND {id_column} <= {high}"
            for low, high in self.ranges
        ]
        return df.where(" OR ".join(predicates) or "false")

    def select(self, df: DataFrame, id_column: str) -> DataFrame:
        """Filter `df` to exactly these order ids."""
        return lookup_join(
            self.narrow(df, id_column),
            self.ids.toDF(id_column),
            [id_column],
            "left_semi",
        )


def order_milestones(events: DataFrame) -> DataFrame:
    """Return the earliest time of each event type per `ride`: ready_dt, begin_dt, end_dt and cancel_dt."""
    aggregations = {
        f"{event.lower()}_dt": f"min(if(event = '{event}', dt, NULL))"
        for event in ("READY", "BEGIN", "END", "CANCEL")
    }
    return events.groupBy("ride").agg(*named(**aggregations))


def with_milestones(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Left join orders to their `order_milestones`."""
    return orders.join(
        order_milestones(events).withColumnRenamed("ride", "ride_id"), "ride_id", "left"
    )


def get_completed_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return the orders that have an END event."""
    completed_ids = (
        events.where("event = 'END'").selectExpr("ride AS ride_id").distinct()
    )
    return orders.join(completed_ids, "ride_id")
