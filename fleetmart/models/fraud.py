"""Flag drivers for manual fraud review. With no labelled cases, each driver is compared with the fleet baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fleetmart.fleet.working_time import SHIFT_SECONDS
from fleetmart.functions.columns import named
from fleetmart.functions.numbers import finite_or_null
from fleetmart.functions.times import DAY_SECONDS, HOUR_SECONDS, seconds_between
from fleetmart.models.order_models import MAX_DISTANCE_KM
from fleetmart.operators.ordered import preceding_max, group_and_sort
from fleetmart.storage.scratch import stage_for_reuse
from fleetmart.warehouse.driver_reports import IS_SPEEDING

# Review threshold. A driver with fleet-average rates reaches it by chance roughly once in a thousand.
REVIEW_SCORE = 4.0

_MAX_SHIFT_SECONDS = 16 * HOUR_SECONDS
_RIDE_SECONDS = seconds_between("ride_start_dt", "ride_end_dt")

# Each signal is a SQL predicate that evaluates to null where it doesn't apply.
RIDE_SIGNALS = {
    "cancelled": "ride_start_dt IS NULL",
    "speeding": IS_SPEEDING,
    "odd_distance": f"{finite_or_null('distance_val')} <= 0 OR {finite_or_null('distance_val')} > {MAX_DISTANCE_KM}",
    "odd_duration": f"{_RIDE_SECONDS} <= 0 OR {_RIDE_SECONDS} >= {DAY_SECONDS}",
}
SHIFT_SIGNALS = {
    "odd_shift": f"{SHIFT_SECONDS} <= 0 OR {SHIFT_SECONDS} > {_MAX_SHIFT_SECONDS}",
    "double_shift": "coalesce(work_start_dt < busy_until, false)",
}


def compute_fraud_scores(rides: DataFrame, waybills: DataFrame) -> DataFrame:
    """Return each driver's signal counts, overall `fraud_score` and top contributing signal (`main_signal`).

    A signal's evidence is the binomial likelihood-ratio (G) statistic of the driver's rate against the
    fleet rate, counted only when the driver's rate is higher. Unlike a raw rate, it stays low for drivers
    with few rides. The score is the square root of the summed evidence and is comparable to a z-score.
    """
    time_cols = ["work_start_dt", "work_end_dt"]
    shifts = group_and_sort(
        waybills.selectExpr("driver_pers_num", *time_cols).distinct(),
        ["driver_pers_num"],
        time_cols,
    )
    shifts = shifts.add(busy_until=preceding_max("work_end_dt")).rows()
    signal_counts = stage_for_reuse(
        _count_signal_hits(rides, RIDE_SIGNALS).unionByName(
            _count_signal_hits(shifts, SHIFT_SIGNALS)
        )
    )
    fleet_rates = signal_counts.groupBy("signal").agg(
        *named(rate="try_divide(sum(hits), sum(cases))")
    )

    hit_term = "hits * ln(hits / (cases * rate))"
    miss_term = "if(hits = cases, 0, (cases - hits) * ln((cases - hits) / (cases * (1 - rate))))"
    signal_scores = signal_counts.join(broadcast(fleet_rates), "signal").selectExpr(
        "*",
        f"if(hits > cases * rate, greatest(2 * ({hit_term} + {miss_term}), 0), 0) AS evidence",
    )
    count_exprs = {
        f"{name}_cnt": f"sum(if(signal = '{name}', hits, 0))"
        for name in RIDE_SIGNALS | SHIFT_SIGNALS
    }
    driver_scores = signal_scores.groupBy("driver_pers_num").agg(
        *named(
            ride_cnt="sum(if(signal = 'cancelled', cases, 0))",
            shift_cnt="sum(if(signal = 'odd_shift', cases, 0))",
            **count_exprs,
            fraud_score="sqrt(sum(evidence))",
            main_signal="max_by(signal, struct(evidence, signal)) FILTER (WHERE evidence > 0)",
        )
    )
    return driver_scores.selectExpr(
        "*", f"fraud_score >= {REVIEW_SCORE} AS needs_review"
    )


def _count_signal_hits(df: DataFrame, signals: Mapping[str, str]) -> DataFrame:
    """Count the applicable rows (`cases`) and matching rows (`hits`) per driver and signal."""
    count_structs = ", ".join(
        f"struct('{name}' AS signal, count_if({predicate}) AS hits, count({predicate}) AS cases)"
        for name, predicate in signals.items()
    )
    by_driver = df.where("driver_pers_num IS NOT NULL").groupBy("driver_pers_num")
    return by_driver.agg(*named(tallies=f"array({count_structs})")).selectExpr(
        "driver_pers_num", "inline(tallies)"
    )
