"""Tests for model accuracy on held-out orders and robustness to edge-case and missing input."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from fleetmart.defaults import AS_OF, TRAINING_END
from fleetmart.definitions import load_definition
from fleetmart.finance.queries import ride_payment_settlement
from fleetmart.models import order_models, queries
from fleetmart.models.forecast import forecast_week
from fleetmart.models.fraud import RIDE_SIGNALS, SHIFT_SIGNALS, compute_fraud_scores
from fleetmart.plans.marts import Marts
from fleetmart.sources.tables import ORDERS
from fleetmart.warehouse.tables import FACT_RIDES, FACT_WAYBILLS
from tests.builders import frame
from tests.support import connect, collect_sorted_rows, run_cases_concurrently

PREDICTION_COLUMNS = {
    queries.fare_model: "predicted_price",
    queries.ride_duration_model: "predicted_seconds",
    queries.cancellation_model: "cancel_prob",
    queries.nonpayment_model: "unpaid_prob",
    queries.demand_forecast: "forecast",
    queries.client_segments: "segment",
    queries.driver_fraud_scores: "fraud_score",
}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def relative_mae(actual, predicted, baseline):
    """Return the mean absolute error of `predicted` divided by that of `baseline`."""
    actual = actual.astype(float)
    return np.abs(actual - predicted).mean() / np.abs(actual - baseline).mean()


def roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_fare_model_beats_median_baseline(spark, data_dir):
    median_sql = (
        f"SELECT median(price) FROM rides WHERE price > 0 AND dt < '{TRAINING_END}'"
    )
    [(median,)] = connect(data_dir).sql(median_sql).fetchall()
    scored = queries.fare_model(spark, data_dir).toPandas()
    assert relative_mae(scored.price, scored.predicted_price, float(median)) < 0.45


def test_duration_model_beats_median_baseline(spark, data_dir):
    training_sql = (
        f"({load_definition('order_milestones')}) WHERE dt < '{TRAINING_END}'"
    )
    median_sql = f"SELECT median(epoch(end_dt - begin_dt)) FROM {training_sql}"
    [(median,)] = connect(data_dir).sql(median_sql).fetchall()
    scored = queries.ride_duration_model(spark, data_dir).toPandas()
    assert relative_mae(scored.ride_seconds, scored.predicted_seconds, median) < 0.65


def test_cancellation_model_auc_beats_random_baseline(spark, data_dir):
    scored = queries.cancellation_model(spark, data_dir).toPandas()
    assert roc_auc(scored.cancelled, scored.cancel_prob) > 0.6


def test_nonpayment_model_auc_beats_random_baseline(spark, data_dir):
    scored = queries.nonpayment_model(spark, data_dir).toPandas()
    assert roc_auc(scored.unpaid, scored.unpaid_prob) > 0.57


def test_demand_forecast_beats_pickup_point_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    history_filter = f"dt >= DATE '{TRAINING_END}' - 28 AND dt < '{TRAINING_END}'"
    hourly_means_sql = f"SELECT point_from, count(*) / (28 * 24) FROM rides WHERE {history_filter} GROUP BY point_from"
    means = dict(connect(data_dir).sql(hourly_means_sql).fetchall())
    forecasts = queries.demand_forecast(spark, data_dir).toPandas()
    assert set(forecasts.groupby("point_from").size()) == {168}
    assert (
        relative_mae(
            forecasts.order_cnt, forecasts.forecast, forecasts.point_from.map(means)
        )
        < 0.9
    )


def test_client_segments_explain_most_variance(spark, data_dir):
    clients = queries.client_segments(spark, data_dir).toPandas()
    features = np.log(clients[["order_cnt", "mean_price"]]).assign(
        idle_days=clients.idle_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(clients.segment).transform("mean")
    assert set(clients.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.45 * (features**2).to_numpy().sum()


def test_holdout_prices_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    orders = Marts.open(spark, data_dir).orders
    repriced_orders = orders.selectExpr(
        "* EXCEPT (price)", f"if(dt < '{TRAINING_END}', price, 3 * price) AS price"
    )
    original, altered = (
        order_models.FARE_MODEL.train_and_score(
            order_models.select_fare_examples(df), TRAINING_END, str(tmp_path / name)
        )
        for name, df in (("real", orders), ("altered", repriced_orders.repartition(5)))
    )
    assert dict(collect_sorted_rows(original.drop("price"))) == pytest.approx(
        dict(collect_sorted_rows(altered.drop("price")))
    )


@pytest.mark.parametrize(
    ("model", "examples", "change"),
    [
        (
            order_models.DURATION_MODEL,
            order_models.duration_examples,
            ("dt", "dt + INTERVAL 7 MINUTES"),
        ),
        (
            order_models.CANCELLATION_MODEL,
            order_models.cancellation_examples,
            ("event", "'CANCEL'"),
        ),
    ],
    ids=["duration", "cancellation"],
)
def test_holdout_end_events_do_not_leak_into_predictions(
    spark, data_root, tmp_path, model, examples, change
):
    marts, (column, value) = Marts.open(spark, str(data_root / "sf0.001")), change
    holdout_flags = marts.orders.selectExpr(
        "ride_id AS ride", f"dt >= '{TRAINING_END}' AS is_scored"
    )
    altered_events = marts.events.join(holdout_flags, "ride").selectExpr(
        f"* EXCEPT ({column})",
        f"if(is_scored AND event = 'END', {value}, {column}) AS {column}",
    )
    original, altered = (
        model.train_and_score(
            examples(marts.orders, events), TRAINING_END, str(tmp_path / name)
        ).toPandas()
        for name, events in (("real", marts.events), ("altered", altered_events))
    )
    joined = original.merge(altered, on="ride_id")
    assert (joined[f"{model.label}_x"] != joined[f"{model.label}_y"]).mean() > 0.5
    assert np.allclose(joined[f"{model.prediction}_x"], joined[f"{model.prediction}_y"])


def test_fare_model_learns_surcharge_for_rare_address(spark, tmp_path):
    def make_order(ride_id, day, address):
        distance = 2.0 + ride_id % 17
        price = Decimal(30 * distance) * (2 if address == "toll bridge" else 1)
        return ride_id, datetime(2024, 2, day), address, None, distance, price

    addresses = [f"street {i % 1200}" for i in range(24_000)] + ["toll bridge"] * 12
    orders = [make_order(i, 1, address) for i, address in enumerate(addresses)]
    orders += [
        make_order(-i, 9, address)
        for i, address in enumerate(["toll bridge", "street 7", "new", None], 1)
    ]
    scored = order_models.FARE_MODEL.train_and_score(
        frame(spark, ORDERS.columns, orders), TRAINING_END, str(tmp_path / "m")
    )
    assert [
        row.predicted_price / float(row.price) for row in scored.collect()
    ] == pytest.approx([1] * 4, abs=0.12)


def test_forecast_uses_full_order_history(spark):
    def forecast_monday_morning(*orders_by_weeks_ago):
        monday = datetime(2024, 2, 5, 8)
        times = [
            monday - timedelta(weeks=weeks)
            for weeks, count in orders_by_weeks_ago
            for _ in range(count)
        ]
        forecasts = forecast_week(
            frame(spark, ORDERS.columns, [(0, time, "Station") for time in times]),
            monday.date(),
        )
        return forecasts.where(f"hour_dt = '{monday}'").first().forecast

    assert forecast_monday_morning((30, 40)) == pytest.approx(40)
    assert forecast_monday_morning((1, 10), (7, 40)) == pytest.approx(
        (10 + 40 / 2) / 1.5
    )


def test_future_orders_do_not_leak_into_forecast(spark, odd_dir):
    orders = Marts.open(spark, odd_dir).orders
    first_day = date(2024, 2, 1)
    with_future, without_future = (
        forecast_week(df, first_day)
        for df in (orders, orders.where(f"dt < '{first_day}'"))
    )
    assert collect_sorted_rows(with_future.drop("order_cnt")) == collect_sorted_rows(
        without_future.drop("order_cnt")
    )


def test_holdout_labels_do_not_leak_into_client_history_features(spark, odd_dir):
    orders = Marts.open(spark, odd_dir).orders
    settled = ride_payment_settlement(spark, odd_dir)
    with_holdout_paid = settled.selectExpr(
        "* EXCEPT (transaction_id)",
        f"if(order_dt < '{TRAINING_END}', transaction_id, 0) AS transaction_id",
    )
    original, altered = (
        order_models.build_nonpayment_examples(
            orders, df, TRAINING_END, AS_OF + timedelta(days=9)
        )
        for df in (settled, with_holdout_paid)
    )
    assert collect_sorted_rows(original) != collect_sorted_rows(altered)
    assert collect_sorted_rows(original.drop("unpaid")) == collect_sorted_rows(
        altered.drop("unpaid")
    )


def test_empty_training_set_produces_no_predictions(spark, odd_dir):
    assert queries.fare_model(spark, odd_dir, training_end=date(2020, 1, 1)).isEmpty()


def test_high_cancellation_rate_flags_established_driver_but_not_new_driver(spark):
    start = datetime(2024, 2, 1)
    ride_counts = {f"driver {i}": (50, 5) for i in range(20)} | {
        "canceller": (50, 30),
        "newcomer": (1, 1),
    }
    rides = [
        {
            "driver_pers_num": driver,
            "distance_val": 5.0,
            "ride_start_dt": None if i < cancelled else start,
        }
        for driver, (total, cancelled) in ride_counts.items()
        for i in range(total)
    ]
    scores = compute_fraud_scores(
        frame(spark, FACT_RIDES.columns, rides), frame(spark, FACT_WAYBILLS.columns, [])
    )
    flagged = scores.where("needs_review").select("driver_pers_num", "main_signal")
    assert collect_sorted_rows(flagged) == [("canceller", "cancelled")]


def test_each_fraud_signal_flags_driver_with_injected_anomaly(spark):
    def make_ride(driver, start):
        minutes = {"speeding": 2, "odd_duration": 0, "odd_distance": 600}.get(
            driver, 20
        )
        return {
            "driver_pers_num": driver,
            "distance_val": 500.0 if driver == "odd_distance" else 10.0,
            "ride_start_dt": None if driver == "cancelled" else start,
            "ride_end_dt": start + timedelta(minutes=minutes),
        }

    def make_shifts(driver, start):
        durations = {"odd_shift": [20], "double_shift": [7, 8]}.get(driver, [8])
        return [
            (None, None, "A", start, start + timedelta(hours=hours), driver)
            for hours in durations
        ]

    signals = [*RIDE_SIGNALS, *SHIFT_SIGNALS]
    driver_days = [
        (driver, datetime(2024, 1, day))
        for driver in [*signals, *"abcdefghij"]
        for day in range(1, 21)
    ]
    rides = frame(spark, FACT_RIDES.columns, [make_ride(*day) for day in driver_days])
    waybills = frame(
        spark,
        FACT_WAYBILLS.columns,
        [shift for day in driver_days for shift in make_shifts(*day)],
    )
    flagged = (
        compute_fraud_scores(rides, waybills)
        .where("needs_review")
        .select("driver_pers_num", "main_signal")
    )
    assert dict(collect_sorted_rows(flagged)) == {signal: signal for signal in signals}


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir):
    def assert_valid_predictions(query):
        predictions = query(spark, odd_dir).toPandas()[PREDICTION_COLUMNS[query]]
        assert (
            len(predictions)
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )

    return run_cases_concurrently(request, assert_valid_predictions)


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_edge_case_rows_get_finite_predictions(request, outcomes, query):
    outcomes[request.node.nodeid].result()
