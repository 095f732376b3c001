"""Model queries over the sources in `data`.

Order models are trained on orders before `training_end`, saved to the new directory
`model_dir` (or to scratch storage), and reloaded to score the remaining orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetmart.defaults import AS_OF, TRAINING_END
from fleetmart.finance.settlement import settle_orders
from fleetmart.models import order_models
from fleetmart.models.forecast import forecast_week
from fleetmart.models.fraud import compute_fraud_scores
from fleetmart.models.segments import segment_clients
from fleetmart.plans.marts import Marts
from fleetmart.sources.inputs import SourceData
from fleetmart.storage.scratch import create_scratch_folder


def fare_model(
    spark: SparkSession,
    data: SourceData,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict fares from distance, time and addresses, for quoting and detecting pricing errors."""
    examples = order_models.select_fare_examples(Marts.open(spark, data).orders)
    return _train_and_score(order_models.FARE_MODEL, examples, training_end, model_dir)


def ride_duration_model(
    spark: SparkSession,
    data: SourceData,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict ride durations from distance, time and addresses."""
    marts = Marts.open(spark, data)
    examples = order_models.duration_examples(marts.orders, marts.events)
    return _train_and_score(
        order_models.DURATION_MODEL, examples, training_end, model_dir
    )


def cancellation_model(
    spark: SparkSession,
    data: SourceData,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Predict the probability that the client cancels, as of the car's arrival."""
    marts = Marts.open(spark, data)
    examples = order_models.cancellation_examples(marts.orders, marts.events)
    return _train_and_score(
        order_models.CANCELLATION_MODEL, examples, training_end, model_dir
    )


def nonpayment_model(
    spark: SparkSession,
    data: SourceData,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict a completed ride's non-payment probability from the order and the client's payment history."""
    marts = Marts.open(spark, data)
    settlement = settle_orders(marts.orders, marts.events, marts.payments)
    examples = order_models.build_nonpayment_examples(
        marts.orders, settlement, training_end, as_of
    )
    return _train_and_score(
        order_models.NONPAYMENT_MODEL, examples, training_end, model_dir
    )


def demand_forecast(
    spark: SparkSession, data: SourceData, training_end: date = TRAINING_END
) -> DataFrame:
    """Forecast next week's hourly order counts at the busiest pick-up points, for shift planning."""
    return forecast_week(Marts.open(spark, data).orders, training_end)


def client_segments(
    spark: SparkSession, data: SourceData, as_of: date = AS_OF
) -> DataFrame:
    """Cluster clients into five segments by recency, frequency and monetary value (RFM)."""
    return segment_clients(Marts.open(spark, data).orders, as_of)


def driver_fraud_scores(
    spark: SparkSession, data: SourceData, warehouse_dir: str | None = None
) -> DataFrame:
    """Score drivers on anomalous cancellations, speeds, distances and shift times, to select cases for review."""
    marts = Marts.open(spark, data, warehouse_dir)
    return compute_fraud_scores(marts.rides, marts.waybills)


def _train_and_score(
    model: order_models.OrderModel,
    examples: DataFrame,
    training_end: date,
    model_dir: str | None,
) -> DataFrame:
    output_dir = (
        model_dir
        or f"{create_scratch_folder(examples.sparkSession, 'models')}/{model.name}"
    )
    return model.train_and_score(examples, training_end, output_dir)
