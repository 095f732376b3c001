"""Client segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetmart.functions.columns import named
from fleetmart.functions.times import day_of
from fleetmart.storage.scratch import cached, stage

SEGMENT_COUNT = 5

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)

_FEATURES = ("ln(order_cnt)", "ln(mean_price)", "idle_days")


def segment_clients(orders: DataFrame, as_of: date) -> DataFrame:
    """Assign each paying client a k-means segment based on order count, mean price and days since the last order."""
    clients = stage(
        orders.where("client_phone IS NOT NULL AND price > 0")
        .groupBy(*named(phone_num="client_phone"))
        .agg(
            *named(
                order_cnt="count(*)",
                mean_price="double(sum(price)) / count(*)",
                idle_days=f"datediff(DATE '{as_of}', {day_of('max(dt)')})",
            )
        )
    )
    feature_stats = clients.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES)
    ).first()
    scaled_exprs = [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev
    ]
    if not scaled_exprs:
        return clients.selectExpr("*", "0 AS segment")

    client_features = clients.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    with cached(client_features.select("features")) as train_df:
        models = [
            KMeans(k=SEGMENT_COUNT, seed=seed, tol=0.01, predictionCol="segment").fit(
                train_df
            )
            for seed in _SEEDS
        ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(client_features)
        .drop("features")
    )
