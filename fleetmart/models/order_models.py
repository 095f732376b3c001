"""Linear models for order fare, ride duration, cancellation and non-payment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetmart.functions.columns import named
from fleetmart.functions.numbers import finite_or_null
from fleetmart.functions.times import (
    DAY_SECONDS,
    seconds_between,
    timestamp_literal,
    whole_seconds_between,
)
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import cached, stage_for_reuse, stage
from fleetmart.warehouse.orders import with_milestones

# Larger values are unit errors: metres entered as kilometres.
MAX_DISTANCE_KM = 200

# Orders within the grace period may still be paid, so they are excluded from training and scoring.
PAYMENT_GRACE = timedelta(days=3)

_PENALTY = 1e-4
_MAX_ITERATIONS = 25

# Smoothing pseudo-count: shrinks each address effect as if it had this many extra orders with zero residual.
_ORDINARY_ORDERS = 2

# Cap on the argument of exp() to avoid overflowing a double.
_MAX_EXPONENT = 709

_HAS_PLAUSIBLE_DISTANCE = f"distance > 0 AND distance <= {MAX_DISTANCE_KM}"
_DISTANCE_FEATURES = (
    "ln(1 + distance)",
    "pow(ln(1 + distance), 2)",
    "pow(ln(1 + distance), 3)",
)
_HOUR_FEATURE = {"hour(dt)": 24}
_WEEKDAY_FEATURE = {"weekday(dt)": 7}
_ADDRESS_COLUMNS = ("point_from", "point_to")
_CARD_FORMAT_FEATURE = {
    r"""CASE WHEN card_num IS NULL THEN 0 WHEN trim(card_num) = '' THEN 1 WHEN card_num RLIKE r'^\d+\z' THEN 2
             WHEN card_num RLIKE r'^[\d ]+\z' THEN 3 ELSE 4 END""": 5
}
_WAIT_MINUTES = f"greatest(double({seconds_between('dt', 'ready_dt')}) / 60, 0)"


@dataclass(frozen=True, eq=False)
class OrderModel:
    """A model that predicts `label` and outputs it in the column named by `prediction`.

    `numbers` are numeric features and must be non-null. `traits` maps each categorical feature, encoded
    as 0, 1, ..., to its cardinality. Binary labels use logistic regression. Continuous labels use
    log-linear regression, since rush hours and surcharges are multiplicative. They also get an effect
    for every value of the `addresses` columns, however rare. These effects are saved as lookup tables
    alongside the model and joined at scoring time.
    """

    name: str
    label: str
    prediction: str
    numbers: tuple[str, ...]
    traits: Mapping[str, int]
    addresses: tuple[str, ...] = ()
    is_yes_no: bool = False

    def train(self, examples: DataFrame, model_dir: str) -> bool:
        """Fit the model and save it to the new directory `model_dir`. Return False if `examples` is empty."""
        label_expr = f"double({self.label})" if self.is_yes_no else f"ln({self.label})"
        with cached(self._features(examples, f"{label_expr} AS label")) as train_df:
            if train_df.isEmpty():
                return False
            model = self._pipeline().fit(train_df)
            # The first fit attributes part of an address surcharge to distance, so refit the model and the effects.
            if effects := self._fit_effects(model, train_df):
                adjusted_df = _add_address_effects(train_df, effects).selectExpr(
                    "* EXCEPT (label)", "label - effect AS label"
                )
                model = self._pipeline().fit(stage(adjusted_df))
                effects = self._fit_effects(model, train_df)
            model.save(model_dir)
            for address_col, effect_df in effects.items():
                effect_df.write.parquet(f"{model_dir}/effects/{address_col}")
        return True

    def score(self, examples: DataFrame, model_dir: str) -> DataFrame:
        """Score `examples` with the model saved in `model_dir`, returning ride_id, the label and the prediction."""
        scored = PipelineModel.load(model_dir).transform(
            self._features(examples, "ride_id", self.label)
        )
        if self.is_yes_no:
            prediction_col = vector_to_array(col("probability"))[1]
        else:
            spark = examples.sparkSession
            effects = {
                address_col: spark.read.parquet(f"{model_dir}/effects/{address_col}")
                for address_col in self.addresses
            }
            scored = _add_address_effects(
                scored.select("ride_id", self.label, *self.addresses, "prediction"),
                effects,
            )
            prediction_col = expr(f"exp(least(prediction + effect, {_MAX_EXPONENT}))")
        return scored.select(
            "ride_id", self.label, prediction_col.alias(self.prediction)
        )

    def train_and_score(
        self, examples: DataFrame, training_end: date, model_dir: str
    ) -> DataFrame:
        """Train on orders before `training_end` and score the rest. Return no rows if there is no training data."""
        is_training = f"dt < {timestamp_literal(training_end)}"
        if self.train(examples.where(is_training), model_dir):
            return self.score(examples.where(f"NOT {is_training}"), model_dir)
        return examples.selectExpr(
            "ride_id", self.label, f"0D AS {self.prediction}"
        ).where("false")

    def _features(self, examples: DataFrame, *extra_exprs: str) -> DataFrame:
        numeric_exprs = (
            f"double({feature}) AS number_{i}" for i, feature in enumerate(self.numbers)
        )
        category_tokens = ", ".join(
            f"'{i}=' || ({feature})" for i, feature in enumerate(self.traits)
        )
        return examples.selectExpr(
            *extra_exprs,
            *self.addresses,
            *numeric_exprs,
            f"array({category_tokens}) AS traits",
        )

    def _fit_effects(
        self, model: PipelineModel, train_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Compute the smoothed mean residual per value of each address column, net of earlier columns' effects."""
        effects: dict[str, DataFrame] = {}
        residuals = model.transform(train_df).selectExpr(
            *self.addresses, "label - prediction AS residual"
        )
        for address_col in self.addresses:
            grouped = (
                _add_address_effects(residuals, effects)
                .where(f"{address_col} IS NOT NULL")
                .groupBy(address_col)
            )
            smoothed_mean = f"sum(residual - effect) / (count(*) + {_ORDINARY_ORDERS})"
            effects[address_col] = stage(
                grouped.agg(*named(**{f"effect_of_{address_col}": smoothed_mean}))
            )
        return effects

    def _pipeline(self) -> Pipeline:
        vocabulary = [
            f"{i}={value}"
            for i, cardinality in enumerate(self.traits.values())
            for value in range(cardinality)
        ]
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="traits", outputCol="trait_flags"
        )
        numeric_cols = [f"number_{i}" for i in range(len(self.numbers))]
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "trait_flags"], outputCol="features"
        )
        if self.is_yes_no:
            estimator = LogisticRegression(
                family="binomial", regParam=_PENALTY, maxIter=_MAX_ITERATIONS, tol=1e-4
            )
        else:
            estimator = LinearRegression(solver="normal", regParam=_PENALTY)
        return Pipeline(stages=[encoder, assembler, estimator])


def _add_address_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    """Add `effect`, the sum of the row's address effects. Null and unseen addresses contribute 0."""
    joined = df
    for address_col, effect_df in effects.items():
        joined = lookup_join(joined, effect_df, [address_col], "left", sized_like=df)
    total_effect = " + ".join(
        ["0D", *(f"coalesce(effect_of_{address_col}, 0)" for address_col in effects)]
    )
    return joined.selectExpr(*df.columns, f"{total_effect} AS effect")


FARE_MODEL = OrderModel(
    "fare",
    "price",
    "predicted_price",
    _DISTANCE_FEATURES,
    _HOUR_FEATURE | _WEEKDAY_FEATURE,
    _ADDRESS_COLUMNS,
)
DURATION_MODEL = OrderModel(
    "duration",
    "ride_seconds",
    "predicted_seconds",
    _DISTANCE_FEATURES,
    _HOUR_FEATURE | _WEEKDAY_FEATURE,
    _ADDRESS_COLUMNS,
)

# Cancellation risk increases with wait time, but a wait of hours indicates an advance booking.
CANCELLATION_MODEL = OrderModel(
    "cancellation",
    "cancelled",
    "cancel_prob",
    numbers=(
        f"if({_WAIT_MINUTES} < 60, ln(1 + {_WAIT_MINUTES}), 0)",
        f"{_WAIT_MINUTES} >= 60",
        f"ln(1 + greatest({finite_or_null('distance')}, 0))",
        "ln(1 + greatest(price, 0))",
    ),
    traits=_HOUR_FEATURE,
    is_yes_no=True,
)

# A client's non-payment rate is smoothed with a 10% prior weighted as five orders. The card number
# format identifies cards that are missing or that the bank won't recognise.
NONPAYMENT_MODEL = OrderModel(
    "nonpayment",
    "unpaid",
    "unpaid_prob",
    numbers=(
        "ln((other_unpaid_cnt + 0.5) / (other_order_cnt - other_unpaid_cnt + 4.5))",
        "ln(price)",
    ),
    traits=_CARD_FORMAT_FEATURE,
    is_yes_no=True,
)


def select_fare_examples(orders: DataFrame) -> DataFrame:
    """Return orders with a plausible price and distance."""
    return orders.where(f"price > 0 AND {_HAS_PLAUSIBLE_DISTANCE}")


def duration_examples(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return orders with a plausible distance and a duration in [1 second, 1 day), adding `ride_seconds`."""
    rides = with_milestones(
        orders.where(_HAS_PLAUSIBLE_DISTANCE), events.where("event IN ('BEGIN', 'END')")
    )
    rides = rides.selectExpr(
        *orders.columns,
        f"{whole_seconds_between('begin_dt', 'end_dt')} AS ride_seconds",
    )
    return stage_for_reuse(
        rides.where(f"ride_seconds >= 1 AND ride_seconds < {DAY_SECONDS}")
    )


def cancellation_examples(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return completed or cancelled orders where the car arrived, adding `ready_dt` and the `cancelled` label."""
    closed_orders = with_milestones(orders, events).where(
        "ready_dt IS NOT NULL AND coalesce(end_dt, cancel_dt) IS NOT NULL"
    )
    return stage_for_reuse(
        closed_orders.selectExpr(
            *orders.columns, "ready_dt", "cancel_dt IS NOT NULL AS cancelled"
        )
    )


def build_nonpayment_examples(
    orders: DataFrame, settlement: DataFrame, training_end: date, as_of: date
) -> DataFrame:
    """Return completed orders due by `as_of`, with the `unpaid` label and the client's payment history.

    To avoid target leakage, the history counts only the client's other orders before `training_end`.
    """
    due_orders = settlement.where(
        f"price > 0 AND order_dt < {timestamp_literal(as_of - PAYMENT_GRACE)}"
    )
    due_orders = due_orders.selectExpr(
        "ride_id",
        "order_dt AS dt",
        "client_phone",
        "price",
        "transaction_id IS NULL AS unpaid",
    )
    due_orders = stage(due_orders.join(orders.select("ride_id", "card_num"), "ride_id"))
    is_training = f"dt < {timestamp_literal(training_end)}"
    payment_history = (
        due_orders.where(is_training)
        .groupBy("client_phone")
        .agg(*named(orders="count(*)", debts="count_if(unpaid)"))
    )
    return lookup_join(
        due_orders, payment_history, ["client_phone"], "left"
    ).selectExpr(
        *due_orders.columns,
        f"coalesce(orders - int({is_training}), 0) AS other_order_cnt",
        f"coalesce(debts - int({is_training} AND unpaid), 0) AS other_unpaid_cnt",
    )
