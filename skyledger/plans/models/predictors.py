"""Models that score individual flights: late departure, cancellation and arrival delay.

They are L2-regularized linear models over a few categorical features, with one coefficient per category.
Flights with identical features are aggregated into one weighted example before fitting, which gives the
same model as fitting every flight. Categories not seen in training have no effect on the score.
"""

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, lit

from skyledger.functions.measures import is_completed, is_delayed, is_operated
from skyledger.scratch import materialize

HOLDOUT_DAYS = 28

# Fitting converges to Spark's tolerance within about a hundred iterations. Reaching this limit is an error.
_SAFETY_STEPS = 5000
# Shrinks the coefficients of rare categories toward zero. It is relative to the summed loss, so its
# effect decreases as the training set grows.
_REGULARIZATION_STRENGTH = 20.0


@dataclass(frozen=True)
class Predictor:
    """A model specification: its target, the flights it applies to, and its features as SQL expressions.

    String ``inputs`` are categorical and the rest are numeric. A boolean ``target`` is scored as a
    probability. A numeric target is modelled as its difference from the ``offset`` column.
    """

    name: str
    applies_to: Callable[[], Column]
    target: Callable[[], Column]
    inputs: dict[str, str]
    output: str = "probability"
    offset: str | None = None

    def fit(self, flights: DataFrame) -> PipelineModel | None:
        """Fit the model on the flights matching ``applies_to``. Return None if there are none."""
        feature_sql = ", ".join(
            f"{expression} AS {name}" for name, expression in self.inputs.items()
        )
        feature_transformer = SQLTransformer(
            statement=f"SELECT *, {feature_sql} FROM __THIS__"
        )

        with_features = feature_transformer.transform(flights.filter(self.applies_to()))
        label = self.target().cast("double")
        weight = count("*").alias("weight")
        if self.offset is None:
            estimator = LogisticRegression(family="binomial")
            examples = with_features.groupBy(*self.inputs, label.alias("label")).agg(
                weight
            )
        else:
            estimator = LinearRegression(solver="l-bfgs")
            examples = with_features.groupBy(*self.inputs).agg(
                avg(label - col(self.offset)).alias("label"), weight
            )
        examples = materialize(examples.hint("rebalance"))
        total_weight = examples.agg(F.sum("weight")).first()[0]
        if not total_weight:
            return None
        estimator.setParams(
            weightCol="weight",
            regParam=_REGULARIZATION_STRENGTH / total_weight,
            standardization=False,
            maxIter=_SAFETY_STEPS,
        )
        encoder = _build_one_hot_pipeline(examples.select(*self.inputs)).fit(examples)
        model = estimator.fit(encoder.transform(examples))
        if model.summary.totalIterations >= _SAFETY_STEPS:
            raise RuntimeError(
                f"The {self.name} model did not converge within {_SAFETY_STEPS} steps."
            )
        return PipelineModel([feature_transformer, *encoder.stages, model])

    def score(self, model: PipelineModel, flights: DataFrame) -> DataFrame:
        """Add the model's prediction to ``flights``. Only the columns referenced by ``inputs`` are required."""
        if self.offset is None:
            prediction = vector_to_array(col("probability"))[1]
        else:
            prediction = col("prediction") + col(self.offset)
        return model.transform(flights).select(
            *flights.columns, prediction.alias(self.output)
        )

    def backtest(
        self, flights: DataFrame, model_path: str, holdout_days: int = HOLDOUT_DAYS
    ) -> DataFrame:
        """Score the last ``holdout_days`` days with a model trained on earlier flights and saved to ``model_path``."""
        latest_date = flights.agg(F.max("flight_date")).first()[0] or datetime.date.max
        is_holdout = col("flight_date") > date_sub(lit(latest_date), holdout_days)
        model = self.fit(flights.filter(~is_holdout))
        if model is None:
            return flights.filter(lit(False)).withColumn(
                self.output, lit(None).cast("double")
            )
        model.save(model_path)
        return self.score(model, flights.filter(is_holdout & self.applies_to()))


def _build_one_hot_pipeline(inputs: DataFrame) -> Pipeline:
    """Build a pipeline that assembles ``features`` from the numeric and one-hot encoded string ``inputs``."""
    categorical_columns = [
        name for name, sql_type in inputs.dtypes if sql_type == "string"
    ]
    tag_columns, index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in categorical_columns]
        for suffix in ("tag", "code", "indicators")
    )
    # Prefix the values and fill nulls: the encoder uses them as output names and rejects empty or null names.
    tag_exprs = (
        f"coalesce('#' || {name}, 'missing') AS {tag}"
        for name, tag in zip(categorical_columns, tag_columns)
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {', '.join(tag_exprs)} FROM __THIS__"),
            StringIndexer(
                inputCols=tag_columns,
                outputCols=index_columns,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=[
                    *one_hot_columns,
                    *inputs.drop(*categorical_columns).columns,
                ],
                outputCol="features",
            ),
        ]
    )


LATE_DEPARTURE = Predictor(
    name="late_departure",
    applies_to=is_operated,
    target=is_delayed,
    inputs={
        "carrier": "airline",
        "origin": "origin_airport",
        "weekday": "string(dayofweek(flight_date))",
        "hour": "string(departure_hour)",
    },
)
CANCELLATION = Predictor(
    name="cancellation",
    applies_to=lambda: lit(True),
    target=lambda: col("cancelled"),
    inputs={"carrier": "airline", "origin": "origin_airport"},
)
ARRIVAL_DELAY = Predictor(
    name="arrival_delay",
    applies_to=is_completed,
    target=lambda: col("arrival_delay"),
    inputs={
        "carrier": "airline",
        "delay_band": "string(floor(log2(greatest(departure_delay, 0) + 1D)))",
        # Distance in thousands, rounded to the nearest hundred and capped at half the Earth's circumference.
        "length": "round(least(greatest(double(distance), 0), 20000) / 1000, 1)",
    },
    output="predicted_delay",
    offset="departure_delay",
)
