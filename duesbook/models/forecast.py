"""Forecast next year's member count and remittance budget per branch."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, lead, least, lit

from duesbook.operators.coverage import branch_movements
from duesbook.period import REPORT_YEAR
from duesbook.rules import NO_ORGANISATION
from duesbook.sources.scratch import materialize
from duesbook.sources.tables import read_snapshot, read_table

# Renewing and new members have different retention rates, and the moving average of intake over
# INTAKE_YEARS predicts next year's intake better than the latest value does.
PREDICTORS = ("kept", "intake", "usual_intake")
INTAKE_YEARS = 5


def branch_budget_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, half_life: float = 3.0
) -> DataFrame:
    """Forecast each branch's member count and budget for a year, alongside the actual count.

    A single regression, pooled over all branches and earlier years, predicts a year's member count
    from the previous year's membership composition. Sample weights halve every ``half_life`` years.
    Without training data, the forecast falls back to the last count.
    """
    movements = branch_movements(read_snapshot(spark, data_dir), year)
    history = materialize(_with_features(movements))
    recency_weight = F.pow(0.5, (year - 2 - col("year")) / half_life)
    examples = history.filter(col("year") <= year - 2).withColumn(
        "recency", recency_weight
    )

    forecast = col("covered").cast("double")
    if not examples.isEmpty():
        coefficients = _fit_weighted_least_squares(examples)
        prediction = sum(
            col(name) * coef for name, coef in zip(PREDICTORS, coefficients)
        )
        forecast = greatest(prediction, lit(0.0))

    rates = read_table(spark, data_dir, "partners").selectExpr(
        "id AS branch_id", "double(coalesce(remittance_exist_member, 0)) AS rate"
    )
    return (
        history.filter(col("year") == year - 1)
        .join(rates, "branch_id")
        .select(
            "branch_id",
            col("covered").alias(f"members_{year - 1}"),
            col("covered_next").alias(f"members_{year}"),
            forecast.alias("forecast"),
            (forecast * col("rate")).alias("budget"),
        )
    )


def _with_features(movements: DataFrame) -> DataFrame:
    branch_window = Window.partitionBy("branch_id").orderBy("year")
    branch_age = col("year") - F.min("year").over(branch_window) + 1
    rolling_intake = F.sum("intake").over(
        branch_window.rangeBetween(1 - INTAKE_YEARS, 0)
    )
    return (
        movements.filter(col("branch_id") != NO_ORGANISATION)
        .withColumn("intake", expr("joined + returned"))
        .withColumns(
            {
                "usual_intake": rolling_intake / least(branch_age, lit(INTAKE_YEARS)),
                # A year with members always has a row for the next year, even if all of them lapse.
                "covered_next": lead("covered").over(branch_window),
            }
        )
        .filter("covered > 0")
    )


def _fit_weighted_least_squares(examples: DataFrame) -> list[float]:
    """Fit least-squares coefficients, weighted because a count's variance grows with its size."""
    training_df = examples.select(
        array_to_vector(array(*PREDICTORS)).alias("features"),
        col("covered_next").alias("label"),
        (col("recency") / col("covered")).alias("weight"),
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    return estimator.fit(training_df).coefficients.toArray().round(6).tolist()
