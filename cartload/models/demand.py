"""Weekly demand forecasts per product, using exponential smoothing tuned on historical sales.

Most products sell too rarely to fit individual models, so all share two parameters: the smoothing
weight and a growth factor applied to the smoothed level. Both are tuned by backtesting the same
forecast at earlier weeks whose actual sales are known.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.times import utc_week
from cartload.functions.values import sum_quantity, parse_timestamp
from cartload.session import materialize
from cartload.sources.feeds import Feeds
from cartload.sources.runs import get_last_run_time
from cartload.tables.current import sold_lines

TEST_WEEKS = 4

# Candidate values for the weight given to the most recent week.
SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.45)

# Number of weeks by which each backtest precedes the real forecast.
BACKTEST_OFFSETS_WEEKS = (4, 6, 8, 10)


def product_demand_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return forecast and actual units per product for the last four complete weeks.

    The model is trained only on earlier sales, and products with no earlier sales are excluded.
    """
    feeds = Feeds(spark, input_dir)
    first_test_week = F.date_sub(utc_week(get_last_run_time(feeds)), 7 * TEST_WEEKS)
    week = (
        F.date_diff(utc_week(parse_timestamp("created_at")), first_test_week) / 7
    ).cast("int")
    weekly_sales = materialize(
        sold_lines(feeds, "product_id", "quantity", week=week)
        .filter(f"product_id IS NOT NULL AND quantity > 0 AND week < {TEST_WEEKS}")
        .groupBy("product_id", "week")
        .agg(F.sum("quantity").alias("units"))
    )
    weight, growth = _tune_smoothing(weekly_sales.filter("week < 0"))
    week, units = F.col("week"), F.col("units")
    actuals = (
        sum_quantity(F.when(week == index, units)) for index in range(TEST_WEEKS)
    )
    return (
        weekly_sales.groupBy("product_id")
        .agg(
            _smoothed_level(week, weight).alias("level"),
            F.array(*actuals).alias("actuals"),
        )
        .dropna(subset="level")
        .selectExpr("*", "posexplode(actuals) AS (week, actual_units)")
        .select(
            "product_id",
            F.date_add(first_test_week, 7 * week).alias("week_start"),
            "actual_units",
            (F.col("level") * growth).alias("forecast_units"),
        )
    )


def _smoothed_level(week: Column, weight: float) -> Column:
    """Aggregate weekly units before week 0 into a smoothed level, or null if there are none."""
    return F.sum(
        F.when(week < 0, F.col("units") * weight * F.pow(1 - weight, -1 - week))
    )


def _tune_smoothing(history: DataFrame) -> tuple[float, float]:
    """Return the smoothing weight with the lowest backtest squared error, and its growth factor.

    Growth is total actuals over total levels, so noise in a single best seller cannot dominate it.
    """
    week = F.col("week") + F.col("rehearsal")
    mean_actual = (
        sum_quantity(F.when(week.between(0, TEST_WEEKS - 1), F.col("units")))
        / TEST_WEEKS
    )
    candidates = (
        F.struct(
            F.lit(weight).alias("weight"), _smoothed_level(week, weight).alias("level")
        )
        for weight in SMOOTHING_WEIGHTS
    )
    best = (
        history.withColumn("rehearsal", F.explode(F.lit(list(BACKTEST_OFFSETS_WEEKS))))
        .groupBy("product_id", "rehearsal")
        .agg(mean_actual.alias("outcome"), F.array(*candidates).alias("trials"))
        .select("outcome", F.inline("trials"))
        .dropna()
        .groupBy("weight")
        .agg(
            F.expr("try_divide(sum(outcome), sum(level)) AS growth"),
            F.expr("sum(level * level) AS energy"),
            F.expr("sum(level * outcome) AS agreement"),
        )
        .filter("growth > 0")
        .orderBy(F.expr("growth * growth * energy - 2 * growth * agreement"), "weight")
        .first()
    )
    return (best.weight, best.growth) if best else (max(SMOOTHING_WEIGHTS), 1.0)
