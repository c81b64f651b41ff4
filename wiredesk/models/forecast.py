"""Forecast each source's daily article count for the coming week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    datediff,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from wiredesk.analytics.volume import count_daily_articles
from wiredesk.functions.values import total
from wiredesk.operators.reuse import checkpoint_reliably

HISTORY_WEEKS = 4

# Weight of the global weekly seasonality, as an equivalent number of a source's own articles.
_GLOBAL_SEASONALITY_WEIGHT = 1_000
# Cap the weight of a source's own seasonality, since one day's news drives many articles at once.
_SOURCE_SEASONALITY_LIMIT = 250


def forecast_week(articles: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the seven days starting at `cutoff` for each source active in the lookback window.

    The source's mean weekly count is distributed across days using a weighted average of its own
    and the global weekly seasonality. The output also includes `actual_articles` and the count from
    seven days earlier (`week_before`).
    """
    start = date_add(lit(cutoff), -7 * HISTORY_WEEKS)
    end = date_add(lit(cutoff), 7)
    recent_articles = articles.where(
        (col("publishedat") >= start) & (col("publishedat") < end)
    )
    day_offset = datediff("published_day", lit(cutoff))
    count = col("articles")

    def aggregate_weekday(days_ahead: int) -> Column:
        return struct(
            lit(days_ahead).alias("ahead"),
            total(
                when((day_offset < 0) & (pmod(day_offset, lit(7)) == days_ahead), count)
            ).alias("past"),
            total(when(day_offset == days_ahead - 7, count)).alias("week_before"),
            total(when(day_offset == days_ahead, count)).alias("actual_articles"),
        )

    weekday_counts = (
        count_daily_articles(recent_articles)
        .groupBy("source")
        .agg(array(*map(aggregate_weekday, range(7))).alias("week"))
    )
    history_total = F.sum("past").over(Window.partitionBy("source"))
    daily_df = weekday_counts.select("source", inline("week")).withColumn(
        "history", history_total
    )
    daily_df = checkpoint_reliably(daily_df.where(col("history") > 0))

    global_share = (F.sum("past") / F.sum("history")).alias("common_share")
    global_seasonality = daily_df.groupBy("ahead").agg(global_share)
    capped_count = least("history", lit(_SOURCE_SEASONALITY_LIMIT))
    source_weight = capped_count / (capped_count + _GLOBAL_SEASONALITY_WEIGHT)
    blended_share = source_weight * col("past") / col("history") + (
        1 - source_weight
    ) * col("common_share")
    return daily_df.join(broadcast(global_seasonality), "ahead").select(
        "source",
        date_add(lit(cutoff), "ahead").alias("forecast_day"),
        (col("history") / HISTORY_WEEKS * blended_share).alias("forecast_articles"),
        "actual_articles",
        "week_before",
    )


def sum_squared_errors(forecast: DataFrame) -> tuple[float, float]:
    """Return the sum of squared errors for the forecast and for the previous-week baseline."""
    errors = [
        total((col(prediction_col) - col("actual_articles")) ** 2)
        for prediction_col in ("forecast_articles", "week_before")
    ]
    return tuple(forecast.agg(*errors).first())
