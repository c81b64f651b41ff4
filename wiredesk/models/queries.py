"""Run the ML jobs on a dataset folder. Data from the cutoff onward is held out for evaluation."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wiredesk.models import classifier, entities, forecast, staying, topics
from wiredesk.sources.dataset import read_table, read_tables
from wiredesk.sources.storage import join_path, create_scratch_folder

logger = logging.getLogger(__name__)

CUTOFF = datetime(2025, 4, 21)


def headline_category_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a category classifier on editor labels and predict a category for every headline."""
    labels, articles = read_tables(spark, data_dir, "headline_labels", "news_articles")
    model_path = join_path(create_scratch_folder(spark, "models"), "category")
    return classifier.categorise(
        articles, classifier.train_classifier(labels, "category", cutoff, model_path)
    )


def headline_tone_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a tone classifier on editor labels and score headlines from negative to positive."""
    labels, articles = read_tables(spark, data_dir, "headline_labels", "news_articles")
    model_path = join_path(create_scratch_folder(spark, "models"), "tone")
    return classifier.score_tone(
        articles, classifier.train_classifier(labels, "tone", cutoff, model_path)
    )


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main topics and assign one to each headline."""
    return topics.find_topics(read_table(spark, data_dir, "news_articles"))


def headline_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of people, firms and places in headlines."""
    return entities.count_daily_mentions(
        *read_tables(spark, data_dir, "news_articles", "entity_labels")
    )


def source_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual daily counts per source for the week starting at `cutoff`."""
    forecast_df = forecast.forecast_week(
        read_table(spark, data_dir, "news_articles"), cutoff.date()
    )
    logger.info(
        "forecast: squared error %.0f, against %.0f for repeating last week",
        *forecast.sum_squared_errors(forecast_df),
    )
    return forecast_df.drop("week_before")


def headline_staying_power(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each new article's predicted probability of staying listed and the actual outcome."""
    predictions = staying.predict_retention(
        read_table(spark, data_dir, "news_articles"), cutoff
    )
    logger.info(
        "staying power: area under the ROC curve %.3f",
        staying.compute_roc_auc(predictions),
    )
    return predictions
