"""Approximate and predictive queries, tested against error bounds and direct computations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhour.models import forecast, lapse, segments
from tallyhour.partitions import FIRST_HOUR, HourRange
from tallyhour.queries.extract import Extract
from tallyhour.reports import audience, events

LAPSE_TRAINING_WINDOW = HourRange.of_days(date(2024, 1, 1), date(2024, 1, 21))
LAPSE_SCORING_WINDOW = HourRange.of_days(date(2024, 1, 10), date(2024, 1, 30))


def approx_active_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per hour and origin, then use them to estimate daily, weekly and monthly active identifiers."""
    extract = Extract(spark, data_dir)
    sketches = extract.trial().publish(
        "hourly_sketches", audience.build_hourly_sketches(extract.events)
    )
    return audience.estimate_active_by_period(sketches)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery delay per arrival date and origin."""
    return events.compute_delay_percentiles(Extract(spark, data_dir).events)


def approx_heavy_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each origin's heavy hitters: all identifiers with at least 0.2% of its events and none below 0.1%."""
    return audience.find_heavy_hitters(Extract(spark, data_dir).events)


def approx_origin_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly identifier overlap between pairs of origins, which per-origin totals double-count."""
    return audience.estimate_origin_overlap(Extract(spark, data_dir).events)


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first four weeks of each origin's hourly volume and forecast the next two days."""
    extract = Extract(spark, data_dir)
    return forecast.forecast_volume(extract.events, extract.origins, FIRST_HOUR)


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identifiers into four segments by event type distribution, save the model and return the assignments."""
    extract = Extract(spark, data_dir)
    segmentation = segments.segment_identifiers(extract.events)
    extract.trial().publish("segment_model", segmentation.model)
    return segmentation.members


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts a week of inactivity, then score recently active identifiers."""
    extract = Extract(spark, data_dir)
    model = lapse.fit_lapse_model(extract.events, LAPSE_TRAINING_WINDOW)
    model_df = extract.trial().publish("lapse_risk_model", model.as_frame(spark))
    return lapse.LapseModel.from_frame(model_df).score(
        extract.events, LAPSE_SCORING_WINDOW
    )
