"""Queries for machine learning models trained on the catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from nadirkit.operators import element_models, learning
from nadirkit.operators.catalog import get_current_elements
from nadirkit.operators.catalog_history import element_history
from nadirkit.plans.common import catalog

TRAIN_BEFORE = datetime(2025, 3, 11, tzinfo=UTC)


def object_type_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each object's type from its orbital elements."""
    return learning.classify_types(get_current_elements(catalog(spark, sf_dir)))


def orbit_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each object to one of eight orbit clusters."""
    return learning.cluster_orbits(get_current_elements(catalog(spark, sf_dir)))


def mean_motion_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each object's forecast and actual mean motion after the training period."""
    history_df = element_history(catalog(spark, sf_dir))
    return element_models.forecast_mean_motion(history_df, TRAIN_BEFORE)


def element_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank orbital element updates by anomaly score within each catalog load."""
    return element_models.score_updates(element_history(catalog(spark, sf_dir)))
