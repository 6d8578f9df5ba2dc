"""Jobs deriving model features from the stored demand history.

``as_of`` (the date used for rows without a date) defaults to the last history date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import features
from larder.plans.defaults import last_value
from larder.sources.tables import read_table


def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "demand_history")


def _as_of(history, as_of):
    return as_of if as_of is not None else last_value(history, "date")


def calendar_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    h = _history(spark, tables_dir)
    return features.calendar_features(h, _as_of(h, as_of))


def cyclical_features_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    h = _history(spark, tables_dir)
    return features.cyclical_features(h, _as_of(h, as_of))


def price_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.price_features(_history(spark, tables_dir))


def demand_lags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand 1, 2, 3 and 7 rows back within each series, the series mean as fill."""
    return features.demand_lags(_history(spark, tables_dir))


def demand_moving_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3- and 7-row demand means within each series, current row included."""
    return features.demand_moving_averages(_history(spark, tables_dir))


def center_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based code of each row's center among the distinct centers (-1 for NULL)."""
    return features.center_encoding(_history(spark, tables_dir))


def feature_matrix_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    h = _history(spark, tables_dir)
    return features.feature_matrix(h, _as_of(h, as_of))


def demand_anomalies_job(spark: SparkSession, tables_dir: str, factor: float = 8.0) -> DataFrame:
    """Flag demand far above the usual level of its series, before models train on it."""
    return features.demand_anomalies(_history(spark, tables_dir), factor)
