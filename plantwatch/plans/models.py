"""Learned jobs over the stored tables: each takes (spark, folder)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.operators import learning
from plantwatch.plans.analysis import deduped_readings
from plantwatch.plans.monitoring import readings, window_averages
from plantwatch.session import new_work_dir
from plantwatch.sources import tables

log = logging.getLogger(__name__)


def faulty_sensor_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being faulty for every reporting sensor.

    The model and its cross-validated AUC are saved below the checkpoint root.
    """
    model_dir = new_work_dir(spark, "faulty-sensor-model")
    scores, auc = learning.faulty_sensor_scores(readings(spark, folder), tables.inspections(spark, folder),
                                                model_dir)
    log.info("faulty sensor model saved in %s; cross-validated AUC %s", model_dir, auc)
    return scores


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.temperature_forecast(window_averages(spark, folder))


def machine_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.machine_profile_clusters(deduped_readings(spark, folder).where(~F.isnan("value")))
