"""Daily metrics and stoppage detection for underground ventilation fans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import utc_date
from pitmetry.functions.numbers import safe_divide
from pitmetry.operators.sequences import aggregate_runs


def _filter_readings_with_fan_and_time(fan_readings: DataFrame) -> DataFrame:
    return fan_readings.filter(
        F.col("fan_id").isNotNull() & F.col("timestamp").isNotNull()
    )


def summarise_daily_ventilation(fan_readings: DataFrame) -> DataFrame:
    """Count stopped readings per fan and day, and summarise speed, current and airflow while running."""
    speed = F.col("vitesse_rotation_rpm")

    def when_running(column: str) -> Column:
        return F.when(speed > 0, F.col(column))

    def mean_when_running(column: str) -> Column:
        return safe_divide(F.sum(when_running(column)), F.count(when_running(column)))

    return (
        _filter_readings_with_fan_and_time(fan_readings)
        .groupBy("fan_id", utc_date(F.col("timestamp")).alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(speed == 0).alias("stopped_readings"),
            mean_when_running("vitesse_rotation_rpm").alias("mean_rpm"),
            mean_when_running("amp_consommee").alias("mean_amps"),
            F.min(when_running("debit_air_actuel")).alias("min_flow"),
            mean_when_running("debit_air_actuel").alias("mean_flow"),
        )
    )


def find_fan_stoppages(fan_readings: DataFrame) -> DataFrame:
    """Find runs of consecutive zero-speed readings per fan. A null speed does not end a run."""
    speed = F.col("vitesse_rotation_rpm")
    valid_readings = (
        _filter_readings_with_fan_and_time(fan_readings)
        .filter(speed.isNotNull())
        .withColumnsRenamed({"fan_id": "machine_id", "log_id": "id"})
    )
    return aggregate_runs(valid_readings, speed == 0, keep=F.col("value")).select(
        F.col("machine_id").alias("fan_id"),
        "first_id",
        "started_at",
        "ended_at",
        "readings",
    )
