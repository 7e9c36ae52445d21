"""Short-range weather forecasts and climate clustering for each city."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    least,
    lit,
    sin,
    struct,
    when,
)

from aerolake.analytics.readings import get_latest_hourly_readings
from aerolake.functions.clock import epoch_hour
from aerolake.functions.columns import ColumnOrName, present
from aerolake.functions.weather import is_storm, storm_severity
from aerolake.models.training import (
    HELD_OUT_HOURS,
    clamp,
    held_out,
    predict_held_out,
    piecewise_linear_features,
)
from aerolake.scratch import checkpoint

# A larger temperature change within a few hours is treated as a faulty reading.
_MAX_SWING_KELVIN = 10.0
# Piecewise linear knots for the storm model: each measurement's normal range and any breakpoints.
_AIR_KNOTS = {
    "pressure": (950, 1005, 1050),
    "humidity": (0, 80, 100),
    "clouds": (0, 100),
    "visibility": (0, 10_000),
    "wind_speed": (0, 40),
}
_CLIMATE_FEATURES = {
    "mean_temp": "temp",
    "mean_humidity": "humidity",
    "mean_wind": "wind_speed",
}


def _lag_by_hours(value: ColumnOrName, hours: int) -> Column:
    """Return ``value`` from the city's reading exactly ``hours`` earlier, or null if missing."""
    return F.max(value).over(
        Window.partitionBy("city_id").orderBy("hour").rangeBetween(-hours, -hours)
    )


def storm_chances(
    readings: DataFrame, held_out_hours: int = HELD_OUT_HOURS
) -> DataFrame:
    """Predict storm probability one hour ahead for each city and run in the holdout period.

    Fits a logistic regression on the two preceding readings, which capture rain intensity,
    atmospheric conditions and their trends.
    """
    is_wet = col("weather").isin("Drizzle", "Rain", "Thunderstorm").cast("int")
    conditions = struct(
        storm_severity().alias("severity"), is_wet.alias("wet"), *_AIR_KNOTS
    )
    lag_1h, lag_2h = col("last"), col("before")
    examples = (
        get_latest_hourly_readings(readings)
        .withColumns({"hour": epoch_hour("run_at"), "stormy": is_storm()})
        .withColumns(
            {
                "last": _lag_by_hours(conditions, 1),
                "before": _lag_by_hours(conditions, 2),
            }
        )
        .filter(lag_1h.isNotNull())
        .withColumn("persistence", (lag_1h["severity"] > 0).cast("double"))
    )
    # Fill missing values in each lagged reading from the other.
    features = [
        feature
        for name, knots in {
            "severity": (0, 1, 2, 3),
            "wet": (0, 1),
            **_AIR_KNOTS,
        }.items()
        for primary, fallback in ((lag_1h, lag_2h), (lag_2h, lag_1h))
        for feature in piecewise_linear_features(
            coalesce(primary[name], fallback[name]), knots
        )
    ]
    output_cols = ["city_id", "run_at", "stormy"]
    predictions = predict_held_out(
        examples,
        [*output_cols, "persistence"],
        features,
        col("stormy"),
        held_out(readings, held_out_hours),
        family="binomial",
    )
    return predictions.select(
        *output_cols, coalesce("prediction", "persistence").alias("probability")
    )


def temperature_outlook(
    readings: DataFrame, hours_ahead: int = 3, held_out_hours: int = HELD_OUT_HOURS
) -> DataFrame:
    """Forecast temperature ``hours_ahead`` in advance for each city and run in the holdout period.

    A linear model predicts the change from the sun's position, the recent trend, and the change
    over the same hours a day earlier. A starting temperature too far from all the earlier
    reference readings is treated as a spike and replaced.
    """
    if not 1 <= hours_ahead <= 24:
        raise ValueError("hours_ahead must be from 1 to 24")
    lags = {
        "earlier_temp": hours_ahead,
        "hour_before": hours_ahead + 1,
        "two_before": hours_ahead + 2,
        "yesterday": 24,
        "yesterday_start": hours_ahead + 24,
    }
    earlier_temp, hour_before, two_before, yesterday, yesterday_start = map(col, lags)
    diffs = [
        F.abs(earlier_temp - other)
        for other in (hour_before, two_before, yesterday_start)
    ]
    is_spike = least(*diffs) > _MAX_SWING_KELVIN
    examples = (
        get_latest_hourly_readings(readings, "temp")
        .withColumn("hour", epoch_hour("run_at"))
        .withColumns(
            {name: _lag_by_hours("temp", hours) for name, hours in lags.items()}
        )
        .withColumn("known_lon", _lag_by_hours("lon", hours_ahead))
        .filter(earlier_temp.isNotNull())
        .withColumn(
            "start",
            when(
                is_spike, coalesce(hour_before, two_before, yesterday_start)
            ).otherwise(earlier_temp),
        )
    )

    def clamp_delta(end: Column, start: Column) -> Column:
        return clamp(end - start, -_MAX_SWING_KELVIN, _MAX_SWING_KELVIN)

    start_temp = col("start")
    solar_angle = (col("hour") % 24 + col("known_lon") / 15) * (2 * math.pi / 24)
    features = [
        *[
            trig_fn(solar_angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ],
        *[
            clamp_delta(start_temp, other)
            for other in (hour_before, two_before, yesterday)
        ],
        clamp_delta(yesterday, yesterday_start),
    ]
    output_cols = ["city_id", "run_at", "temp", "earlier_temp"]
    predictions = predict_held_out(
        examples,
        [*output_cols, "start"],
        features,
        clamp_delta(col("temp"), start_temp),
        held_out(readings, held_out_hours),
    )
    forecast = start_temp + coalesce("prediction", lit(0.0))
    return predictions.select(*output_cols, forecast.alias("predicted_temp"))


def cluster_cities_by_climate(
    readings: DataFrame, num_clusters: int = 6, seed: int = 17
) -> DataFrame:
    """Return each city's mean temperature, humidity and wind speed, and its k-means cluster.

    The three means are standardised first so that they carry equal weight regardless of unit.
    """
    means = readings.groupBy("city_id").agg(
        *[avg(c).alias(name) for name, c in _CLIMATE_FEATURES.items()]
    )
    cities = checkpoint(means.filter(present(*_CLIMATE_FEATURES)))
    if cities.isEmpty():
        return cities.withColumn("cluster_id", lit(0))
    features_df = cities.withColumn("means", array_to_vector(array(*_CLIMATE_FEATURES)))
    scaler = StandardScaler(withMean=True, inputCol="means", outputCol="features")
    features_df = scaler.fit(features_df).transform(features_df)
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster_id",
        seed=seed,
    )
    return k_means.fit(features_df).transform(features_df).drop("means", "features")
