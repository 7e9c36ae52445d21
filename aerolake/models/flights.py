"""Ground speed prediction and flight anomaly detection, trained on flight-weather matches."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from aerolake.analytics.exposure import wind_components
from aerolake.analytics.network import FLIGHT_KEY, with_flight_key
from aerolake.analytics.traffic import airborne, map_cell
from aerolake.functions.columns import all_of, present, total
from aerolake.functions.weather import is_storm, storm_severity
from aerolake.models.training import clamp, predict_held_out, piecewise_linear_features
from aerolake.quality.states import MAX_SPEED
from aerolake.scratch import checkpoint

# Fallback ground speed in m/s, used when there is no training data.
_TYPICAL_SPEED = 200.0

# Valid range of each flight metric. Out-of-range values are faulty and excluded from training.
# Order matters: each metric is scored conditional on the preceding ones.
_METRIC_RANGES = {
    "baro_altitude": (-500, 20_000),
    "velocity": (0, MAX_SPEED),
    "vertical_rate": (-60, 60),
}
_METRIC_PAIRS = list(combinations_with_replacement(_METRIC_RANGES, 2))
_CONTEXT_COLUMNS = ("cell_lat", "cell_lon", "conditions")
# Pseudo-count that smooths each (cell, weather) context toward the global moments.
_PRIOR_FIXES = 30


def predict_ground_speed(matches: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict the ground speed of each held-out airborne match.

    Fits a piecewise linear regression on altitude, vertical rate, track and the nearest weather.
    """
    examples = matches.filter(
        airborne() & present("baro_altitude") & col("velocity").between(0, MAX_SPEED)
    )
    _, tailwind = wind_components()
    features = [
        *piecewise_linear_features(col("baro_altitude"), range(0, 14_000, 1000)),
        *piecewise_linear_features(
            coalesce("vertical_rate", lit(0.0)), (-20, -2, 0, 2, 20)
        ),
        sin(radians("true_track")),
        clamp(tailwind, -40, 40),
        storm_severity(),
    ]
    output_cols = ["run_at", "icao24", "velocity"]
    predictions = predict_held_out(
        examples, output_cols, features, col("velocity"), is_held_out
    )
    speed = coalesce("prediction", lit(_TYPICAL_SPEED))
    return predictions.select(*output_cols, speed.alias("predicted_velocity"))


def score_flight_anomalies(
    matches: DataFrame, cell_degrees: int = 5, threshold: float = 5.0
) -> DataFrame:
    """Score each flight by its deviation from others in the same grid cell and weather.

    Estimates the mean and covariance of altitude, speed and vertical rate per ``cell_degrees`` cell
    and weather condition. Each position fix is scored by Mahalanobis distance, so a speed that is
    normal at altitude is still anomalous near the ground. A flight's ``score`` is the maximum over
    its fixes and is flagged ``unusual`` above ``threshold``; ``reason`` names the metric that
    contributed most.
    """
    airborne_matches = matches.filter(airborne())
    conditions = when(is_storm(), "Storm").otherwise(
        coalesce("weather", lit("Unknown"))
    )
    fixes = checkpoint(
        with_flight_key(airborne_matches).select(
            *FLIGHT_KEY,
            "callsign",
            "run_at",
            "city_id",
            *map_cell(cell_degrees),
            conditions.alias("conditions"),
            *[col(name).cast("double") for name in _METRIC_RANGES],
        )
    )
    scored = _with_standardized_residuals(
        fixes.join(_compute_smoothed_moments(fixes), list(_CONTEXT_COLUMNS))
    )
    residuals = {name: col(f"surprise_{name}") for name in _METRIC_RANGES}
    max_residual = greatest(
        *[
            struct(F.abs(z).alias("size"), lit(n).alias("name"))
            for n, z in residuals.items()
        ]
    )
    scored_fix = struct(
        sqrt(total(z**2 for z in residuals.values())).alias("score"),
        max_residual["name"].alias("reason"),
        col("run_at").alias("worst_run"),
        "city_id",
        "conditions",
    )
    return (
        scored.groupBy(*FLIGHT_KEY, "callsign")
        .agg(
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            F.count("*").alias("fixes"),
            F.max(scored_fix).alias("worst"),
        )
        .select("icao24", "callsign", "first_run", "last_run", "fixes", "worst.*")
        .withColumn("unusual", col("score") > threshold)
    )


def _compute_smoothed_moments(fixes: DataFrame) -> DataFrame:
    """Compute per-context means of metrics and pairwise products, smoothed toward global means."""
    is_valid = all_of(
        col(name).between(*bounds) for name, bounds in _METRIC_RANGES.items()
    )
    terms = {f"mean_{name}": col(name) for name in _METRIC_RANGES}
    terms |= {f"mean_{a}_{b}": col(a) * col(b) for a, b in _METRIC_PAIRS}
    sums = checkpoint(
        fixes.groupBy(*_CONTEXT_COLUMNS).agg(
            count_if(is_valid).alias("seen"),
            *[
                F.sum(when(is_valid, term).otherwise(0)).alias(name)
                for name, term in terms.items()
            ],
        )
    )
    global_means = sums.agg(
        *[try_divide(F.sum(name), F.sum("seen")) for name in terms]
    ).first()
    count = col("seen") + _PRIOR_FIXES
    priors = {
        name: _PRIOR_FIXES * (mean or 0) for name, mean in zip(terms, global_means)
    }
    return sums.withColumns(
        {name: (col(name) + prior) / count for name, prior in priors.items()}
    )


def _with_standardized_residuals(fixes: DataFrame) -> DataFrame:
    """Add each metric's standardized residual, conditional on the preceding metrics.

    Uses a Cholesky decomposition of the context's covariance matrix, so the squared residuals sum
    to the squared Mahalanobis distance. A null metric has a residual of 0.
    """
    loadings: dict[tuple[str, str], Column] = {}
    previous: list[str] = []

    def partial_cov(a: str, b: str, given: list[str]) -> Column:
        covariance = col(f"mean_{a}_{b}") - col(f"mean_{a}") * col(f"mean_{b}")
        return total([covariance, *[-loadings[a, k] * loadings[b, k] for k in given]])

    for name in _METRIC_RANGES:
        for i, other in enumerate(previous):
            loadings[name, other] = (
                partial_cov(other, name, previous[:i]) / loadings[other, other]
            )
        # Floor the standard deviation at 1 (m or m/s) to keep zero-variance contexts finite.
        loadings[name, name] = sqrt(
            greatest(partial_cov(name, name, previous), lit(1.0))
        )
        explained = [loadings[name, k] * col(f"surprise_{k}") for k in previous]
        residual = (col(name) - total([col(f"mean_{name}"), *explained])) / loadings[
            name, name
        ]
        fixes = fixes.withColumn(f"surprise_{name}", coalesce(residual, lit(0.0)))
        previous.append(name)
    return fixes
