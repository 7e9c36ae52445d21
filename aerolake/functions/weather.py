"""Storm classification based on weather descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit

from aerolake.functions.columns import ColumnOrName, as_column

# Weather descriptions classified as storms, from least to most severe.
STORM_DESCRIPTIONS = ("moderate rain", "heavy intensity rain", "very heavy rain")


def is_storm(
    description: ColumnOrName = "description",
    storms: Sequence[str] = STORM_DESCRIPTIONS,
) -> Column:
    """Return true if the description exactly matches one of ``storms``, else false (never null)."""
    description = as_column(description)
    return description.isNotNull() & description.isin(*storms)


def storm_severity(description: ColumnOrName = "description") -> Column:
    """Return the severity from 1 (mildest) to 3 (worst), or 0 for other or unknown weather."""
    severity = array_position(lit(list(STORM_DESCRIPTIONS)), as_column(description))
    return coalesce(severity, lit(0))
