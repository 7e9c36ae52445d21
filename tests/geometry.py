"""Pure-Python geometry helpers for computing expected results by brute force."""

from __future__ import annotations

from math import asin, cos, radians, sin, sqrt


def km(a: tuple, b: tuple) -> float:
    hav_lat, hav_lon = (sin(radians(q - p) / 2) ** 2 for p, q in zip(a, b))
    return 12742 * asin(
        min(1, sqrt(hav_lat + cos(radians(a[0])) * cos(radians(b[0])) * hav_lon))
    )


def in_box(a: tuple, b: tuple, degrees: float | None = 2) -> bool:
    return degrees is None or all(abs(p - q) <= degrees for p, q in zip(a, b))
