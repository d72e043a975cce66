"""Expressions for cleaning and deriving sensor values."""

from __future__ import annotations

from collections.abc import Sequence

# Inclusive range of valid heart rates, in beats per minute. Values outside it are device errors.
MIN_BPM = 40
MAX_BPM = 200


def finite_or_null(value: str) -> str:
    """Return the value, or null if it is NaN or infinite."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def is_valid_bpm(bpm: str) -> str:
    """Check whether a heart rate is within the valid range."""
    return f"({bpm} >= {MIN_BPM} AND {bpm} <= {MAX_BPM})"


def valid_bpm(bpm: str) -> str:
    """Return the heart rate, or null if it is out of range."""
    return f"IF({is_valid_bpm(bpm)}, {bpm}, NULL)"


def bpm_from_interval(seconds: str) -> str:
    """Convert an inter-beat interval to a heart rate, or null if the interval is zero."""
    return f"try_divide(60D, {seconds})"


def norm(axes: Sequence[str]) -> str:
    """Return the Euclidean norm of a vector, or null if any axis is null."""
    return "sqrt(" + " + ".join(f"{axis} * {axis}" for axis in axes) + ")"


def median_of_sorted(values: str) -> str:
    """Return the median of a small sorted array, averaging the two middle values if its length is even."""
    lower_index = f"shiftright(size({values}) - 1, 1)"
    upper_index = f"shiftright(size({values}), 1)"
    return f"((get({values}, {lower_index}) + get({values}, {upper_index})) / 2)"
