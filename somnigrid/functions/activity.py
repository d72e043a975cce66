"""Expressions that derive activity levels from counts or one-hot flags and map level codes to labels."""

from __future__ import annotations

from collections.abc import Sequence

from somnigrid.functions.expressions import strings

# Wristband activity levels, encoded as 1 to 5 in this order.
LEVELS = ("Sedentary", "Light", "Moderate", "Vigorous", "Very Vigorous")

# Lower bounds of levels 2 to 5 in counts per minute: the first from Matthews et al. (2008), the rest from Freedson
# et al. (1998). They were calibrated on a hip-worn device's counts, so on wrist data they only show relative effort.
CUT_POINTS = (100, 1952, 5725, 9499)


def level_code(count: str, cut_points: Sequence[float] = CUT_POINTS) -> str:
    """Return the 1-based level for an activity count, or null if the count is null."""
    return (
        "(1 + "
        + " + ".join(f"int({count} >= {threshold})" for threshold in cut_points)
        + ")"
    )


def one_hot_to_code(flags: Sequence[str]) -> str:
    """Return the 1-based index of the largest non-null flag (the first on ties), or null if all flags are null."""
    max_flag = f"greatest({', '.join(flags)})"
    return (
        "CASE "
        + " ".join(
            f"WHEN {flag} = {max_flag} THEN {code}"
            for code, flag in enumerate(flags, 1)
        )
        + " END"
    )


def code_to_label(code: str, labels: Sequence[str] = LEVELS) -> str:
    """Return the label for an ordinal code, or null if the code is null or unknown."""
    return f"get(array({strings(labels)}), {code} - 1)"
