"""Helpers for writing DataFrame steps with SQL expression text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def exprs(*texts: str) -> list[Column]:
    """Expression texts as columns, to give ``agg`` the notation of ``selectExpr``."""
    return [expr(text) for text in texts]


def string_literal(value: str) -> str:
    """A string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def strings(values: Iterable[str]) -> str:
    """Comma-separated string literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(string_literal(value) for value in values)


def double(value: float) -> str:
    """A double literal; a bare ``0.5`` would be a decimal."""
    return f"({float(value)!r}D)"


def identifier(name: str) -> str:
    """A column name that may hold spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def evaluated_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Move costly columns to the end of the row in a way that makes later steps reuse their values.

    Catalyst pushes a filter below a projection by repeating the projected expression, which would parse
    every text twice or more. It never looks through a generator, and this one yields exactly one row.
    """
    names = ", ".join(columns)
    return rows.selectExpr(f"* EXCEPT ({names})", f"inline(array(struct({names})))")
