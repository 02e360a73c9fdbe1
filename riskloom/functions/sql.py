"""Helpers that build Spark SQL expression strings.

Operators that touch hundreds of columns pass Spark one SQL string per column. Building the same expressions from
``Column`` objects takes dozens of JVM calls each, which adds seconds to every wide plan.
"""

import math
import re
import sys
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[\w =:,./+()-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Return a SQL literal that round-trips exactly, even if it contains quotes, escapes or ``${variables}``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def array(exprs: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(exprs)})"


def lookup(values: Iterable[str | float | None], index: str) -> str:
    """Return SQL for a zero-based array lookup. Spark constant-folds the array, so each row costs one lookup."""
    return f"{array(map(literal, values))}[{index}]"


def is_finite(value: str) -> str:
    """Return SQL that is false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs(double({value})) <= {sys.float_info.max!r}D"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and +/-infinity with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def clipped(value: str, low: str, high: str) -> str:
    """Return SQL that clips to ``[low, high]``. Non-finite values become null, and null bounds are ignored."""
    return (
        f"IF({is_finite(value)}, least(greatest(double({value}), {low}), {high}), NULL)"
    )
