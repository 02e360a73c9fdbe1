"""Row-level feature expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def is_sentinel(column: str, sentinel: float | str) -> Column:
    """Return whether the value equals the sentinel (false for null)."""
    return F.col(column).eqNullSafe(sentinel)


def sentinel_to_null(column: str, sentinel: float | str) -> Column:
    """Replace the sentinel with null, preserving the column type."""
    return F.when(F.col(column) != sentinel, F.col(column))


def elapsed_days(column: str) -> Column:
    """Convert a negative day offset to a positive number of days."""
    return F.abs(F.col(column).cast("double"))


def days_to_years(column: str) -> Column:
    """Convert a negative day offset to a positive number of years."""
    return elapsed_days(column) / DAYS_PER_YEAR


def ratios(pairs: Mapping[str, tuple[str | Column, str | Column]]) -> dict[str, Column]:
    """Build named ratio expressions for ``withColumns``. A null operand or zero denominator yields null."""
    return {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in pairs.items()
    }


def positive_difference(a: str, b: str) -> Column:
    """Return ``max(a - b, 0)``, or 0 if either value is null."""
    return F.greatest(F.col(a) - F.col(b), F.lit(0.0))


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the ``(low, high]`` bin containing the value, or null if out of range."""
    return F.coalesce(
        *(
            F.when((value > low) & (value <= high), index)
            for index, (low, high) in enumerate(pairwise(edges))
        )
    )


def monomials(
    inputs: Sequence[Column], degree: int, prefix: str = "poly_"
) -> dict[str, Column]:
    """Build polynomial features of total degree 0 to ``degree``, named by exponents: ``poly_102`` is ``a * c**2``."""
    if not 0 <= degree <= 9:
        raise ValueError(
            "The degree must lie between 0 and 9, as names hold one digit per input"
        )
    terms = {}
    for term_degree in range(degree + 1):
        for factors in combinations_with_replacement(range(len(inputs)), term_degree):
            exponents = "".join(
                str(factors.count(index)) for index in range(len(inputs))
            )
            terms[prefix + exponents] = reduce(
                mul, (inputs[index] for index in factors), F.lit(1.0)
            )
    return terms


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage such as ``67.40%``, using half-even rounding."""
    return F.concat(
        (F.bround(fraction, 4) * 100).cast("decimal(12,2)").cast("string"), F.lit("%")
    )
