"""Named SQL aggregates with consistent semantics across all feature blocks.

Aggregates ignore nulls, and an all-null group sums to 0. Variance and standard deviation are sample statistics: null
for fewer than two values and exactly 0 for constant values, where merging partial aggregates would otherwise leave
floating-point error.
"""

_TEMPLATES = {
    "size": "count({row})",
    "count": "count({value})",
    "nunique": "count(DISTINCT {value})",
    "min": "min({number})",
    "max": "max({number})",
    "mean": "try_divide(sum({number}), count({value}))",
    "sum": "coalesce(sum({number}), 0D)",
    "var": "var_samp({number}) * int(min({number}) < max({number}))",
    "std": "stddev_samp({number}) * int(min({number}) < max({number}))",
}
_ZERO_WHEN_EMPTY = {"size", "count", "nunique", "sum"}


def statistic(name: str, value: str, where: str | None = None) -> str:
    """Return SQL for the named aggregate of ``value``.

    If ``where`` is set, only matching rows are aggregated, and a group with no matches yields null for every statistic.
    """
    if name not in _TEMPLATES:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {sorted(_TEMPLATES)}"
        )
    if where is None:
        return _TEMPLATES[name].format(row="1", value=value, number=f"double({value})")
    value = f"IF({where}, {value}, NULL)"
    row_marker = f"IF({where}, 1, NULL)"
    agg_expr = _TEMPLATES[name].format(
        row=row_marker, value=value, number=f"double({value})"
    )
    return (
        f"IF(count({row_marker}) > 0, {agg_expr}, NULL)"
        if name in _ZERO_WHEN_EMPTY
        else agg_expr
    )


def stable_mean(value: str) -> str:
    """Return SQL for a mean that is exact for constant columns, so they stay constant after mean imputation."""
    return (
        f"IF(min({value}) = max({value}), double(min({value})), avg(double({value})))"
    )


def pearson(a: str, b: str) -> str:
    """Return SQL for the Pearson correlation over pairwise-complete rows, or null if either side is constant on them.

    Spark's built-in ``corr`` raises on a constant column in ANSI mode.
    """
    x = f"IF({b} IS NOT NULL, double({a}), NULL)"
    y = f"IF({a} IS NOT NULL, double({b}), NULL)"
    correlation = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), greatest(-1D, least(1D, {correlation})), NULL)"


def constant_moments(count: str, value: str) -> str:
    """Return SQL for the moments of ``count`` copies of ``value``, as the struct ``pooled_moments`` expects."""
    return f"named_struct('n', double({count}), 'mean', double({value}), 'squares', 0D)"


def pooled_moments(partial_moments: str) -> str:
    """Merge an array of ``(n, mean, squares)`` using Chan's formula. ``squares`` is the sum of squared deviations."""
    weight = "try_divide(b.n, a.n + b.n)"
    delta = "(b.mean - a.mean)"
    merged = (
        f"named_struct('n', a.n + b.n, 'mean', a.mean + {delta} * {weight},"
        f" 'squares', a.squares + b.squares + a.n * {weight} * {delta} * {delta})"
    )
    return f"aggregate({partial_moments}, {constant_moments('0', '0')}, (a, b) -> IF(b.n > 0, {merged}, a))"
