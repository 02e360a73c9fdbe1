"""Column naming helpers for categorical levels."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Sequence

_MAX_SLUG_LENGTH = 40


def slug(text: str) -> str:
    """Convert text to a slug of lowercase ASCII letters and digits, separated by underscores."""
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def level_label(column: str, level: str | None) -> str:
    """Format a level for reports as ``column=level``, or just the column name for a null level."""
    return column if level is None else f"{column}={level}"


def indicator_names(
    levels: Sequence[tuple[str, str | None]], taken: Iterable[str] = ()
) -> list[str]:
    """Return a unique, portable column name for each ``(column, level)``, using ``nan`` for null levels.

    Colliding names, such as those of levels that differ only in case, get a hash of the exact level as a suffix.
    """
    base_names = [
        f"{column}_{'nan' if level is None else slug(level)[:_MAX_SLUG_LENGTH]}"
        for column, level in levels
    ]
    name_counts = Counter(name.lower() for name in [*base_names, *taken])
    return [
        (
            name
            if name_counts[name.lower()] == 1
            else f"{name}_{hashlib.sha256(ascii(level).encode()).hexdigest()[:10]}"
        )
        for name, level in zip(base_names, levels)
    ]
