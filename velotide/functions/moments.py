"""SQL aggregate expressions for regressions and correlations."""

from __future__ import annotations


def all_non_constant(*columns: str) -> str:
    """Check whether each of `columns` has more than one distinct value in the group.

    Variance is unreliable here: merging partial means across tasks gives a constant column a variance near 1e-30.
    """
    return " AND ".join(f"min({name}) < max({name})" for name in columns)
