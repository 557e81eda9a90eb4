"""Count, mean, variance, minimum and maximum of many columns in one scan."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabprep.functions.sql import unpivot, alias_expressions, number


def zero_if_constant(agg_func: str, expr: str) -> str:
    """Return SQL forcing an aggregate such as ``var_pop`` to 0 on constants, where merging can leave rounding error."""
    return f"{agg_func}({expr}) * int(min({expr}) < max({expr}))"


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a column's non-null values. If there are none, every field but ``count`` is ``None``."""

    count: int = 0
    mean: float | None = None
    population_variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def sample_variance(self) -> float | None:
        return (
            self.population_variance * self.count / (self.count - 1)
            if self.count > 1
            else None
        )

    @property
    def sample_std(self) -> float | None:
        return math.sqrt(self.sample_variance) if self.count > 1 else None

    def z_score(self, expr: str) -> str:
        """Return SQL for the population z-score. Nulls are preserved and a constant column gives 0."""
        if not self.population_variance:
            return f"IF({expr} IS NULL, NULL, 0D)"
        return f"(({expr} - {number(self.mean)}) * {number(1 / math.sqrt(self.population_variance))})"


def column_moments(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, Moments]:
    """Compute the moments of each named double expression."""
    if not exprs:
        return {}
    agg_exprs = {
        "count": "count(_value)",
        "mean": "avg(_value)",
        "population_variance": zero_if_constant("var_pop", "_value"),
        "minimum": "min(_value)",
        "maximum": "max(_value)",
    }
    rows = (
        unpivot(df, exprs.values())
        .groupBy("_slot")
        .agg(*alias_expressions(agg_exprs))
        .collect()
    )
    moments_by_slot = {slot: Moments(*moments) for slot, *moments in rows}
    return {
        name: moments_by_slot.get(slot, Moments()) for slot, name in enumerate(exprs)
    }


def moments_of_sets(
    df: DataFrame, *expr_sets: Mapping[str, str]
) -> list[dict[str, Moments]]:
    """Compute :func:`column_moments` for several sets of expressions in one scan. Names may repeat across sets."""
    moments_by_expr = column_moments(
        df, {expr: expr for exprs in expr_sets for expr in exprs.values()}
    )
    return [
        {name: moments_by_expr[expr] for name, expr in exprs.items()}
        for exprs in expr_sets
    ]
