"""Random and stratified sampling with exact sample sizes.

Each row gets a seeded hash of its id. Fitting finds the hash cutoff for each sample, so sampling is a plain
filter: it needs no shuffle and returns the same rows regardless of the table's physical layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabprep import defaults
from tabprep.execution.frames import create_report_df
from tabprep.execution.parallel import run_concurrently
from tabprep.functions.sql import sum_terms, number, with_columns
from tabprep.functions.values import shuffle_key, zero_filled_values
from tabprep.stats.quantiles import exact_quantiles, order_statistics

# Maps each sample percentage to the SQL predicate that selects its rows.
Draws = Mapping[int, str]


@dataclass(frozen=True)
class Strata:
    """Quantile strata of one expression. Intervals are right-closed, and the first also includes the minimum."""

    value: str
    edges: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str, count: int = defaults.STRATA) -> Strata:
        """Bin at exact quantiles, treating missing values as 0. Duplicate edges are dropped, giving fewer strata."""
        value_exprs = zero_filled_values(df, [column])
        quantiles = exact_quantiles(
            df, value_exprs, [step / count for step in range(count + 1)]
        )
        edges = sorted(set(quantiles.get(column, [0.0])))
        return cls(value_exprs[column], tuple(edges if len(edges) > 1 else edges * 2))

    @property
    def count(self) -> int:
        return len(self.edges) - 1

    @property
    def index(self) -> str:
        """The SQL expression for a row's zero-based stratum index."""
        return sum_terms(
            f"int({self.value} > {number(edge)})" for edge in self.edges[1:-1]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``stratum`` with its ``lower_edge`` and ``upper_edge``."""
        edges = f"array({', '.join(map(number, self.edges))})"
        indexed_df = with_columns(df, {"stratum": self.index})
        return with_columns(
            indexed_df,
            {"lower_edge": f"{edges}[stratum]", "upper_edge": f"{edges}[stratum + 1]"},
        )


def fit_random_samples(
    df: DataFrame,
    row_id: str,
    pcts: Sequence[int] = defaults.SAMPLE_PCTS,
    seed: int = defaults.SEED,
) -> Draws:
    """Return predicates that each sample exactly ``floor(n * pct / 100)`` rows without replacement."""
    return _fit_sample_predicates(
        df, shuffle_key(row_id, seed), stratum="0", strata=1, pcts=pcts, at_least=0
    )


def fit_stratified_samples(
    df: DataFrame,
    row_id: str,
    strata: Strata,
    pcts: Sequence[int] = defaults.SAMPLE_PCTS,
    seed: int = defaults.SEED,
) -> Draws:
    """Return predicates that sample an exact percentage of each stratum, and at least one row if it is non-empty."""
    return _fit_sample_predicates(
        df, shuffle_key(row_id, seed), strata.index, strata.count, pcts, at_least=1
    )


def _fit_sample_predicates(
    df: DataFrame,
    key: str,
    stratum: str,
    strata: int,
    pcts: Sequence[int],
    at_least: int,
) -> Draws:
    keyed_df = df.selectExpr(f"{key} AS key", f"{stratum} AS stratum")
    key_exprs = {
        str(index): f"IF(stratum = {index}, key, NULL)" for index in range(strata)
    }
    cutoff_ranks = [
        f"greatest({at_least}, floor(n * {number(pct / 100)})) - 1" for pct in pcts
    ]
    stratum_stats = order_statistics(keyed_df, key_exprs, cutoff_ranks).values()
    predicates = {}
    for pct in pcts:
        cutoffs = [
            stats.at.get(max(at_least, int(stats.count * (pct / 100))) - 1)
            for stats in stratum_stats
        ]
        cutoff_literals = ", ".join(
            "bigint(NULL)" if cutoff is None else number(cutoff) for cutoff in cutoffs
        )
        predicates[pct] = (
            f"coalesce({key} <= array({cutoff_literals})[{stratum}], false)"
        )
    return predicates


def fit_samples(
    df: DataFrame,
    row_id: str,
    stratify_by: str | None,
    pcts: Sequence[int] = defaults.SAMPLE_PCTS,
    seed: int = defaults.SEED,
) -> dict[str, Draws]:
    """Fit the ``random`` and ``stratified`` sample predicates. If ``stratify_by`` is ``None``, both are random."""
    if stratify_by is None:
        return dict.fromkeys(
            ["random", "stratified"], fit_random_samples(df, row_id, pcts, seed)
        )
    random_predicates, stratified_predicates = run_concurrently(
        df.sparkSession,
        lambda: fit_random_samples(df, row_id, pcts, seed),
        lambda: fit_stratified_samples(
            df, row_id, Strata.fit(df, stratify_by), pcts, seed
        ),
    )
    return {"random": random_predicates, "stratified": stratified_predicates}


def draw(df: DataFrame, draws: Draws) -> DataFrame:
    """Draw all samples in one scan. Each row appears once per matching sample, with a leading ``ratio_pct`` column."""
    pct_args = ", ".join(
        f"IF({predicate}, {pct}, NULL)" for pct, predicate in draws.items()
    )
    return df.selectExpr(f"explode(array({pct_args})) AS ratio_pct", "*").filter(
        "ratio_pct IS NOT NULL"
    )


def sampling_summary(df: DataFrame, samples: Mapping[str, Draws]) -> DataFrame:
    """Report the actual sample size for each strategy and percentage in one scan."""
    predicates = {
        (strategy, pct): expr
        for strategy, draws in samples.items()
        for pct, expr in draws.items()
    }
    n_rows, *sizes = df.selectExpr(
        "count(1)", *(f"count_if({expr})" for expr in predicates.values())
    ).first()
    rows = [
        (*sample_key, size, size / n_rows if n_rows else None)
        for sample_key, size in zip(predicates, sizes)
    ]
    return create_report_df(
        df.sparkSession,
        rows,
        "strategy string, ratio_pct int, sampled_rows long, actual_ratio double",
    )
