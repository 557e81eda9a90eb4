"""The data cleaning job and its audit and data quality reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabprep import defaults
from tabprep.execution.frames import create_report_df
from tabprep.execution.parallel import run_concurrently, map_concurrently
from tabprep.execution.scratch import store
from tabprep.functions.values import finite_values
from tabprep.operators import missing, outliers
from tabprep.operators.duplicates import drop_duplicate_rows
from tabprep.operators.encoding import label_encode
from tabprep.operators.profile import MissingCounts, count_missing, percent
from tabprep.operators.scaling import standardize
from tabprep.operators.validate import RuleSet, count_violations
from tabprep.roles import Roles, numeric_columns, require_columns, text_columns
from tabprep.stats.moments import column_moments

MISSING_STRATEGIES = ("auto", "drop", "fill_zero", "fill_median")
OUTLIER_METHODS = ("cap", "remove", "log_transform", "none")


@dataclass(frozen=True)
class CleaningOptions:
    """Options for :func:`clean`, in the order of its steps.

    Attributes:
        drop_useless: Drop remark columns and empty columns.
        missing: ``auto`` sets null measures to 0 and drops sparse columns; ``drop`` removes incomplete rows;
            ``fill_zero`` fills missing values with 0; ``fill_median`` imputes the median, or the mode for strings.
        drop_duplicates: Deduplicate rows, keeping the lowest row id.
        outliers: ``cap``, ``remove``, ``log_transform`` or ``none``, applied to the measures.
        encode: Label-encode non-key string columns in sorted order.
        scale: Standardize non-key numeric columns to z-scores.
    """

    drop_useless: bool = True
    missing: str = "auto"
    drop_duplicates: bool = True
    outliers: str = "cap"
    encode: bool = False
    scale: bool = False
    sparse_share: float = defaults.SPARSE_COLUMN_SHARE
    iqr_multiplier: float = defaults.IQR_MULTIPLIER

    def __post_init__(self) -> None:
        if self.missing not in MISSING_STRATEGIES:
            raise ValueError(
                f"unknown missing strategy {self.missing!r}; choose from {MISSING_STRATEGIES}"
            )
        if self.outliers not in OUTLIER_METHODS:
            raise ValueError(
                f"unknown outlier method {self.outliers!r}; choose from {OUTLIER_METHODS}"
            )


@dataclass(frozen=True)
class CleaningResult:
    """The result of :func:`clean`. Reports are computed on demand.

    Attributes:
        raw: The input DataFrame.
        raw_missing: Missing value counts for the input.
        filled: The DataFrame after dropping columns and handling missing values.
        distinct: The DataFrame after deduplication.
        fences: The IQR fences used to cap the measures; empty for the other outlier methods.
        treated: The DataFrame after outlier handling, before scaling and encoding.
        table: The output for downstream jobs. It still has the :attr:`emptied` columns, filled like any other.
    """

    roles: Roles
    options: CleaningOptions
    raw: DataFrame
    raw_missing: MissingCounts
    filled: DataFrame
    distinct: DataFrame
    fences: Mapping[str, outliers.Fences]
    treated: DataFrame
    table: DataFrame

    @property
    def emptied(self) -> list[str]:
        """The key and measure columns that are dropped because all their values were missing."""
        empty_columns = (
            self.raw_missing.empty_columns if self.options.drop_useless else []
        )
        return [column for column in empty_columns if column in self.roles.essential]

    @property
    def delivered(self) -> DataFrame:
        """The final output, excluding all dropped columns."""
        return self.table.drop(*self.emptied)

    @property
    def dropped(self) -> list[str]:
        """The columns that were removed."""
        return [
            column
            for column in self.raw.columns
            if column not in self.filled.columns or column in self.emptied
        ]

    @property
    def values_filled(self) -> dict[str, int]:
        """The number of imputed values in each column covered by the missing value strategy."""
        missing_counts = self.raw_missing
        retained_columns = self.roles.data_columns(self.filled)
        fillable = {
            "auto": self.roles.measures,
            "drop": (),
            "fill_zero": numeric_columns(self.raw) + text_columns(self.raw),
            "fill_median": [
                column
                for column in retained_columns
                if column not in missing_counts.empty_columns
            ],
        }[self.options.missing]
        return {
            name: 0 if name in self.emptied else missing_counts.by_column[name]
            for name in retained_columns
            if name in fillable
        }

    def _count_outliers(self, df: DataFrame) -> dict[str, int]:
        return outliers.count_outliers(
            df,
            outliers.fit_fences(df, self.roles.measures, self.options.iqr_multiplier),
        )

    def audit(self, rules: RuleSet) -> dict:
        """Count missing values and outliers in the input, and rule violations after cleaning (unencoded, unscaled)."""
        outliers_before, violations = run_concurrently(
            self.raw.sparkSession,
            lambda: self._count_outliers(self.raw),
            lambda: count_violations(self.treated, rules.rules_for(self.treated))
            .drop("all_passed")
            .collect(),
        )
        return {
            "missing_before": self.raw_missing.by_column,
            "outliers_before": outliers_before,
            "dropped_columns": self.dropped,
            "violations_after": [row.asDict() for row in violations],
            "consistent": not any(row.violations for row in violations),
        }

    def report(self) -> DataFrame:
        """Report row and column counts before and after cleaning, and how many values or rows each step affected."""
        rows_before = self.raw_missing.n_rows
        options = self.options
        n_complete, n_distinct, rows_after, capped_counts = run_concurrently(
            self.raw.sparkSession,
            lambda: self.filled.count() if options.missing == "drop" else rows_before,
            self.distinct.count,
            self.treated.count,
            lambda: outliers.count_outliers(self.distinct, self.fences),
        )
        totals = {
            "rows_before": rows_before,
            "rows_after": rows_after,
            "columns_before": len(self.roles.data_columns(self.raw)),
            "columns_after": len(self.roles.data_columns(self.raw)) - len(self.dropped),
            "drop_duplicates": n_complete - n_distinct,
        }
        if options.missing == "drop":
            totals["drop_incomplete"] = rows_before - n_complete
        if options.outliers == "remove":
            totals["remove_outliers"] = n_distinct - rows_after
        fill_step = "fill_median" if options.missing == "fill_median" else "fill_zero"
        rows = [
            *((step, "*", affected) for step, affected in totals.items()),
            *(
                ("drop_column", column, self.raw_missing.by_column[column])
                for column in self.dropped
            ),
            *(
                (fill_step, column, affected)
                for column, affected in self.values_filled.items()
            ),
            *(
                ("cap_outliers", column, affected)
                for column, affected in capped_counts.items()
            ),
        ]
        return create_report_df(
            self.raw.sparkSession,
            rows,
            "step string, column_name string, affected long",
        )

    def quality_before_after(self) -> DataFrame:
        """Compare shape, missing values, outliers and completeness of raw and cleaned data, fitting fences on each."""
        outliers_before, outliers_after, missing_after = run_concurrently(
            self.raw.sparkSession,
            lambda: self._count_outliers(self.raw),
            lambda: self._count_outliers(self.table),
            lambda: count_missing(self.table, self.roles.data_columns(self.delivered)),
        )
        stages = ("before", self.raw_missing, outliers_before), (
            "after",
            missing_after,
            outliers_after,
        )
        rows = []
        for stage, missing_counts, outlier_counts in stages:
            gain = (
                missing_counts.completeness - self.raw_missing.completeness
                if missing_counts.cells
                else None
            )
            shape = missing_counts.n_rows, len(missing_counts.by_column)
            rows.append(
                (
                    stage,
                    *shape,
                    missing_counts.total,
                    sum(outlier_counts.values()),
                    missing_counts.completeness,
                    gain,
                )
            )
        schema = (
            "stage string, n_rows long, n_columns int, null_cells long, "
            "outliers long, completeness double, completeness_gain double"
        )
        return create_report_df(self.raw.sparkSession, rows, schema)

    def distribution_shift(self) -> DataFrame:
        """Report each measure's mean, sample stddev and max before and after cleaning, and its stddev reduction."""
        spark = self.raw.sparkSession
        measures = self.roles.measures
        raw_moments, cleaned_moments = map_concurrently(
            spark,
            lambda df: column_moments(df, finite_values(df, measures)),
            [self.raw, self.table],
        )
        rows = []
        for measure in measures:
            before, after = raw_moments[measure], cleaned_moments[measure]
            has_std = before.count > 1 and after.count > 1
            reduction_pct = (
                percent(before.sample_std - after.sample_std, before.sample_std)
                if has_std
                else None
            )
            stats = [
                stat
                for moments in (before, after)
                for stat in (moments.mean, moments.sample_std, moments.maximum)
            ]
            rows.append((measure, *stats, reduction_pct))
        schema = (
            "measure string, mean_before double, std_before double, max_before double, "
            "mean_after double, std_after double, max_after double, std_reduction_pct double"
        )
        return create_report_df(spark, rows, schema)


def deduplicate_and_materialize(
    df: DataFrame, roles: Roles, required_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows and materialize the result, so that downstream fits do not repeat the shuffle.

    Args:
        required_columns: Materialize only these, the row id and the measures. Deduplication still uses all columns.
    """
    deduplicated_df = drop_duplicate_rows(df, roles.row_id)
    if required_columns is not None:
        deduplicated_df = deduplicated_df.drop(
            *set(df.columns) - {roles.row_id, *roles.measures, *required_columns}
        )
    return store(deduplicated_df).for_many_scans()


def clean(
    df: DataFrame,
    roles: Roles,
    options: CleaningOptions = CleaningOptions(),
    required_columns: Sequence[str] | None = None,
) -> CleaningResult:
    """Drop remark and empty columns, handle nulls, deduplicate, treat outliers, then optionally encode and scale.

    Each step runs on the previous step's output, so imputed zeros affect the IQR fences and duplicates do not.

    Args:
        required_columns: The only columns used downstream, besides the row id and the measures.

    Raises:
        MissingColumnsError: If a key or measure column is missing.
    """
    require_columns(df, roles.essential)
    missing_counts = count_missing(df, roles.data_columns(df))
    to_drop = [
        *roles.remarks,
        *(
            column
            for column in missing_counts.empty_columns
            if column not in roles.essential
        ),
    ]
    filled_df = _handle_missing_values(
        missing.nan_to_null(df.drop(*to_drop) if options.drop_useless else df),
        roles,
        missing_counts,
        options,
    )
    deduplicated_df = (
        deduplicate_and_materialize(filled_df, roles, required_columns)
        if options.drop_duplicates
        else filled_df
    )

    fences, treated_df = {}, deduplicated_df
    if options.outliers == "cap":
        fences = outliers.fit_fences(
            deduplicated_df, roles.measures, options.iqr_multiplier
        )
        treated_df = outliers.cap_outliers(deduplicated_df, fences)
    elif options.outliers == "remove":
        treated_df = outliers.remove_outliers(
            deduplicated_df, roles.measures, options.iqr_multiplier
        )
    elif options.outliers == "log_transform":
        treated_df = outliers.log_transform_skewed_columns(
            deduplicated_df, roles.measures, options.iqr_multiplier
        )

    cleaned_df = (
        standardize(treated_df, roles.features(treated_df))
        if options.scale
        else treated_df
    )
    if options.encode:
        cleaned_df = label_encode(cleaned_df, roles.categories(cleaned_df))
    return CleaningResult(
        roles,
        options,
        df,
        missing_counts,
        filled_df,
        deduplicated_df,
        fences,
        treated_df,
        cleaned_df,
    )


def _handle_missing_values(
    df: DataFrame, roles: Roles, missing_counts: MissingCounts, options: CleaningOptions
) -> DataFrame:
    if options.missing == "auto":
        return missing.fill_zero(
            df.drop(
                *missing.find_sparse_columns(
                    missing_counts, roles, options.sparse_share
                )
            ),
            roles.measures,
        )
    incomplete_columns = [
        column for column in roles.data_columns(df) if missing_counts.by_column[column]
    ]
    if options.missing == "drop":
        return missing.drop_incomplete_rows(
            df,
            [
                column
                for column in incomplete_columns
                if column not in missing_counts.empty_columns
            ],
        )
    if options.missing == "fill_zero":
        return missing.fill_zero(df, incomplete_columns)
    return missing.impute_missing(
        df, missing.fit_imputation_values(df, incomplete_columns)
    )
