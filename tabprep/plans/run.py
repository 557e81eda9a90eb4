"""End-to-end pipeline from input files to reduced tables, split into independently runnable, resumable phases."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tabprep.execution.parallel import run_concurrently
from tabprep.execution.scratch import scratch_scope
from tabprep.operators.profile import count_missing, missing_rating
from tabprep.operators.validate import RuleSet, integrity_flags
from tabprep.plans.cleaning import CleaningOptions, clean
from tabprep.plans.export import write_tables
from tabprep.plans.features import FeatureSpec, build_features
from tabprep.plans.reduction import ReductionOptions, reduce_table
from tabprep.roles import Roles, require_columns
from tabprep.sources.deliveries import load_deliveries
from tabprep.sources.filesystem import read_json, write_json
from tabprep.sources.parquet import write_parquet
from tabprep.sources.records import RECORD_COLUMNS, split_records

PHASES = ("loading", "cleaning", "features", "reduction")


class PhaseNotFinishedError(RuntimeError):
    """Raised when the output of an unfinished phase is requested."""


@dataclass(frozen=True)
class DatasetConfig:
    """Pipeline configuration for a dataset.

    Attributes:
        schema: Schema of the input files.
        expected_types: Expected data type class per column, used by the integrity check.
        feature_view: View written by the features phase: ``full``, ``analysis`` or ``ml_ready``.
    """

    schema: StructType
    roles: Roles
    rules: RuleSet = RuleSet()
    expected_types: Mapping[str, type[DataType]] = field(default_factory=dict)
    cleaning: CleaningOptions = CleaningOptions()
    features: FeatureSpec = field(default_factory=FeatureSpec)
    feature_view: str = "full"
    reduction: ReductionOptions = ReductionOptions()


@dataclass(frozen=True)
class PipelineRun:
    """A single pipeline run. All state is persisted in ``folder``, so a later Spark application can resume it.

    A phase is marked unfinished before it writes anything and finished only afterwards, so a partially written table
    is never used. Rerunning a phase also invalidates the downstream phases built on its output.
    """

    spark: SparkSession
    folder: str
    recipe: DatasetConfig

    def run_all(
        self, read_input: Callable[[], DataFrame], save_report: bool = True
    ) -> dict:
        """Run all phases from scratch and return the :meth:`report`. The first error aborts the run and is re-raised.

        Args:
            read_input: Returns the input DataFrame. Called here so that a missing input is also reported.
            save_report: Whether to write the report to ``run_summary.json``, even if the run fails.
        """
        failure = {}
        for phase in filter(self.is_finished, reversed(PHASES)):
            self._mark(phase, {})
        try:
            self.run_phase("loading", read_input())
            self.resume()
        except Exception as error:
            failure = {"complete": False, "error": f"{type(error).__name__}: {error}"}
            raise
        finally:
            if save_report:
                write_json(
                    self.spark,
                    f"{self.folder}/run_summary.json",
                    {**self.report(), **failure},
                )
        return self.report()

    def resume(self, until: str = PHASES[-1]) -> list[str]:
        """Run the phases after the last finished one, up to and including ``until``, and return their names."""
        pending = []
        for phase in reversed(PHASES[: _get_phase_index(until) + 1]):
            if self.is_finished(phase):
                break
            pending.insert(0, phase)
        for phase in pending:
            self.run_phase(phase)
        return pending

    def run_phase(self, phase: str, table: DataFrame | None = None) -> dict:
        """Run one phase on ``table``, defaulting to the previous phase's output, and return its summary.

        The loading phase accepts input file records, or a DataFrame with ``file_id`` and ``content`` columns.

        Raises:
            ValueError: If the phase is unknown.
            PhaseNotFinishedError: If no input is available.
            MissingColumnsError: If ``table`` lacks a required column. Not raised for a key, measure or target
                dropped by an earlier phase: a dropped measure is treated as 0, and a dropped target is skipped.
        """
        phase_index = _get_phase_index(phase)
        upstream_attempt = None
        roles = self.recipe.roles
        handler, required_columns = {
            "loading": (self._load, RECORD_COLUMNS),
            "cleaning": (self._clean, roles.essential),
            "features": (self._build_features, roles.essential),
            "reduction": (self._reduce, roles.targets),
        }[phase]
        if table is not None:
            table = (
                split_records(table)
                if phase == "loading" and "content" in table.columns
                else table
            )
            require_columns(table, required_columns)
        elif phase_index == 0:
            raise PhaseNotFinishedError(
                "the loading phase needs the records of delivered files"
            )
        else:
            table = self.table(PHASES[phase_index - 1])
            upstream_attempt = self._marker(PHASES[phase_index - 1])["attempt"]
        self._mark(phase, {})
        with scratch_scope(self.spark):
            summary = handler(table)
        self._mark(
            phase,
            {
                "attempt": uuid.uuid4().hex,
                "built_on": upstream_attempt,
                "summary": summary,
            },
        )
        return summary

    def is_finished(self, phase: str) -> bool:
        return bool(self._marker(phase))

    def table(self, phase: str) -> DataFrame:
        """Read the output table of the loading, cleaning or features phase."""
        if not self.is_finished(phase):
            raise PhaseNotFinishedError(
                f"the {phase} phase has not finished in {self.folder}"
            )
        return self.spark.read.parquet(f"{self.folder}/{phase}")

    def report(self) -> dict:
        """Return the run's completion status and the summary of each finished phase."""
        summaries = {
            phase: marker["summary"]
            for phase in PHASES
            if (marker := self._marker(phase))
        }
        return {"complete": len(summaries) == len(PHASES), "phases": summaries}

    def _mark(self, phase: str, marker: dict) -> None:
        write_json(self.spark, f"{self.folder}/{phase}.json", marker)

    def _marker(self, phase: str) -> dict:
        """Return the phase's completion marker, or an empty dict if it is unfinished or its upstream was rerun."""
        phase_index = _get_phase_index(phase)
        try:
            marker = read_json(self.spark, f"{self.folder}/{phase}.json")
        except (FileNotFoundError, json.JSONDecodeError):
            return {}
        if marker.get("built_on") and marker["built_on"] != self._marker(
            PHASES[phase_index - 1]
        ).get("attempt"):
            return {}
        return marker

    def _store(self, phase: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, f"{self.folder}/{phase}")

    def _load(self, records_df: DataFrame) -> dict:
        config = self.recipe
        load_result = load_deliveries(
            records_df, config.schema, f"{self.folder}/records"
        )
        _, missing_counts, n_rejected, integrity = run_concurrently(
            self.spark,
            lambda: self._store("loading", load_result.numbered(config.roles.row_id)),
            lambda: count_missing(load_result.accepted, config.schema.names),
            load_result.quarantined.count,
            integrity_flags(
                load_result.accepted.drop("file_id", "record_no"),
                config.roles,
                config.expected_types,
            ).first,
        )
        return {
            "original_rows": missing_counts.n_rows,
            "rejected_records": n_rejected,
            "original_columns": len(config.schema),
            "missing_values": missing_counts.total,
            "missing_rating": missing_rating(
                missing_counts.total, missing_counts.cells
            ),
            "integrity": integrity.asDict(),
        }

    def _clean(self, df: DataFrame) -> dict:
        result = clean(df, self.recipe.roles, self.recipe.cleaning)
        n_rows, audit = run_concurrently(
            self.spark,
            lambda: self._store("cleaning", result.delivered).count(),
            lambda: result.audit(self.recipe.rules),
        )
        return {
            "rows_removed": result.raw_missing.n_rows - n_rows,
            "columns_removed": len(result.dropped),
            "values_filled": sum(result.values_filled.values()),
            **audit,
        }

    def _build_features(self, df: DataFrame) -> dict:
        roles = self.recipe.roles
        view = self.recipe.feature_view
        features = build_features(df, roles, self.recipe.features, roles.absent(df))
        written_df = self._store("features", features.views()[view])
        shape = {
            "final_rows": written_df.count(),
            "final_columns": len(roles.data_columns(features.table)),
        }
        return {**shape, **features.audit()}

    def _reduce(self, df: DataFrame) -> dict:
        targets = tuple(
            target for target in self.recipe.roles.targets if target in df.columns
        )
        reduction = reduce_table(
            df, replace(self.recipe.roles, targets=targets), self.recipe.reduction
        )
        tables = reduction.tables()
        _, report_df = run_concurrently(
            self.spark,
            lambda: write_tables(self.spark, tables, f"{self.folder}/reduction"),
            reduction.report,
        )
        return {
            "datasets_created": len(tables),
            "datasets": list(tables),
            **report_df.first().asDict(),
        }


def _get_phase_index(phase: str) -> int:
    if phase not in PHASES:
        raise ValueError(f"unknown phase {phase!r}; choose from {PHASES}")
    return PHASES.index(phase)
