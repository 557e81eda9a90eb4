"""Test end-to-end pipeline runs, individual phases, resuming and the reduction job's output tables."""

import json
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tabprep.__main__ import main
from tabprep.functions.sql import quote
from tabprep.operators.forest import ForestSettings
from tabprep.operators.selection import SelectionConsensus
from tabprep.plans import run as run_module
from tabprep.plans.reduction import ReductionOptions, reduce_table
from tabprep.plans.run import PhaseNotFinishedError, PipelineRun
from tabprep.queries import binning, runs
from tabprep.queries.loading_sql import LOAD_RECAP_FILES, VALIDATE_RECAP_FILES
from tabprep.recaps import CATEGORIES, FEATURES, OUTCOMES, VILLAGE_ROLES, read_table
from tabprep.roles import MissingColumnsError, Roles
from tests import made_up_tables
from tests.helpers import assert_same_table, run_sql

QUICK_RECIPE = replace(
    runs.RECAP_CONFIG, features=FEATURES.switch(statistical=False, categorical=False)
)


def test_pipeline_end_to_end(spark, small_dir, tmp_path):
    loaded = run_sql(LOAD_RECAP_FILES, small_dir).to_pandas().drop(columns="file_id")
    cleaned = (
        loaded.drop(columns="keterangan")
        .fillna(dict.fromkeys(OUTCOMES, 0))
        .drop_duplicates()
    )
    n_one_hot_cols = sum(
        n_levels for n_levels in cleaned[list(CATEGORIES)].nunique() if n_levels <= 10
    )
    assert runs.prepare_end_to_end(
        spark, small_dir, str(tmp_path)
    ).first().asDict() == {
        "original_rows": len(loaded),
        "rejected_records": run_sql(VALIDATE_RECAP_FILES, small_dir)
        .to_pandas()
        .rejected.sum(),
        "original_columns": 18,
        "missing_values": loaded.isna().sum().sum(),
        "missing_rating": "manageable",
        "rows_removed": len(loaded) - len(cleaned),
        "columns_removed": 1,
        "values_filled": loaded[list(OUTCOMES)].isna().sum().sum(),
        "final_rows": len(cleaned),
        "final_columns": 17 + 17 + n_one_hot_cols,
        "datasets_created": 14,
    }
    summary = json.loads((tmp_path / "run_summary.json").read_text())
    assert (
        summary["complete"] and summary["phases"]["loading"]["integrity"]["has_missing"]
    )
    written_datasets = {
        path.parent.name for path in (tmp_path / "reduction").glob("*/*.csv")
    }
    assert set(summary["phases"]["reduction"]["datasets"]) == written_datasets


def test_failed_run_stops_reports_error_and_can_resume(
    spark, small_dir, tmp_path, monkeypatch
):
    run = PipelineRun(spark, str(tmp_path), QUICK_RECIPE)

    def fail_after_partial_write(df, *_):
        run_module.write_parquet(df.limit(3), str(tmp_path / "features"))
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(run_module, "build_features", fail_after_partial_write)
        run.run_all(lambda: read_table(spark, small_dir, "recap_files"))
    summary = json.loads((tmp_path / "run_summary.json").read_text())
    assert (summary["complete"], summary["error"]) == (False, "OSError: disk full")
    assert (
        list(summary["phases"]) == ["loading", "cleaning"]
        and not (tmp_path / "reduction").exists()
    )

    assert run.resume(until="features") == ["features"]
    assert run.table("features").count() == run.table("cleaning").count()
    assert run.resume(until="features") == []
    run.run_phase("cleaning")
    assert not run.is_finished("features")


@pytest.mark.parametrize("save_report", [True, False])
def test_missing_input_raises_and_writes_report_only_if_enabled(
    spark, tmp_path, save_report
):
    with pytest.raises(FileNotFoundError):
        runs.prepare_end_to_end(
            spark, str(tmp_path / "nowhere"), str(tmp_path), save_report
        )
    assert (tmp_path / "run_summary.json").exists() == save_report


def test_failed_rerun_does_not_report_stale_phases(spark, small_dir, tmp_path):
    main(["phase", "loading", str(tmp_path), "--input", small_dir])
    with pytest.raises(FileNotFoundError):
        runs.prepare_end_to_end(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert json.loads((tmp_path / "run_summary.json").read_text())["phases"] == {}


@pytest.mark.parametrize(("n_records", "n_tables"), [(0, 8), (12, 12)])
def test_run_handles_empty_target_and_no_binnable_columns(
    spark, tmp_path, n_records, n_tables
):
    """Of 14 tables, the run skips the binned one, one per dropped target, and two if no target remains for consensus."""
    recaps = made_up_tables.hollow()["case_recaps"][:n_records]
    (tmp_path / "delivery.csv").write_bytes(made_up_tables.to_csv_text(recaps).encode())
    summary = runs.prepare_end_to_end(
        spark, str(tmp_path), str(tmp_path / "run")
    ).first()
    assert (summary.final_rows, summary.datasets_created) == (n_records, n_tables)


def test_resuming_completed_run_is_idempotent_and_needs_no_input(
    spark, small_dir, tmp_path
):
    first_result = runs.resume_after_stop(spark, small_dir, str(tmp_path)).toArrow()
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert_same_table(
        runs.resume_after_stop(spark, str(tmp_path / "gone"), str(tmp_path)),
        first_result,
    )
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


def test_run_phase_validates_preconditions(spark, small_dir, tmp_path):
    run = PipelineRun(spark, str(tmp_path), QUICK_RECIPE)
    with pytest.raises(ValueError, match="unknown phase"):
        run.run_phase("plotting")
    with pytest.raises(PhaseNotFinishedError, match="cleaning"):
        run.run_phase("features")
    with pytest.raises(MissingColumnsError, match="sembuh"):
        run.run_phase(
            "features", read_table(spark, small_dir, "case_recaps").drop("sembuh")
        )


def test_cli_runs_phase_and_resumes(spark, small_dir, tmp_path, capsys):
    main(["phase", "loading", str(tmp_path), "--input", small_dir])
    assert list(json.loads(capsys.readouterr().out)["phases"]) == ["loading"]
    main(["resume", str(tmp_path), "--until", "cleaning"])
    assert list(json.loads(capsys.readouterr().out)["phases"]) == [
        "loading",
        "cleaning",
    ]


def test_rerun_archives_stale_tables(spark, small_dir, tmp_path):
    (tmp_path / "notes").mkdir()
    options = ReductionOptions(
        selection=False,
        clustering=False,
        binning=False,
        variance_pcts=[90],
        sample_pcts=[50],
    )
    for sampling in True, False:
        runs.reduce_and_export(
            spark, small_dir, str(tmp_path), replace(options, sampling=sampling)
        )
    assert {path.name for path in tmp_path.glob("[!._]*")} == {"notes", "pca_90"}
    assert len(list(tmp_path.glob("_superseded/*_50pct-*"))) == 2


def test_seed_propagates_to_forest_settings(spark, monkeypatch):
    seeds = []
    monkeypatch.setattr(
        SelectionConsensus, "fit", lambda *args: seeds.append(args[-1].seed)
    )
    options = ReductionOptions(
        pca=False, clustering=False, sampling=False, binning=False, seed=7
    )
    reduce_table(spark.range(3), Roles("id"), options)
    assert seeds == [7]


def test_reduction_methods_can_be_disabled_and_targets_are_required(spark, small_dir):
    villages = read_table(spark, small_dir, "village_indicators")
    only_pca = ReductionOptions(
        selection=False, clustering=False, sampling=False, binning=False
    )
    assert list(reduce_table(villages, VILLAGE_ROLES, only_pca).tables()) == [
        "pca_95",
        "pca_90",
        "pca_85",
    ]
    with pytest.raises(MissingColumnsError, match="meninggal"):
        reduce_table(villages.drop("meninggal"), VILLAGE_ROLES)


def test_reduction_methods_handle_reserved_and_special_character_column_names(spark):
    names = ["cluster", "a.b", "`x0`", "id", "vector", "count"]
    exprs = [
        f"hash(id, {position}) % 50 AS {quote(name)}"
        for position, name in enumerate(names)
    ]
    df = spark.range(60).selectExpr("int(id) AS `line no.`", *exprs)
    options = ReductionOptions(
        embedding=True,
        selected_features=4,
        forest=ForestSettings(trees=3),
        cluster_counts=[3],
    )
    reduction = reduce_table(df, Roles("line no.", targets=("a.b",)), options)
    row_counts = {name: table.count() for name, table in reduction.tables().items()}
    assert (
        row_counts["clustering"],
        row_counts["random_50pct"],
        row_counts["rfe_a.b"],
        row_counts["discretized"],
    ) == (3, 30, 60, 60)
    assert reduction.embedding.count() == 3 * 60


def test_readme_example_runs_on_custom_schema(spark):
    sales = spark.range(400).selectExpr(
        "id",
        "concat('shop ', id % 7) AS shop",
        "IF(id % 3 = 0, 'web', 'store') AS channel",
        "nullif(id % 31, 5) AS units",
        "CAST(id % 31 * 2.5 + id % 4 AS decimal(9, 2)) AS revenue",
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {"sales": sales}
    exec(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[-1], namespace)
    assert (
        namespace["tables"]["pca_95"].count()
        == namespace["tables"]["discretized"].count()
        == 400
    )
