"""Test that samples have exact sizes, represent groups proportionally and do not depend on partitioning or row order."""

import numpy as np
import pandas as pd
import pytest

from tabprep.operators import sampling
from tabprep.queries import sampling as jobs
from tabprep.queries.sampling_sql import QUANTILE_STRATA
from tests.helpers import column, numbered, read_pandas, run_sql


def assert_representative_subset(
    sample: pd.DataFrame, recaps: pd.DataFrame, ratio: float
) -> None:
    is_sampled = recaps.row_id.isin(sample.row_id)
    assert sample.row_id.is_unique and len(sample.merge(recaps)) == len(sample)
    for group_key in (
        recaps.periode_data,
        recaps.nama_kecamatan,
        (recaps.row_id.rank() - 1) * 10 // len(recaps),
    ):
        group_stats = (
            is_sampled.groupby(group_key).agg(["mean", "size"]).query("size >= 100")
        )
        assert (
            abs(group_stats["mean"] - ratio) <= 2.5 / np.sqrt(group_stats["size"])
        ).all()


def test_random_samples(spark, data_dir):
    recaps = read_pandas(data_dir, "case_recaps")
    result = jobs.sample_random(spark, data_dir).toArrow().to_pandas()
    for pct in 50, 70:
        sample = result[result.ratio_pct == pct]
        assert len(sample) == int(len(recaps) * (pct / 100))
        assert_representative_subset(sample, recaps, pct / 100)


def test_stratified_samples(spark, data_dir):
    recaps = read_pandas(data_dir, "case_recaps").merge(
        run_sql(QUANTILE_STRATA, data_dir).to_pandas()
    )
    result = jobs.sample_stratified(spark, data_dir).toArrow().to_pandas()
    for pct in 50, 70:
        sample = result[result.ratio_pct == pct]
        quotas = {
            stratum: max(1, int(size * (pct / 100)))
            for stratum, size in recaps.stratum.value_counts().items()
        }
        assert sample.stratum.value_counts().to_dict() == quotas
        assert_representative_subset(sample, recaps, pct / 100)


@pytest.mark.parametrize(
    ("n_rows", "pct", "size"),
    [(90, 70, 62), (1, 50, 0), (0, 50, 0), (7, 100, 7), (300_001, 50, 150_000)],
)
def test_sample_size_is_floored_in_double_precision(spark, n_rows, pct, size):
    df = spark.range(n_rows)
    assert (
        sampling.draw(df, sampling.fit_random_samples(df, "id", [pct])).count() == size
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(df, seed):
        return column(
            sampling.draw(df, sampling.fit_random_samples(df, "id", [50], seed)), "id"
        )

    ordered_df = spark.range(200)
    repartitioned_df = spark.range(199, -1, -1).repartition(5)
    assert (
        sample_ids(ordered_df, 42)
        == sample_ids(repartitioned_df, 42)
        != sample_ids(ordered_df, 1)
    )


def test_strata_are_right_closed_and_deduplicate_edges(spark):
    df = numbered(spark, "x int", [0, None, 0, 0, 0, 1, 2, 3, 4, 5, 6])
    strata = sampling.Strata.fit(df, "x")
    assert strata.edges == (0, 2, 4, 6)
    assert column(strata.assign(df), "stratum") == [0] * 7 + [1, 1, 2, 2]
    sample = sampling.draw(
        strata.assign(df), sampling.fit_stratified_samples(df, "id", strata, [45])
    )
    assert column(sample, "stratum") == [0, 0, 0, 1, 2]


def test_constant_column_yields_single_stratum(spark):
    df = numbered(spark, "x int", [3, 3])
    assert {row[2:] for row in sampling.Strata.fit(df, "x").assign(df).collect()} == {
        (0, 3.0, 3.0)
    }


def test_stratified_sampling_falls_back_to_random_without_target(spark):
    samples = sampling.fit_samples(spark.range(10), "id", stratify_by=None)
    assert samples["stratified"] == samples["random"]
