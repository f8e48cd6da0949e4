"""Tests that learners on the same training set share a single sampling pass."""

from panelspark.ml import sampling
from panelspark.ml.binning import binned_sample
from panelspark.ml.learner import build_single_training_set
from tests.cases import FEATURES, TEST


def test_binned_and_pilot_samples_share_one_sampling_pass(spark, monkeypatch):
    def spy_sample_per_fit(training, size):
        sample_sizes.append(size)
        return original_sample_per_fit(training, size)

    sample_sizes = []
    original_sample_per_fit = sampling.sample_per_fit
    monkeypatch.setattr(sampling, "sample_per_fit", spy_sample_per_fit)
    training = build_single_training_set(
        spark.createDataFrame(TEST), ["id"], FEATURES, 0
    )
    with binned_sample(training, 4, 1000), sampling.cached_sample(
        training, 50
    ) as pilot_df:
        expected_df = original_sample_per_fit(training, 50).select(pilot_df.columns)
        assert sorted(pilot_df.collect()) == sorted(expected_df.collect())
    assert len(sample_sizes) == 1
