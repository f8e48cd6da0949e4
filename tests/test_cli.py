"""Tests for the command-line interface."""

import pytest

from panelspark import cli
from panelspark.ml.trees import Boosting, Forest
from panelspark.operators.calendar import Period
from panelspark.sources.quarantine import InvalidRowsError


@pytest.mark.usefixtures("spark")
def test_result_does_not_overwrite_existing_files(sample_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        cli.main(["monthly_weather", sample_dir, "--result", str(tmp_path)])
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.usefixtures("spark")
def test_strict_mode_raises_on_invalid_rows(sample_dir):
    with pytest.raises(InvalidRowsError):
        cli.main(["dose_panel", sample_dir, "--strict"])


def test_options_are_passed_to_job(spark, monkeypatch):
    captured_args = {}

    def job(session, data_dir, period=None, learners=None):
        """Stub job that records the options it receives."""
        captured_args.update(period=period, **learners)
        return session.range(0)

    monkeypatch.setitem(cli.JOBS, "job", job)
    options = "--years 2018 2019 --boosting 100 6 0.3 --forest-rows 500"
    cli.main(["job", "data", *options.split()])
    assert (captured_args["period"], len(captured_args)) == (Period(2018, 2019), 5)
    assert (captured_args["boosted"], captured_args["forest"]) == (
        Boosting(100, 6, 0.3),
        Forest(max_rows=500),
    )


def test_rejects_option_unsupported_by_job():
    with pytest.raises(SystemExit):
        cli.main(["fold_metrics", "data", "--strict"])
