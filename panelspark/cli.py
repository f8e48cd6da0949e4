"""Command-line interface: ``python -m panelspark JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from panelspark.jobs import JOBS
from panelspark.ml.stacking import BASE_LEARNERS
from panelspark.ml.trees import Boosting, Forest
from panelspark.operators.calendar import Period
from panelspark.session import build_session
from panelspark.sources import filesystem
from panelspark.sources.workspace import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result, and optionally write the result to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job_name, data_dir, result_path = (
        options.pop(name, None) for name in ("job", "data_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelspark").setLevel(logging.INFO)
    spark = build_session()
    if result_path and filesystem.exists(spark, result_path):
        raise FileExistsError(
            f"--result must name a new path, but {result_path} exists"
        )
    with scratch_space():
        result_df = JOBS[job_name](spark, data_dir, **_build_job_arguments(options))
        if result_path:
            result_df.write.parquet(result_path)
            result_df = spark.read.parquet(result_path)
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="panelspark")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        add_arg = subparser.add_argument
        job_params = inspect.signature(job).parameters
        add_arg("data_dir", help="the folder with the input")
        add_arg(
            "--result",
            metavar="PATH",
            help="also store the returned rows as a new Parquet table",
        )
        if "output_dir" in job_params:
            required = job_params["output_dir"].default is inspect.Parameter.empty
            add_arg(
                "--output-dir",
                required=required,
                help="where the job keeps what it writes",
            )
        if "strict" in job_params:
            add_arg("--strict", action="store_true", help="fail on invalid rows")
        if "period" in job_params:
            add_arg(
                "--years",
                nargs=2,
                type=int,
                metavar=("FIRST", "LAST"),
                help="the study's years",
            )
        if "files_per_batch" in job_params:
            add_arg(
                "--files-per-batch",
                type=int,
                metavar="N",
                help="the most files in one batch",
            )
        if "buckets" in job_params:
            add_arg(
                "--buckets",
                type=int,
                metavar="N",
                help="the buckets of each stored month",
            )
        if "learners" in job_params:
            add_arg("--forest", nargs=2, type=int, metavar=("TREES", "DEPTH"))
            add_arg(
                "--forest-rows", type=int, metavar="N", help="the most rows per forest"
            )
            add_arg(
                "--tree-rows",
                type=int,
                metavar="N",
                help="the draws of each tree of a forest",
            )
            add_arg(
                "--boosting", nargs=3, type=float, metavar=("TREES", "DEPTH", "RATE")
            )
            add_arg(
                "--boosting-rows",
                type=int,
                metavar="N",
                help="the most rows per boosted model",
            )
    return parser


def _build_job_arguments(options: dict) -> dict:
    job_kwargs, learners = dict(options), {}
    if years := job_kwargs.pop("years", None):
        job_kwargs["period"] = Period(*years)
    if job_kwargs.keys() & {"forest", "forest_rows", "tree_rows"}:
        learners["forest"] = Forest(
            *job_kwargs.pop("forest", ()),
            max_rows=job_kwargs.pop("forest_rows", Forest.max_rows),
            rows_per_tree=job_kwargs.pop("tree_rows", Forest.rows_per_tree),
        )
    if job_kwargs.keys() & {"boosting", "boosting_rows"}:
        defaults = (Boosting.trees, Boosting.depth, Boosting.learning_rate)
        num_trees, depth, learning_rate = job_kwargs.pop("boosting", defaults)
        max_rows = job_kwargs.pop("boosting_rows", Boosting.max_rows)
        learners["boosted"] = Boosting(
            int(num_trees), int(depth), learning_rate, max_rows
        )
    if learners:
        job_kwargs["learners"] = {**BASE_LEARNERS, **learners}
    return job_kwargs
