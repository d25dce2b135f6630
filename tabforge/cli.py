"""Command-line interface to run recipes, list and promote models, score new files and run jobs."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tabforge.errors import TabforgeError
from tabforge.frames import ROW_ID
from tabforge.operators.versions import STAGES, mark_serving
from tabforge.plans.recipe import builtin_recipe, load_recipe
from tabforge.plans.run import Run
from tabforge.plans.runner import model_summary, run_folder
from tabforge.plans.serving import Scorer
from tabforge.plans.steps import assemble_raw
from tabforge.session import build_session
from tabforge.sources.landing_folder import read_landing_folder
from tabforge.sources.storage import Folder, today

_MAX_DISPLAY_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tabforge").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except TabforgeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    run = _open_run(spark, options)
    landing_dir = Folder(spark, options.landing)
    report = run_folder(
        run,
        landing_dir,
        options.refresh_benchmark,
        options.start_over,
        options.multi_line,
    )
    model_summary(run).show(_MAX_DISPLAY_ROWS, truncate=False)
    if report["failed"]:
        raise TabforgeError(
            f"a model failed or none passed; see {run.zone('reports').path}"
        )


def _list_models(spark: SparkSession, options: argparse.Namespace) -> None:
    versions_df = mark_serving(_open_run(spark, options).registry.versions())
    columns = [
        "model_name",
        "version_no",
        "stage",
        "is_serving",
        "run_id",
        "test_rmse",
        "test_r2",
    ]
    versions_df.select(*columns).orderBy(*columns[:2]).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _promote_model(spark: SparkSession, options: argparse.Namespace) -> None:
    run = _open_run(spark, options)
    run.registry.set_stage(
        run.recipe.name, options.model, options.version, options.stage
    )
    _list_models(spark, options)


def _score_data(spark: SparkSession, options: argparse.Namespace) -> None:
    if Folder(spark, options.output).exists():
        raise TabforgeError(f"{options.output} exists already")
    run = _open_run(spark, options)
    recipe = run.recipe
    scorer = Scorer.serving(run.registry, recipe.name, options.model)
    tables = read_landing_folder(
        Folder(spark, options.landing), recipe.sources, options.multi_line
    )
    assembled_df = assemble_raw(tables, recipe).table
    join_keys = [recipe.join_strategy.key_column] if recipe.join_strategy else []
    scorer.score_rows(assembled_df, [ROW_ID, *join_keys]).write.parquet(options.output)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    try:
        job = pkgutil.resolve_name(f"tabforge.queries.{options.name}")
        accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    except (AttributeError, TypeError, ValueError) as error:
        raise TabforgeError(f"there is no job {options.name}") from error
    job_kwargs = {"out_dir": options.out_dir} if accepts_out_dir else {}
    result_df = job(spark, options.tables, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _open_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    path = Path(options.recipe)
    recipe = (
        load_recipe(path)
        if path.suffix or path.is_dir()
        else builtin_recipe(options.recipe)
    )
    return Run(Folder(spark, options.workspace), recipe, options.run_id)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "recipe", help="a recipe file or folder, or a built-in recipe's name"
    )
    common.add_argument(
        "--workspace", required=True, help="where runs, models and reports live"
    )
    common.set_defaults(run_id=today())
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing", required=True, help="the folder of CSV and Parquet files"
    )
    landing.add_argument(
        "--one-line-records",
        action="store_const",
        const=False,
        dest="multi_line",
        help="no CSV cell holds a line break, which spares the scan that looks for one",
    )

    parser = argparse.ArgumentParser(prog="tabforge", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[common, landing], help="run or resume a recipe"
    )
    run.add_argument("--run-id", default=today(), help="by default today's UTC date")
    run.add_argument(
        "--refresh-benchmark", action="store_true", help="freeze this training set"
    )
    run.add_argument(
        "--start-over", action="store_true", help="redo finished stages too"
    )
    run.set_defaults(command=_run_pipeline)

    models = commands.add_parser(
        "models", parents=[common], help="list registered versions"
    )
    models.set_defaults(command=_list_models)

    promote = commands.add_parser(
        "promote", parents=[common], help="set a version's stage"
    )
    promote.add_argument("--model", required=True)
    promote.add_argument("--version", required=True, type=int)
    promote.add_argument("--stage", choices=STAGES, default="Production")
    promote.set_defaults(command=_promote_model)

    score = commands.add_parser(
        "score", parents=[common, landing], help="score new raw files"
    )
    score.add_argument("--model", required=True)
    score.add_argument(
        "--output", required=True, help="a new folder for the scores, as Parquet"
    )
    score.set_defaults(command=_score_data)

    job = commands.add_parser("job", help="run a ready-made job on a folder of tables")
    job.add_argument(
        "name", help="its module and name, such as profiling.profile_columns"
    )
    job.add_argument("--tables", required=True, help="the folder that holds the tables")
    job.add_argument(
        "--out-dir", help="where the job stores its data, models and reports"
    )
    job.add_argument(
        "--output", help="a new folder for the result; else its first rows are shown"
    )
    job.set_defaults(command=_run_job)
    return parser
