"""Command-line interface: ``tidemark study``, ``tidemark score``, ``tidemark run`` and ``tidemark jobs``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark import plans
from tidemark.operators.cleaning import clean_raw_bars
from tidemark.plans import inputs
from tidemark.plans.cache import load_bars
from tidemark.plans.study import run_study, study_loaded_bars
from tidemark.plans.training import score_with_saved_models
from tidemark.session import build_session
from tidemark.settings import LEARNERS, Strategy, Study
from tidemark.sources.bar_files import read_bar_files
from tidemark.sources.tables import write_table
from tidemark.streaming import jobs as backfills


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in (*modules, backfills)
        if module is not inputs
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Market regime research on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="of the main tables written",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )

    run = subparsers.add_parser(
        "run", parents=[common], help="run one job with its default settings"
    )
    run.add_argument("job", choices=sorted(find_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument("--out", help="folder for the job's tables and its 'result'")
    run.set_defaults(command=_run_job)

    score = subparsers.add_parser(
        "score", help="score bars with saved models, without fitting anything"
    )
    score.add_argument("--data", required=True, help="folder with the table daily_bars")
    score.add_argument(
        "--model", required=True, help="the 'model' folder of a study or a training job"
    )
    score.add_argument("--out", required=True, help="folder for the table 'signals'")
    score.set_defaults(command=_score)

    defaults = Study()
    bool_action = argparse.BooleanOptionalAction
    study = subparsers.add_parser(
        "study", parents=[common], help="run the whole study, from bars to performance"
    )
    study.add_argument("--data", help="folder with the provider's table daily_bars")
    study.add_argument(
        "--cache-dir",
        help="folder of <symbol>_raw.csv files; with --data, missing ones are fetched",
    )
    study.add_argument(
        "--force-download",
        action=bool_action,
        help="fetch symbols even if they are cached",
    )
    study.add_argument(
        "--symbols",
        nargs="+",
        help="default: all, or with both sources those in run_configs",
    )
    study.add_argument("--start", type=date.fromisoformat, default=defaults.start)
    study.add_argument(
        "--end", type=date.fromisoformat, default=defaults.end, help="exclusive"
    )
    study.add_argument(
        "--model-type",
        choices=sorted(LEARNERS),
        default="rf",
        help="forest or boosted trees",
    )
    study.add_argument(
        "--allow-short", action=bool_action, default=defaults.strategy.allow_short
    )
    study.add_argument(
        "--bear-exit", action=bool_action, default=defaults.strategy.bear_exit
    )
    study.add_argument(
        "--cost-per-trade", type=float, default=defaults.strategy.cost_per_trade
    )
    study.add_argument(
        "--confirmation-bars", type=int, default=defaults.strategy.confirmation_bars
    )
    study.add_argument(
        "--stage-dir",
        default="data",
        help="folder for the raw, features and regimes tables",
    )
    study.add_argument(
        "--results-dir", default="results", help="folder for the models and reports"
    )
    study.set_defaults(command=_run_study)
    return parser


def _get_spark_session() -> SparkSession:
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    job_kwargs = (
        {"out_dir": options.out}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(_get_spark_session(), options.data, **job_kwargs)
    if options.out:
        result = write_table(result, f"{options.out}/result", options.format)
    result.show(options.show, truncate=False)


def _score(options: argparse.Namespace) -> None:
    score_with_saved_models(
        _get_spark_session(), options.data, options.out, options.model
    ).show(truncate=False)


def _run_study(options: argparse.Namespace) -> None:
    data_dir = options.data
    cache_dir = options.cache_dir
    if not data_dir and (not cache_dir or options.force_download):
        raise SystemExit(
            "A study needs --data or --cache-dir, and --force-download needs --data."
        )
    strategy = Strategy(
        allow_short=options.allow_short,
        confirmation_bars=options.confirmation_bars,
        bear_exit=options.bear_exit,
        cost_per_trade=options.cost_per_trade,
    )
    symbols = tuple(options.symbols) if options.symbols else None
    study = Study(
        symbols,
        options.start,
        options.end,
        learner=LEARNERS[options.model_type],
        strategy=strategy,
    )
    spark = _get_spark_session()
    output_dirs = (options.stage_dir, options.results_dir)
    if data_dir and cache_dir:
        load_args = (study.start, study.end, symbols, options.force_download)
        loaded_df = load_bars(
            spark, data_dir, f"{options.stage_dir}/loaded", cache_dir, *load_args
        )
        result = study_loaded_bars(loaded_df, *output_dirs, study, options.format)
    else:
        bars_df = (
            inputs.daily_bars(spark, data_dir)
            if data_dir
            else clean_raw_bars(read_bar_files(spark, cache_dir))
        )
        result = run_study(bars_df, *output_dirs, study, options.format)
    result.fold_scores.orderBy("fold").show(truncate=False)
    result.report.orderBy("symbol").show(options.show, truncate=False)
