"""Command-line interface. Run ``python -m tillbook --help`` to list the commands."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import queries as analytics
from tillbook.merges import queries as merges
from tillbook.models import queries as models
from tillbook.plans import queries as plans
from tillbook.plans.preflight import run_preflight
from tillbook.plans.refresh import refresh
from tillbook.plans.run_log import RunLog
from tillbook.plans.validation import Expected, last_update, validate
from tillbook.plans.warehouse import DATASETS, register_datasets
from tillbook.quality import queries as quality
from tillbook.quality.files import header_drift
from tillbook.session import build_session
from tillbook.sources.catalog import Namespace
from tillbook.sources.csv_files import landing_folder
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import materialize_with_count
from tillbook.streaming.jobs import STREAM_JOBS, follow

REPORTS = {
    name: function
    for module in (plans, quality, analytics, merges, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on header drift, an update failure or failed validation."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        return options.command(
            build_session(options.master, dict(options.conf)), options
        )
    except (FileNotFoundError, FileExistsError, argparse.ArgumentError) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERRORS:
            raise
        parser.error(str(error))


def _headers(spark: SparkSession, options: argparse.Namespace) -> int:
    headers_df = header_drift(landing_folder(spark, options.source))
    drifted_df, count = materialize_with_count(
        headers_df.filter("NOT conforms").drop("conforms")
    )
    print(f"files with an unexpected header: {count}")
    if count:
        drifted_df.orderBy("file_path").show(options.rows, truncate=False)
    return 1 if count else 0


def _preflight(spark: SparkSession, options: argparse.Namespace) -> int:
    checks_df, would_succeed = run_preflight(spark, options.source, options.storage)
    print(f"the next update would {'succeed' if would_succeed else 'fail'}")
    for dataset, name, current, projected, _ in checks_df.filter(
        "NOT passes"
    ).collect():
        print(f"  {dataset:<24} {name}: {current} now, {projected} then")
    return 0 if would_succeed else 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    report = refresh(
        spark,
        options.source,
        options.storage,
        _from_options(Namespace, options),
        full=options.full,
        hold_gold=options.hold_gold,
    )
    print(report)
    return 0 if report.succeeded else 1


def _log(spark: SparkSession, options: argparse.Namespace) -> int:
    run_log = RunLog(Folder(spark, options.storage).absolute())
    if not (latest_run := run_log.last()):
        raise FileNotFoundError(f"no update has been run in {options.storage}")
    run_log.read().orderBy("update_no", "dataset", ascending=[False, True]).show(
        options.rows, False
    )
    return 0 if latest_run.succeeded else 1


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    namespace = _from_options(Namespace, options)
    if options.storage:
        register_datasets(spark, options.storage, namespace)
    if missing := [
        name for name in DATASETS if not namespace.is_published(spark, name)
    ]:
        print(f"not published: {', '.join(missing)}")
        return 1
    if (latest_run := last_update(spark, namespace)) and not latest_run.succeeded:
        print(f"the datasets are not safe to use: the last {latest_run}")
    metrics = validate(spark, namespace, _from_options(Expected, options)).collect()
    for section, item, actual, expected, matches in metrics:
        status = "ok" if matches else f"expected {expected}"
        print(f"{section:<15}{item:<32}{actual!s:>20}  {status}")
    return 0 if all(metric.matches for metric in metrics) else 1


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    report_fn = REPORTS[options.name]
    report_kwargs = {
        name: value for name in ("output", "as_of") if (value := getattr(options, name))
    }
    for name in report_kwargs.keys() - inspect.signature(report_fn).parameters.keys():
        raise argparse.ArgumentError(
            None, f"{options.name} takes no --{name.replace('_', '-')}"
        )
    return _output_result(report_fn(spark, options.data_dir, **report_kwargs), options)


def _follow(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(follow(spark, options.storage, options.name), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    subparsers = parser.add_subparsers(required=True)

    headers_parser = subparsers.add_parser(
        "headers", help="list landed files whose header has drifted"
    )
    headers_parser.add_argument(
        "source", help="folder with one subfolder of CSV files per entity"
    )
    headers_parser.add_argument("--rows", type=int, default=30, help="files to show")
    headers_parser.set_defaults(command=_headers)

    preflight_parser = subparsers.add_parser(
        "preflight", help="tell whether the next update would succeed"
    )
    preflight_parser.add_argument(
        "source", help="folder with one subfolder of CSV files per entity"
    )
    preflight_parser.add_argument(
        "storage", help="folder for the tables and their progress"
    )
    preflight_parser.set_defaults(command=_preflight)

    refresh_parser = subparsers.add_parser(
        "refresh", help="ingest new files and update all 13 datasets"
    )
    refresh_parser.add_argument(
        "source", help="folder with one subfolder of CSV files per entity"
    )
    refresh_parser.add_argument(
        "storage", help="folder for the tables and their progress"
    )
    refresh_parser.add_argument(
        "--full", action="store_true", help="rebuild from the files now present"
    )
    refresh_parser.add_argument(
        "--hold-gold", action="store_true", help="skip Gold if integrity fails"
    )
    _add_options(refresh_parser, Namespace, "where to publish")
    refresh_parser.set_defaults(command=_refresh)

    log_parser = subparsers.add_parser(
        "log", help="show what became of each dataset in past updates"
    )
    log_parser.add_argument("storage", help="a refresh's storage folder")
    log_parser.add_argument(
        "--rows", type=int, default=2 * len(DATASETS), help="rows to show"
    )
    log_parser.set_defaults(command=_log)

    validate_parser = subparsers.add_parser(
        "validate", help="reconcile the published datasets"
    )
    validate_parser.add_argument(
        "--storage", help="the tables' folder, for a session without a metastore"
    )
    _add_options(validate_parser, Namespace, "where to read")
    _add_options(validate_parser, Expected, "expected figures")
    validate_parser.set_defaults(command=_validate)

    report_parser = subparsers.add_parser(
        "report", help="run one report over the raw records"
    )
    _add_result_arguments(
        report_parser,
        {name: inspect.getdoc(function) for name, function in REPORTS.items()},
    )
    report_parser.add_argument(
        "data_dir", help="a refresh's storage folder, or one with raw_* tables"
    )
    report_parser.add_argument(
        "--output", help="a folder in which to keep the tables that it stores"
    )
    report_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the last day that it must cover"
    )
    report_parser.set_defaults(command=_report)

    follow_parser = subparsers.add_parser(
        "follow", help="feed a streaming job what Bronze has gained"
    )
    _add_result_arguments(
        follow_parser,
        {name: stream_job.purpose for name, stream_job in STREAM_JOBS.items()},
    )
    follow_parser.add_argument("storage", help="a refresh's storage folder")
    follow_parser.set_defaults(command=_follow)
    return parser


def _add_result_arguments(
    parser: argparse.ArgumentParser, descriptions: Mapping[str, str]
) -> None:
    """Add arguments to select a result by name and either display or save it."""
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "names:\n" + "\n".join(
        f"  {name}\n      {descriptions[name]}" for name in descriptions
    )
    parser.add_argument(
        "name", choices=descriptions, metavar="name", help="one of the names below"
    )
    parser.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="rows to show if it is not saved"
    )


def _add_options(parser: argparse.ArgumentParser, config_cls: type, title: str) -> None:
    group = parser.add_argument_group(title)
    for field in fields(config_cls):
        flag = "--" + field.name.replace("_", "-")
        parse_fn = _amount if field.type is Decimal else field.type
        group.add_argument(
            flag, type=parse_fn, default=field.default, help="default %(default)s"
        )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not an amount") from None


def _from_options(config_cls: type, options: argparse.Namespace):
    return config_cls(
        **{field.name: getattr(options, field.name) for field in fields(config_cls)}
    )
