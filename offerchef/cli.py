"""Command-line interface. Run ``python -m offerchef COMMAND --help`` for each command's usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerchef.companies import load_company_registry
from offerchef.dataset import Dataset
from offerchef.functions.dates import parse_day
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.operators.prompts import MAX_EXTRA_INGREDIENTS, Prompter
from offerchef.plans.daily import DailyJob
from offerchef.plans.ingest import load_deliveries
from offerchef.plans.inputs import restore_inputs
from offerchef.plans.live import MODEL_CONF_PREFIX, build_hosted_generator
from offerchef.registry import named_queries
from offerchef.session import build_session
from offerchef.sources.deliveries import Deliveries, read_lines
from offerchef.sources.lake import InputError, Lake
from offerchef.sources.publish import PublishError
from offerchef.streaming.job import StreamJob
from offerchef.streaming.offers import OfferBursts, OfferDeduplication, OfferEnrichment
from offerchef.streaming.recipes import RecipePublishing
from offerchef.streaming.replies import ReplyHealth, ReplyPairing
from offerchef.streaming.source import read_table_stream

_STREAMS: dict[str, Callable[[Dataset, argparse.Namespace], StreamJob]] = {
    "articles": lambda data, args: OfferEnrichment(
        data.spark, args.folder, data.catalog
    ),
    "bursts": lambda data, args: OfferBursts(data.spark, args.folder),
    "dedup": lambda data, args: OfferDeduplication(data.spark, args.folder),
    "health": lambda data, args: ReplyHealth(data.spark, args.folder),
    "pairs": lambda data, args: ReplyPairing(data.spark, args.folder),
    "recipes": lambda data, args: RecipePublishing(
        data.spark,
        args.folder,
        data.catalog,
        data.prompter,
        _build_generator(data.spark, args),
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("offerchef").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.action(build_session(args.master, dict(args.conf)), args)
    except (ValueError, InputError, PublishError, AnalysisException) as exc:
        print(f"offerchef: {exc}", file=sys.stderr)
        return 1
    return 0


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    prompter = Prompter.from_table(spark.read.parquet(args.settings), args.extra)
    cache = AnswerCache(spark, args.cache) if args.cache else None
    job = DailyJob(
        _build_lake(spark, args),
        prompter,
        _build_generator(spark, args),
        cache,
        args.max_failed,
    )
    if args.opco:
        _preview(job.run(args.opco, args.day, args.customers))
    else:
        _preview(job.run_all(args.day, args.customers))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    data = Dataset(spark, args.data)
    lake = _build_lake(spark, args)
    for opco in data.prompter.opcos:
        restore_inputs(data, lake, opco, args.day)
        print(lake.offer_path(opco, args.day))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    deliveries = Deliveries(
        read_lines(spark, args.landing), load_company_registry(spark)
    )
    if args.out:
        load_deliveries(deliveries, args.out)
    _preview(deliveries.audit().orderBy("verdict", "file_path"), width=0)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    data = Dataset(spark, args.data)
    job = _STREAMS[args.job](data, args)
    streams = [
        read_table_stream(
            spark,
            f"{args.landing}/{table}",
            table,
            args.files_per_batch,
            data.companies,
        )
        for table in job.inputs
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _preview(job.read())


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    cli_options = {
        "day": args.day,
        "customer_hash": args.customer,
        "folder": args.folder,
    }
    query_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - parameters.keys():
        raise ValueError(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    if "generator" in parameters:
        query_kwargs["generator"] = _build_generator(spark, args)
    result = query(spark, args.data, **query_kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        _preview(result)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        args.lake,
        load_company_registry(spark),
        table_format=args.format,
        master_subfolder=args.master_subfolder,
        recipe_folder=args.recipe_folder,
        table_name=args.table,
    )


def _build_generator(spark: SparkSession, args: argparse.Namespace) -> Generator:
    """Return the hosted model generator, or the dry-run generator if ``--stand-in`` is set.

    There is no automatic fallback, so dry-run digests are never published by default.
    """
    generator = DRY_RUN_GENERATOR if args.stand_in else build_hosted_generator(spark)
    if generator is None:
        raise ValueError(f"No model: set {MODEL_CONF_PREFIX}.url, or pass --stand-in")
    return generator


def _preview(df: DataFrame, width: int = 70) -> None:
    df.show(20, truncate=width)


def _parse_day_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerchef")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master", help="Spark master, if the cluster does not set it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        return subparser

    daily = add_command(
        "daily", _run_daily, "publish one day's recipes from a lake's offer files"
    )
    restore = add_command(
        "restore", _restore, "lay a stored day out as the inputs of a new lake"
    )
    ingest = add_command(
        "ingest", _ingest, "audit delivered CSV files, and optionally load them"
    )
    stream = add_command(
        "stream", _run_stream, "process offers or model logs as their files arrive"
    )
    query = add_command(
        "query", _run_query, "run a named job or report over the stored tables"
    )

    for subparser in (restore, stream, query):
        subparser.add_argument(
            "--data", required=True, help="folder of the stored tables"
        )
    for subparser in (daily, stream, query):
        subparser.add_argument(
            "--stand-in", action="store_true", help="write digests, not recipes"
        )
    for subparser in (daily, restore):
        subparser.add_argument(
            "--day", required=True, type=_parse_day_arg, help="yyyy-MM-dd"
        )
        subparser.add_argument(
            "--lake", required=True, help="root folder of the companies' folders"
        )
        subparser.add_argument(
            "--format", default=Lake.table_format, help="of masters and recipes"
        )
        subparser.add_argument(
            "--master-subfolder", default="", help="if masters lie a level deeper"
        )
        subparser.add_argument(
            "--recipe-folder", default=Lake.recipe_folder, help="in each company"
        )
        subparser.add_argument(
            "--table", default=Lake.table_name, help="default: %(default)s"
        )

    daily.add_argument(
        "--settings", required=True, help="Parquet table of the companies' prompts"
    )
    company_group = daily.add_mutually_exclusive_group(required=True)
    company_group.add_argument("--opco", help="the company to run")
    company_group.add_argument(
        "--all", action="store_true", help="run every company with settings"
    )
    daily.add_argument(
        "--customers", type=int, help="serve only this many customers, as a trial"
    )
    daily.add_argument(
        "--extra", type=int, default=MAX_EXTRA_INGREDIENTS, help="ingredients to allow"
    )
    daily.add_argument("--cache", help="folder in which all days share their answers")
    daily.add_argument(
        "--max-failed", type=float, default=0.0, help="share of calls that may fail"
    )

    ingest.add_argument(
        "--landing", required=True, help="folder of the delivered files"
    )
    ingest.add_argument(
        "--out", help="new folder for the offers and the quarantined lines"
    )

    stream.add_argument("job", choices=list(_STREAMS))
    stream.add_argument(
        "--landing", required=True, help="has a folder of arriving files per table"
    )
    stream.add_argument(
        "--folder", required=True, help="keeps the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; otherwise stop when the input is used"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    query.add_argument("name", choices=sorted(named_queries()), metavar="NAME")
    query.add_argument("--day", type=_parse_day_arg, help="for queries about one day")
    query.add_argument("--customer", help="for queries about one customer")
    query.add_argument(
        "--folder", help="for jobs that keep tables; otherwise a scratch folder"
    )
    query.add_argument(
        "--out", help="new folder for the whole result; otherwise a preview"
    )
    return parser
