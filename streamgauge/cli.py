"""Command-line interface. Each job function is a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from streamgauge.jobs import (
    alerts,
    archive,
    consumers,
    latency,
    live_benchmark,
    pairs,
    producers,
    progress,
    regional_latency,
    reports,
    sales,
    sensors,
    traces,
)
from streamgauge.plans.catalog import all_queries
from streamgauge.schemas import SALES_TOPIC
from streamgauge.session import build_session
from streamgauge.sources.feed import Source, StartPosition
from streamgauge.sources.generators import RateLimitedSource
from streamgauge.sources.replay import Replay
from streamgauge.sources.tables import TableStream
from streamgauge.sources.topics import FileTopic, KafkaTopic, Topic
from streamgauge.streaming.runner import Job, Trigger, StopCondition

JOBS = (
    sales.keep_regional_totals,
    sales.quarantine_malformed,
    sales.count_by_event_time,
    latency.measure_global_latency,
    latency.measure_record_latency,
    latency.track_latency_trend,
    regional_latency.measure_regional_latency,
    regional_latency.measure_until_idle,
    regional_latency.measure_and_report,
    alerts.alert_on_breaches,
    sensors.average_numbers,
    sensors.summarize_sensors,
    sensors.load_readings,
    sensors.keep_latest_readings,
    sensors.find_sessions,
    pairs.sum_pairs,
    pairs.estimate_distinct_keys,
    producers.publish_sales_load,
    producers.publish_sensor_load,
    producers.publish_traced_sales,
    producers.publish_stream,
    consumers.subscribe,
    consumers.audit_subscription,
    consumers.deliver_to_groups,
    consumers.drain_backlog,
    archive.archive_messages,
    archive.drop_resends,
    traces.keep_window_metrics,
    traces.match_engines,
    reports.report_on_logs,
    reports.report_on_lines,
    reports.audit_lines,
    reports.keep_merged_report,
    progress.log_progress_metrics,
    live_benchmark.compare_modes,
)

SOURCES = """sources and topics:
  kafka://HOST:PORT[,HOST:PORT]/TOPIC         a topic on a broker, after which may follow
    [?commits=PATH][&PROPERTY=VALUE]          groups' positions, and client properties
  PATH[?topic=NAME][&commits=PATH]            a topic as Parquet files
  table:PATH                                  any Parquet table, file by file
  replay:PATH?order=COLUMN[,COLUMN]&chunks=N  any Parquet table, in order
  paced:TOPIC?rate=N[&seed=N]                 generated sales or sensor_topic load"""

_NO_VALUE = "none"


def open_source(spark: SparkSession, address: str) -> Source:
    """Create a source from an address. See ``SOURCES`` for the supported formats."""
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    scheme, _, path = location.partition(":")
    commits = (
        spark.read.parquet(options.pop("commits")) if "commits" in options else None
    )
    if scheme == "kafka":
        url = urlsplit(location)
        return KafkaTopic(
            url.netloc, url.path.strip("/"), commits=commits, properties=options
        )
    if scheme == "table":
        return TableStream(path)
    if scheme == "replay":
        chunks = int(options.get("chunks", Replay.chunks))
        return Replay(spark.read.parquet(path), options["order"].split(","), chunks)
    if scheme == "paced":
        return RateLimitedSource(
            int(options["rate"]), path, int(options.get("seed", 0))
        )
    return FileTopic(location, options.get("topic", SALES_TOPIC), commits)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    help_options = {
        "epilog": SOURCES,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    parser = argparse.ArgumentParser(prog="streamgauge", **help_options)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("queries", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write the result here as Parquet instead of previewing it"
    )
    for job in JOBS:
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            _to_kebab_case(job.__name__),
            help=doc.splitlines()[0],
            description=doc,
            **help_options,
        )
        command.set_defaults(job=job)
        for parameter in _parameters(job):
            _add_argument(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A live job runs until it is interrupted."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if arguments.command == "query":
        result = all_queries()[arguments.name](spark, arguments.data_dir)
        if arguments.output:
            result.write.parquet(arguments.output)
            return
    else:
        parameters = _parameters(arguments.job)
        result = arguments.job(
            **{p.name: _value(spark, p, arguments) for p in parameters}
        )
    if isinstance(result, Job):
        _run_until_interrupted(result)
        result = result.result()
    result.show(truncate=False)


def _run_until_interrupted(job: Job) -> None:
    """Wait for a job to finish, stopping it gracefully on SIGINT or SIGTERM."""
    interrupted = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    handlers = {
        signum: signal.signal(signum, lambda *_: interrupted.set())
        for signum in signals
    }
    try:
        job.stop_when(interrupted.is_set)
    finally:
        for signum, handler in handlers.items():
            signal.signal(signum, handler)


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    default = parameter.default
    option = f"--{_to_kebab_case(parameter.name)}"
    nargs = "+" if typing.get_origin(param_type) is Sequence else None
    if param_type is SparkSession:
        return
    if param_type is Trigger:
        command.add_argument(
            "--every", default=default.every, help="interval of micro-batches"
        )
        command.add_argument(
            "--continuous", help="process record by record; checkpoint interval"
        )
        command.add_argument(
            "--until", default=default.until, choices=typing.get_args(StopCondition)
        )
    elif param_type is bool:
        command.add_argument(option, action="store_true")
    elif default is parameter.empty:
        command.add_argument(parameter.name, nargs=nargs)
    else:
        converters = {int | None: _optional_int, StartPosition: _start_position}
        converter = (
            param_type
            if param_type in (int, float)
            else converters.get(param_type, str)
        )
        command.add_argument(
            option,
            nargs=nargs,
            type=converter,
            default=default,
            help="default: %(default)s",
        )


def _value(
    spark: SparkSession, parameter: inspect.Parameter, arguments: argparse.Namespace
):
    """Resolve a job argument, converting addresses to sources and paths to DataFrames."""
    param_type = parameter.annotation
    if param_type is SparkSession:
        return spark
    if param_type is Trigger:
        return Trigger(arguments.every, arguments.continuous, arguments.until)
    value = getattr(arguments, parameter.name)
    if param_type is DataFrame:
        return spark.read.parquet(value)
    if param_type in (Source, Topic, FileTopic):
        return open_source(spark, value)
    if param_type == Sequence[Source]:
        return [open_source(spark, address) for address in value]
    return value


def _optional_int(text: str) -> int | None:
    return None if text == _NO_VALUE else int(text)


def _start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
