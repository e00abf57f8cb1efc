"""Job that flattens saved progress reports into a log of metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from streamgauge.operators.progress import (
    DURATION_FIELDS,
    RATE_FIELDS,
    REPORT_KEY,
    first_saved,
    metrics,
    parse_reports,
)
from streamgauge.sources.feed import Source
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import LIVE, Job, StreamRun, Trigger
from streamgauge.streaming.tables import BatchTable, DistinctTable


def log_progress_metrics(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    rates_only: bool = False,
    trigger: Trigger = LIVE,
) -> Job:
    """Append progress reports to ``samples`` as JSON lines, deduplicated by run, batch and time.

    Stored reports are read in ``report_id`` order, so the first one saved is kept.
    Use ``rates_only`` for continuous runs, whose reports may lack a batch ID. Each line then has
    four fields (time, row count and the two rates), and ``ledger`` stores the deduplication keys.
    """
    run = StreamRun(spark, output, trigger)
    fields = RATE_FIELDS if rates_only else RATE_FIELDS | DURATION_FIELDS
    raw_reports = run.read(source, order_by=["report_id"])
    reports = parse_reports(raw_reports, metrics(*fields), batched_only=not rates_only)
    return _log_rates(run, reports) if rates_only else _log_batches(run, reports)


def _log_batches(run: StreamRun, reports: DataFrame) -> Job:
    samples = _deduplicated_table(
        run, "samples", reports.drop("report_id").schema.toDDL(), "json"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        samples.add(batch, first_saved)

    query = run.start(reports, sinks.foreach_batch_sink(write_batch))
    return Job(query, lambda: samples.read().drop(samples.date))


def _log_rates(run: StreamRun, reports: DataFrame) -> Job:
    ledger_schema = f"{reports.drop('report_id').schema.toDDL()}, logged_by bigint"
    ledger = _deduplicated_table(run, "ledger", ledger_schema, "parquet")
    lines = BatchTable(run.spark, f"{run.folder}/samples", "line string", "text")
    sample_schema = reports.select("batch_time", *RATE_FIELDS).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        logged_by = lit(batch_id).cast("bigint")
        time_range = ledger.add(
            batch, lambda df: first_saved(df).withColumn("logged_by", logged_by)
        )
        new_samples = ledger.read().filter(
            time_range.covers_date(ledger.date) & (col("logged_by") == batch_id)
        )
        lines.write(
            new_samples.select(
                to_json(struct(*sample_schema.names), sinks.JSON_OPTIONS)
            ),
            batch_id,
        )

    query = run.start(reports, sinks.foreach_batch_sink(write_batch))
    return Job(
        query, BatchTable(run.spark, lines.path, sample_schema.toDDL(), "json").read
    )


def _deduplicated_table(
    run: StreamRun, name: str, schema: str, file_format: str
) -> DistinctTable:
    path = f"{run.folder}/{name}"
    return DistinctTable(
        run.spark,
        path,
        schema,
        REPORT_KEY,
        "batch_time",
        "batch_date",
        file_format=file_format,
    )
