"""Wall-clock benchmark of micro-batch versus continuous processing of the planned sales.

Both modes run the same plan on the same schedule. Spark's rate source is used only as a clock. Each
tick emits the sales scheduled since the previous tick, like a producer batch. They are encoded,
parsed and timestamped on the executors, so the cluster's clocks must be synchronized.

Latency is measured from a sale's scheduled send time. In micro-batch mode the rate source emits
ticks once per second, which accounts for half a second of that mode's mean latency.
"""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from streamgauge import storage
from streamgauge.functions.clock import latency, to_epoch, wall_clock_ms
from streamgauge.functions.numbers import integer_divide
from streamgauge.operators.percentiles import Distribution
from streamgauge.schemas import SALES_TOPIC
from streamgauge.sources.generators import (
    planned_time,
    sale_columns,
    filter_valid_plans,
)
from streamgauge.streaming import sinks
from streamgauge.streaming.runner import CONTINUOUS, EVERY_100_MS, Job, StreamRun

_log = logging.getLogger(__name__)

MODES = {"micro_batch": EVERY_100_MS, "continuous": CONTINUOUS}
TICK_MS = 10
WARM_UP_SECONDS = 2
RETRIES = 2
# A trial times out if it runs a minute longer than it would at this rate (messages per second).
_SLOWEST_RATE = 1000
_PLAN_COLUMNS = ("plan_id", "start_ms", "rate_per_s", "duration_s")
_PLAN_GROUPS_SCHEMA = "array<struct<start_ms bigint, end_ms bigint, plans string>>"
_TICK_SIZE_SCHEMA = "value bigint, sales bigint"
# Sale times are stored relative to ``tick_ms`` to keep the lines short.
_TICK_LINE_SCHEMA = (
    f"{_TICK_SIZE_SCHEMA}, tick_ms bigint, due array<bigint>, handled array<bigint>"
)


@dataclass(frozen=True)
class Schedule:
    """Valid sales load plans, to be sent at ``speed_up`` times their planned rate."""

    plans: tuple[dict, ...]
    speed_up: float = 1.0

    @classmethod
    def of(cls, plans: DataFrame, speed_up: float = 1.0) -> Schedule:
        """Build a schedule from a DataFrame of load plans."""
        if speed_up <= 0:
            raise ValueError("a trial needs a positive speed-up")
        valid_plans = filter_valid_plans(plans, SALES_TOPIC).withColumn(
            "start_ms", to_epoch("start_time")
        )
        return cls(
            tuple(row.asDict() for row in valid_plans.select(*_PLAN_COLUMNS).collect()),
            float(speed_up),
        )

    @cached_property
    def messages(self) -> int:
        """The total number of sales across all plans."""
        return sum(plan["rate_per_s"] * plan["duration_s"] for plan in self.plans)

    @cached_property
    def first_ms(self) -> int:
        """The start time of the earliest plan, in epoch milliseconds."""
        return min((plan["start_ms"] for plan in self.plans), default=0)

    @cached_property
    def seconds(self) -> float:
        """The wall-clock duration from the start of the first plan to the end of the last."""
        return (
            (max(map(_end_ms, self.plans), default=0) - self.first_ms)
            / 1000
            / self.speed_up
        )

    def within(self, seconds: float) -> Schedule:
        """Return a copy of the schedule, sped up if necessary to finish within ``seconds``."""
        return Schedule(self.plans, self.speed_up * max(1.0, self.seconds / seconds))

    def sales_at(
        self, tick: Column, partition_id: Column, num_partitions: int
    ) -> Column:
        """Return the payloads scheduled for a tick and assigned to the given partition."""

        def build_plan_payloads(plan: Column, interval: Column) -> Column:
            plan_id, start_ms, rate_per_s, duration_s = (
                plan[i] for i in range(len(_PLAN_COLUMNS))
            )

            def count_sent_before(time_ms: Column) -> Column:
                elapsed = greatest(lit(0), least(time_ms - start_ms, duration_s * 1000))
                return integer_divide(elapsed * rate_per_s + 999, 1000)

            def build_payload(seq: Column) -> Column:
                event_time = planned_time(start_ms, rate_per_s, seq)
                return sale_columns([plan_id, seq], event_time)["payload"]

            first = count_sent_before(interval[0])
            last = count_sent_before(interval[1]) - 1
            first += pmod(partition_id - first, lit(num_partitions))
            seq_numbers = when(
                first <= last, sequence(first, last, lit(num_partitions))
            )
            return transform(coalesce(seq_numbers, array()), build_payload)

        def build_interval_payloads(interval: Column) -> Column:
            groups = from_json(lit(self._groups), _PLAN_GROUPS_SCHEMA)
            active = F.filter(
                groups, lambda g: (g.start_ms < interval[1]) & (g.end_ms > interval[0])
            )
            plans = transform(
                active, lambda g: from_json(g.plans, "array<array<bigint>>")
            )
            return flatten(
                transform(
                    flatten(plans), lambda plan: build_plan_payloads(plan, interval)
                )
            )

        bounds = (
            floor(n * (TICK_MS * self.speed_up)) + self.first_ms
            for n in (tick, tick + 1)
        )
        # Bind the tick's planned time interval to a lambda variable so it is evaluated only once.
        return transform(array(array(*bounds)), build_interval_payloads)[0]

    @cached_property
    def _groups(self) -> str:
        """The plans as JSON, grouped by similar duration and start so a tick can skip most groups.

        Continuous processing cannot join, so every task holds this JSON (about 30 bytes per plan).
        """
        plans = sorted(
            self.plans, key=lambda p: (p["duration_s"].bit_length(), p["start_ms"])
        )
        group_size = math.isqrt(len(plans)) + 1

        def encode_group(group: list[dict]) -> dict:
            rows = [[plan[name] for name in _PLAN_COLUMNS] for plan in group]
            return {
                "start_ms": min(plan["start_ms"] for plan in group),
                "end_ms": max(map(_end_ms, group)),
                "plans": json.dumps(rows, separators=(",", ":")),
            }

        return json.dumps(
            [
                encode_group(plans[i : i + group_size])
                for i in range(0, len(plans), group_size)
            ]
        )


def compare_modes(
    plans: DataFrame,
    output: str,
    *,
    speed_up: float = 1.0,
    modes: Sequence[str] = tuple(MODES),
) -> DataFrame:
    """Benchmark each mode in turn on the planned sales, optionally on a sped-up schedule.

    Returns one row per mode with exact latency percentiles. ``offered_rps`` is the schedule's mean
    rate. ``throughput_rps`` is measured from the first scheduled send to the last processed sale.
    """
    schedule = Schedule.of(plans, speed_up)

    def benchmark_mode(mode: str) -> DataFrame:
        timings = drive_load(plans.sparkSession, f"{output}/{mode}", schedule, mode)
        return timings.withColumn("mode", lit(mode))

    timings = reduce(DataFrame.unionByName, map(benchmark_mode, modes))
    rates = timings.groupBy("mode").agg(
        lit(schedule.speed_up).alias("speed_up"),
        count("*").alias("records"),
        try_divide(count("*"), lit(schedule.seconds)).alias("offered_rps"),
        try_divide(count("*") * 1000, F.max("handled_ms") - F.min("due_ms")).alias(
            "throughput_rps"
        ),
    )
    latencies = Distribution.of(timings, ["mode"], "latency_ms")
    summary = latencies.summarize(
        avg_latency_ms=latencies.mean(),
        **latencies.percentiles(),
        max_ms=latencies.greatest(),
    )
    return rates.join(summary, "mode")


def drive_load(
    spark: SparkSession, output: str, schedule: Schedule, mode: str
) -> DataFrame:
    """Run a schedule in one mode and return ``due_ms``, ``handled_ms`` and ``latency_ms`` per sale.

    The start of the schedule first runs as a warm-up, which is excluded from the results. A mode
    that cannot keep up shows rising latency. Spark does not retry continuous tasks, so a trial that
    loses an executor is restarted in a new folder.
    """
    if not schedule.messages:
        return _sale_timings(storage.empty_dataframe(spark, _TICK_LINE_SCHEMA))
    for _ in range(RETRIES):
        try:
            return _run_trial(spark, output, schedule, mode)
        except StreamingQueryException:
            _log.warning("the %s trial failed and is started over", mode, exc_info=True)
    return _run_trial(spark, output, schedule, mode)


def _run_trial(
    spark: SparkSession, output: str, schedule: Schedule, mode: str
) -> DataFrame:
    run = StreamRun(spark, sinks.create_run_folder(spark, output), MODES[mode])
    # A continuous task never releases its core, so leave half of the cores free.
    num_partitions = spark.sparkContext.defaultParallelism // 2
    if not num_partitions:
        raise ValueError("a live trial needs at least two cores")
    ticks = spark.readStream.load(
        format="rate",
        rowsPerSecond=num_partitions * 1000 // TICK_MS,
        numPartitions=num_partitions,
    )
    raw_tick = integer_divide("value", num_partitions)
    tick = raw_tick - WARM_UP_SECONDS * 1000 // TICK_MS
    payloads = schedule.sales_at(
        when(tick < 0, raw_tick).otherwise(tick),
        ticks.value % num_partitions,
        num_partitions,
    )
    tick_ms = to_epoch("timestamp")

    def measure_timing(payload: Column) -> Column:
        planned_ms = (
            from_json(payload, "event_time bigint")["event_time"] - schedule.first_ms
        )
        due = floor(planned_ms / schedule.speed_up) - (tick + 1) * TICK_MS
        return struct(due.alias("due"), (wall_clock_ms() - tick_ms).alias("handled"))

    sales = transform(payloads, measure_timing).alias("sales")
    processed = ticks.select("value", tick_ms.alias("tick_ms"), sales)
    timing_cols = (processed.sales[name].alias(name) for name in ("due", "handled"))
    fields = ("value", size("sales").alias("sales"), "tick_ms", *timing_cols)
    line = when((tick >= 0) & (size("sales") > 0), to_json(struct(*fields)))
    folder = f"{run.folder}/ticks"
    query = run.start(
        sinks.write_lines_from_tasks(processed, line, folder), sinks.discard
    )
    job = Job(
        query,
        lambda: _sale_timings(
            storage.read_folder(spark, folder, _TICK_LINE_SCHEMA, "json")
        ),
    )
    schedule_end = time.monotonic() + WARM_UP_SECONDS + schedule.seconds
    is_complete = _make_completion_check(spark, folder, schedule.messages)
    job.stop_when(
        lambda: time.monotonic() >= schedule_end and is_complete(),
        60 + schedule.seconds + schedule.messages / _SLOWEST_RATE,
    )
    return job.result()


def _make_completion_check(
    spark: SparkSession, folder: str, expected: int
) -> Callable[[], bool]:
    """Build a check that all sales are written. It reads only new files until the count is reached."""
    seen_files: set[str] = set()
    written = 0

    def read_tick_sizes(file_names: set[str]) -> DataFrame:
        return spark.read.json(
            [f"{folder}/{name}" for name in file_names], _TICK_SIZE_SCHEMA
        )

    def count_sales(ticks: DataFrame) -> int:
        return ticks.agg(F.sum("sales")).first()[0]

    def is_complete() -> bool:
        nonlocal written
        if not (
            new_files := set(storage.list_names(spark, folder, "part-*")) - seen_files
        ):
            return False
        seen_files.update(new_files)
        written += count_sales(read_tick_sizes(new_files))
        # Deduplicate for the final count, because a retried task writes its ticks again.
        return (
            written >= expected
            and count_sales(read_tick_sizes(seen_files).distinct()) == expected
        )

    return is_complete


def _sale_timings(lines: DataFrame) -> DataFrame:
    """Return one row per sale, keeping the earliest copy of any tick duplicated by a task retry."""
    ticks = lines.groupBy("value").agg(
        F.min(struct("tick_ms", "handled", "due")).alias("tick")
    )
    sales = ticks.select("tick.*").select(
        "tick_ms", inline(arrays_zip("due", "handled"))
    )
    sales = sales.selectExpr(
        "tick_ms + due AS due_ms", "tick_ms + handled AS handled_ms"
    )
    return sales.withColumn("latency_ms", latency("handled_ms", "due_ms", clamp=True))


def _end_ms(plan: dict) -> int:
    return plan["start_ms"] + 1000 * plan["duration_s"]
