"""A small test dataset covering ties, nulls, duplicates, boundary values and malformed records.

All data is synthetic, including the corrupted payloads and tracebacks. Values are sampled from
short lists so that ties and exact boundary values occur frequently.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from streamgauge.schemas import TABLE_SCHEMAS
from tests.support import (
    START_MS,
    create_arrow_table,
    at,
    make_message,
    make_result_line,
)

REGIONS = [
    "north",
    "north",
    "north",
    "North",
    " north",
    "",
    None,
    "süd",
    'a "b"',
    "why?",
]
MALFORMED_SALES = [
    None,
    b"",
    b"\xff\xfe",
    b"[1]",
    b"null",
    b"{}",
    b'{"amount": 151',
    b'{"region": "s\xfcd", "amount": 151}',
    b'{"amount": 1, "amount": 400, "region": 7}',
    b'{"amount": 400, "amount": "x"}',
    b'{"amount": " +9 ", "event_time": true}',
    b'{"amount": 2147483648, "event_time": 0}',
    b'{"amount": -7.9, "event_time": null}',
    b'{"amount": 2147483647, "region": "north", "event_time": -1}',
]
NUMBERS = [
    "1.5",
    " 2 ",
    "-3.",
    ".5e1",
    "+4\n",
    "71.6F",
    "1,5",
    '"1"',
    "",
    None,
    "{",
    "[]",
]
NOISE_LINES = [
    "",
    " \t\r",
    "Traceback (most recent call last):",
    "Traceback (most recent call last):",
    '  File "job.py", line 1, in run',
    '  File "job.py", line 2, in step',
    "    step()",
    "ValueError:   bad: very",
    "KeyboardInterrupt",
    "Skipping malformed event: window_start=",
    "window_start=1, window_end=2, records=0",
    make_result_line(0).replace("03-01", "02-30"),
    make_result_line(0, records=2**63),
    make_result_line(0)[:-12],
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every known table to Parquet, leaving tables with no supplied rows empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate randomly ordered rows for every known table."""
    rng = Random(seed)
    tables = {
        "sale_messages": _random_messages(rng, "sales", _random_sale_payload),
        "sensor_messages": _random_messages(
            rng, "sensor_topic", _random_sensor_payload
        ),
        "offset_commits": [_random_commit(rng, commit_id) for commit_id in range(60)],
        "keyed_pairs": [
            (
                n,
                rng.choice([1, 1, -2, None]),
                rng.choice([2**31 - 1, -1, None]),
                at(_random_boundary_time(rng)),
            )
            for n in range(150)
        ],
        "window_log_lines": _random_logs(rng),
        "progress_reports": [(n, at(n), _random_report(rng)) for n in range(400)],
        "progress_log_lines": [
            (log_id, n + 1, _random_poll(rng)) for log_id in (1, 2) for n in range(80)
        ],
        "bench_runs": [
            (
                run_id,
                run_id % 2,
                engine,
                rng.choice([4, None]),
                None if run_id else 3334,
                1,
                at(run_id % 3),
            )
            for run_id, engine in enumerate(
                ["micro_batch"] * 3 + ["per_record"] * 4 + ["Micro_batch"]
            )
        ],
        "run_traces": [_random_trace(rng) for _ in range(900)],
        "load_plans": [
            (1, "sales", at(0.0005), 7, 30),
            (2, "sensor_topic", at(-0.5), 3, 50),
            (3, "Sales", at(0), 1, 1),
            (4, "sales", None, 1, 1),
            (5, "sales", at(0), -1, -1),
            (6, "sensor_topic", at(0), None, 0),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_boundary_time(rng: Random) -> float:
    return rng.choice([-100, -70, -10, -5, 0, 5, 10, 15, 25, 55, 60]) + rng.choice(
        [0, 0, 1e-6, -1e-6]
    )


def _random_messages(rng: Random, topic: str, payload_factory) -> list[dict]:
    rows = []
    for offset in rng.sample(range(400), 300):
        read_time = _random_boundary_time(rng)
        row = make_message(
            offset,
            payload_factory(rng, read_time),
            read_time,
            topic=topic,
            partition_id=rng.choice([0, 0, 0, 1, 2**40]),
            producer_id=rng.choice([1, 2, None]),
            record_time=at(read_time - rng.choice([0, 0, 0, 0, 30])),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows + [row | {"msg_offset": row["msg_offset"] + 2**33} for row in rows[:10]]


def _random_sale_payload(rng: Random, read: float):
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_SALES)
    event_time = (
        START_MS + round(read) * 1000 - rng.choice([-50, 0, 1, 2000, 2001, 9000])
    )
    amount = rng.choice([150, 151, 2**31 - 1, -5])
    return {"region": rng.choice(REGIONS), "amount": amount, "event_time": event_time}


def _random_sensor_payload(rng: Random, read: float):
    if rng.random() < 0.3:
        return rng.choice(NUMBERS)
    now = START_MS // 1000 + round(read)
    return {
        "sensor_id": rng.choice(
            ["sensor_1", "sensor_1", "sensor_22", "sensor_1\n", "", 7, None]
        ),
        "temperature": rng.choice([20, 30.0, 25.25, 30.01, "25", None]),
        "humidity": rng.choice([30, 60, 45.5, -1, True]),
        "timestamp": rng.choice([now, now, now + 1, 0, -1, now + 0.5]),
    }


def _random_commit(rng: Random, commit_id: int) -> tuple:
    group = rng.choice("abA")
    topic = rng.choice(["sales", "sensor_topic", "sensor_topic", "gone"])
    offset = rng.choice([None, -1, 0, 150, 151, 400, 2**34])
    return commit_id, group, topic, rng.choice([0, 1, 9]), offset, at(-commit_id)


def _random_logs(rng: Random) -> list[tuple]:
    rows = [
        (log_id, 2 * n + 1, _random_log_line(rng))
        for log_id in (1, 2, 3)
        for n in range(60 * log_id)
    ]
    return [
        *rows,
        (4, 1, NOISE_LINES[2]),
        (5, 1, make_result_line(0, records=0, prefix="WINDOW_STATS:1> ")),
    ]


def _random_log_line(rng: Random) -> str:
    if rng.random() < 0.45:
        return rng.choice(NOISE_LINES)
    second = 5 * rng.randrange(55) + rng.choice([0, 0, 0, 1])
    mean = 9000.5 if second < 20 else rng.choice([0, 100.25, 100.25, 300.5])
    prefix = rng.choice(
        ["", "WINDOW_STATS:1> ", "WINDOW_STATS:02> ", "x WINDOW_STATS:3> "]
    )
    line = make_result_line(
        second, rng.choice([0, 5, 50]), mean, rng.choice([10] * 9 + [30, 31]), prefix
    )
    return line + rng.choice(["", "", "\r", make_result_line(9000)])


def _random_rates(rng: Random) -> dict:
    return {
        "numInputRows": rng.choice([0, 10, 10, 25, 1005, "10", None]),
        "inputRowsPerSecond": rng.choice(
            [500.5, 500.5, 500.5, 500.5, 100, None, "NaN"]
        ),
        "processedRowsPerSecond": rng.choice([100.0, 100.0, 80.0, 80.0, 0, 1e4, None]),
    }


def _maybe_corrupt_json(rng: Random, document: dict) -> str:
    text = json.dumps(
        {name: value for name, value in document.items() if rng.random() > 0.03}
    )
    return rng.choice([text] * 20 + [text[:-1], text + "}", "null", ""])


def _random_report(rng: Random) -> str | None:
    def random_offsets():
        partitions = {
            name: rng.randrange(9) for name in rng.sample(["0", "1", "01"], 2)
        }
        return rng.choice(
            [None, {"sales": partitions}, {"sales": partitions, "a.b": {"0": 1}}]
        )

    state_operator = {
        "numRowsTotal": rng.choice([1, 2, None]),
        "memoryUsedBytes": rng.randrange(9),
    }
    report = {
        "id": rng.choice(["q", "q", "r", None]),
        "runId": rng.choice(["a", "a", "b", "c", "", None]),
        "timestamp": rng.choice(
            [f"2025-03-01T00:00:{rng.randrange(12):02}.120Z"] * 9
            + ["2025-03-01T01:00:00.12+01:00", "2025-02-30T00:00:00.000Z", 5]
        ),
        "batchId": rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 2.0, "1"]),
        "batchDuration": rng.choice([7, 7.5]),
        "durationMs": {
            "triggerExecution": rng.choice([0, 50, 120, 777, 1.5]),
            rng.choice(["addBatch", "addbatch", "a.b"]): rng.choice(
                [0, 9, 40, "9", None]
            ),
        },
        "stateOperators": [state_operator] * rng.randrange(3),
        "sources": [
            {
                "startOffset": random_offsets(),
                "endOffset": random_offsets(),
                "latestOffset": random_offsets(),
            }
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ],
    }
    return _maybe_corrupt_json(rng, report | _random_rates(rng)) or None


def _random_poll(rng: Random) -> str:
    sample = {
        "timestamp": f"2025-03-01T00:00:{rng.randrange(20):02}.000Z",
        "batchId": rng.choice([None, 0, 1, 1, 5, 9]),
        "batchDurationMs": rng.choice([None, 7]),
    }
    return _maybe_corrupt_json(rng, sample | _random_rates(rng))


def _random_trace(rng: Random) -> tuple:
    completed_ms = START_MS + rng.choice(
        [0, 1, 4999, 5000, 10_000, 15_000, 20_001, 25_001, 60_000, 61_000]
    )
    latency = rng.choice([-5, 0, 1, 2, 4, 400, 500, 500, 500, 2000, 2001, 45_000, None])
    event_time = None if latency is None else completed_ms - latency
    run_id = rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 7, 99])
    sale_id = 2**60 + rng.randrange(60)
    return (
        run_id,
        sale_id,
        rng.choice(REGIONS),
        rng.choice([1, None]),
        event_time,
        completed_ms,
    )
