"""Tests for strict and lenient payload parsing. The malformed payloads are synthetic."""

import json
import re
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col

from streamgauge.analytics.payloads import profile_fields
from streamgauge.functions.payloads import encode_json
from streamgauge.operators.records import (
    JSON,
    filter_above,
    parse_json,
    with_json,
    with_json_fields,
)
from streamgauge.operators.sales import parse_lenient, parse_sales
from streamgauge.schemas import MESSAGE_SCHEMA, SALE_SCHEMA
from tests.support import START_MS, create_df, make_message, to_row_multiset

RAW_JSON_VALUES = [
    *"0 -0 7 -7.9 7.0 1e2 1E400 007 +7 2147483647 2147483648 -2147483648.9 true false null".split(),
    *"9223372036854775807 9223372036854775808 1740786720123.5 NaN [] [1] {} 'x'".split(),
    *[
        '"7"',
        '" +7\\n"',
        '"7.9"',
        '""',
        '"north"',
        '"s\\u00fcd"',
        '"a\\"b"',
        '"a\tb"',
        '"\\q"',
    ],
    '{"amount": 1, "amount": 2}',
]


def random_payloads(count: int) -> list[str]:
    """Generate fuzzed sale payloads, some truncated, padded or followed by trailing text."""
    rng = Random(0)
    payloads = list(RAW_JSON_VALUES)
    while len(payloads) < count:
        pairs = [
            ("order_id", "1"),
            ("region", '"east"'),
            ("amount", "5"),
            ("event_time", "9"),
        ]
        pairs = [
            (n, rng.choice(RAW_JSON_VALUES) if rng.random() < 0.2 else v)
            for n, v in pairs
        ]
        pairs = [pair for pair in pairs if rng.random() < 0.9]
        if rng.random() < 0.15:
            pairs.append(
                (
                    rng.choice(["amount", "Amount", "region"]),
                    rng.choice(RAW_JSON_VALUES),
                )
            )
        whitespace = rng.choice([" ", " ", "", "\n"])
        text = (
            "{"
            + f",{whitespace}".join(
                f'"{name}":{whitespace}{value}' for name, value in pairs
            )
            + "}"
        )
        mutated = [
            text[: rng.randrange(len(text))],
            f" {text}\n",
            f"{text[:-1]},}}",
            f"[{text}]",
        ]
        with_trailing_text = [
            text + suffix for suffix in ("x", "]", ",1", ",1]", "]}", f",{text}")
        ]
        payloads.append(rng.choice([text] * 25 + mutated + with_trailing_text))
    return payloads


def parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)


def is_json(text: str) -> bool:
    try:
        parse_strict_json(text)
    except ValueError:
        return False
    return True


def parse_lenient_payload(text: str):
    """Parse one payload leniently and return (region, amount, event_time) or an error code."""
    if not is_json(text):
        return "not_json"
    if not isinstance(document := parse_strict_json(text), dict):
        return "not_object"
    values = []
    for name, default, bits in (("amount", 0, 31), ("event_time", START_MS, 63)):
        value = document.get(name, default)
        is_integer_string = isinstance(value, str) and re.fullmatch(
            r"\s*[+-]?[0-9]+\s*", value
        )
        is_number = is_integer_string or isinstance(value, int | Decimal)
        if not is_number or not -(2**bits) <= int(value) < 2**bits:
            return f"bad_{name}"
        values.append(int(value))
    region = document.get("region")
    return (region, *values) if isinstance(region, str | None) else "bad_region"


def messages(spark, payloads):
    return create_df(
        spark,
        [make_message(n, payload) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_lenient_parsing_matches_reference_implementation(spark):
    payloads = random_payloads(4000)
    rows = parse_lenient(messages(spark, payloads)).collect()
    assert len(rows) == len(payloads)
    for row in rows:
        text = payloads[row.msg_offset]
        assert (
            row.error or (row.region, row.amount, row.event_time)
        ) == parse_lenient_payload(text), text


def test_strict_parsing_accepts_only_integers_within_type_range(spark):
    payloads = [text for text in random_payloads(4000) if is_json(text)]
    for row in parse_sales(messages(spark, payloads)).collect():
        document = parse_strict_json(payloads[row.msg_offset])
        for name, bits in (("order_id", 31), ("amount", 31), ("event_time", 63)):
            value = document.get(name) if isinstance(document, dict) else None
            is_valid_integer = type(value) is int and -(2**bits) <= value < 2**bits
            assert row[name] == (value if is_valid_integer else None), payloads[
                row.msg_offset
            ]


def test_strict_parsing_preserves_all_rows(spark):
    cases = {
        "{'region': 'a', 'amount': 5} and more": ("a", 5),
        '{"region": {"a": [1, true]}, "amount": "5"}': ('{"a":[1,true]}', None),
        '{"region": 12}': ("12", None),
        '{"region": " a ", "amount": 5': (None, None),
        b'{"region": "s\xfcd", "amount": 5, "event_time": 1}': ("s�d", 5),
        "": (None, None),
        None: (None, None),
    }
    parsed_df = (
        parse_sales(messages(spark, cases))
        .orderBy("msg_offset")
        .select("region", "amount")
    )
    assert parsed_df.collect() == list(cases.values())


def test_json_parsing_requires_single_complete_standard_value(spark):
    payloads = random_payloads(2000)
    df = create_df(spark, [(text,) for text in payloads], "text string")
    values_df = with_json(df, col("text")).filter(col(JSON).isNotNull())
    objects_df = with_json_fields(df, col("text"), ["amount"]).filter(
        col(JSON).isNotNull()
    )
    valid_payloads = sorted(filter(is_json, payloads))
    assert sorted(row.text for row in values_df.collect()) == valid_payloads
    assert sorted(row.text for row in objects_df.collect()) == [
        text for text in valid_payloads if isinstance(parse_strict_json(text), dict)
    ]


def test_sales_round_trip_through_json(spark):
    regions = ["", " a ", 'q"\\', "line\nbreak", "\U0001f334", "$1", None]
    sales_df = create_df(
        spark,
        [(None, region, -(2**31), 2**63 - 1) for region in regions] + [(1, "$1", 2, 3)],
        "order_id int, region string, amount int, event_time bigint",
    )
    encoded_df = sales_df.select(encode_json(*sales_df.columns).alias("text"))
    assert to_row_multiset(
        parse_json(encoded_df, col("text"), SALE_SCHEMA), *sales_df.columns
    ) == to_row_multiset(sales_df)


def test_filter_keeps_only_amounts_strictly_above_threshold(spark):
    amounts_df = create_df(spark, [(149,), (150,), (151,), (None,)], "amount int")
    assert filter_above(amounts_df, "amount", 150).collect() == [(151,)]


def test_profile_infers_numeric_types_from_literal_syntax(spark):
    digits = "1" * 45
    payload = f'{{"{digits}": {digits}, "b": {digits}.0, "c": 7.0, "d": 1e2, "e": 1, "e": null}}'
    profile_df = profile_fields(messages(spark, [payload, digits, "{} {}"]))
    assert set(to_row_multiset(profile_df, "field", "json_type")) == {
        (None, "object"),
        (None, "integer"),
        (None, "invalid"),
        (digits, "integer"),
        ("b", "decimal"),
        ("c", "decimal"),
        ("d", "decimal"),
        ("e", "null"),
    }
