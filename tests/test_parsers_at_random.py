"""Fuzz the JSON and CSV parsers against Python's standard library, using synthetic, randomly corrupted inputs."""

import csv
import io
import json
import math
import random
import re

import pytest

from pulsegate.fields import INPUT_COLUMNS
from pulsegate.functions.csv_cells import csv_cells
from pulsegate.operators.submissions import parse_payloads, partial_records, with_inputs
from pulsegate.sources.tables import create_small_table
from tests.made_up import EDGE_CASE_JSON

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
BOOLEAN_TOKENS = dict.fromkeys(["1", "true", "t", "yes", "y"], 1.0) | dict.fromkeys(
    ["0", "false", "f", "no", "n"], 0.0
)


def corrupt_text(rng, text):
    for _ in range(rng.choice([0, 1, 1, 2])):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'{}[]",:\\ \t\n\x0c0159.eE+-/#Té'])
            + text[offset + rng.randint(0, 1) :]
        )
    return text


def refuse(constant):
    raise ValueError(constant)


def as_number(value):
    if isinstance(value, str) and DECIMAL_PATTERN.fullmatch(value.strip(" \t\r\n")):
        value = float(value)
    return (
        float(value)
        if isinstance(value, bool | float) and math.isfinite(value)
        else None
    )


def as_flag(value):
    if isinstance(value, str):
        return BOOLEAN_TOKENS.get(value.strip(" \t\r\n").lower())
    return as_number(value) and float(math.trunc(value))


@pytest.mark.parametrize(
    "extra", ["", f'"big":{"7" * 1200},'], ids=["plain", "oversized"]
)
def test_parsing_corrupted_payloads_matches_strict_json_parser(spark, extra):
    rng = random.Random(6)
    template = '{{"age":{},"smoking": {} ,"diet":{},"x":{}}}'
    payloads = [
        corrupt_text(rng, template.format(*rng.choices(EDGE_CASE_JSON, k=4)))
        for _ in range(20_000)
    ]
    payloads = [payload.replace("{", "{" + extra, 1) for payload in payloads]
    expected = {}
    for index, payload in enumerate(payloads):
        try:
            parsed = json.loads(payload, parse_int=float, parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(parsed, dict):
            diet = parsed.get("diet") if isinstance(parsed.get("diet"), str) else None
            expected[index] = (
                payload,
                as_number(parsed.get("age")),
                as_flag(parsed.get("smoking")),
                diet,
            )
    fields = ["age", "smoking", "diet"]
    records_df = partial_records(
        create_small_table(spark, enumerate(payloads), "no INT, payload STRING"), fields
    )
    assert len(expected) > 5000
    assert {
        row.no: (payloads[row.no], *row[1:])
        for row in records_df.select("no", *fields).collect()
    } == expected


def test_oversized_extra_field_does_not_affect_parsed_inputs(spark):
    base_payload = json.dumps(
        dict.fromkeys(INPUT_COLUMNS, 1) | {"diet": "12", "age": True, "smoking": "2"}
    )
    extra_fields = [f'"{"k" * 60_000}": 1', f'"x": {"[" * 50_000}{"]" * 50_000}']
    extra_fields += [f'"x": {"9" * 1200}', f'"x": "{"s" * 21_000_000}"']
    payloads = [
        base_payload,
        *(f"{{{extra}, {base_payload[1:]}" for extra in extra_fields),
    ]
    records_df = with_inputs(
        parse_payloads(create_small_table(spark, zip(payloads), "payload STRING"))
    )
    actual = records_df.selectExpr(
        "length(get(extra_fields, 0))", "status", *INPUT_COLUMNS
    ).collect()
    assert sorted(row[0] or 0 for row in actual) == [0, 1, 1, 1, 60_000]
    assert len({row[1:] for row in actual}) == 1 and actual[0].status == "ok"


def test_csv_cells_round_trip(spark):
    rng = random.Random(7)
    rows = [
        ["".join(rng.choices('ab ,""\\\'é😀', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(5000)
    ]
    lines = []
    for cells in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(cells)
        lines.append((buffer.getvalue(),))
    assert [
        row[0]
        for row in create_small_table(spark, lines, "line STRING")
        .selectExpr(csv_cells("line"))
        .collect()
    ] == rows
