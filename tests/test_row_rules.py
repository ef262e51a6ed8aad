"""Test row-level rules against hand-computed expected values. All inputs are synthetic."""

import math

import pytest

from pulsegate.functions import csv_cells, decisions, numbers, pressure
from pulsegate.operators.patients import with_blood_pressure
from pulsegate.operators.submissions import parse_payloads, partial_records
from pulsegate.sources.tables import create_small_table


@pytest.fixture
def results(spark):
    """Return a helper that evaluates a rule and maps each input to its result."""

    def evaluate(rule, cases, data_type="STRING"):
        rows = (
            create_small_table(spark, [(case,) for case in cases], f"x {data_type}")
            .selectExpr(rule("x"))
            .collect()
        )
        return {case: row[0] for case, row in zip(cases, rows, strict=True)}

    return evaluate


def test_number_from_text_accepts_only_finite_decimals(results):
    valid = {"12": 12.0, " -1.5\t": -1.5, "+.5": 0.5, "7.": 7.0, "1.2E2\r\n": 120.0}
    invalid = [
        "",
        ".",
        "12d",
        "0x1p3",
        "1_000",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "４２",
        "1\x0b",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert results(numbers.number_from_text, expected) == expected


def test_grid_index_lower_bound_is_inclusive(results):
    expected = {step / 100: step for step in range(101)}
    expected |= {math.nextafter(step / 100, -1): step - 1 for step in range(101)} | {
        -3.0: -1,
        1e300: 100,
    }
    assert (
        results(lambda score: numbers.grid_index(score, 100), expected, "DOUBLE")
        == expected
    )


def test_blood_pressure_parses_both_values_or_neither(spark):
    valid = {
        "120/80": (120, 80),
        " 124/82/66 ": (124, 82),
        "118 / 76": (118, 76),
        "1.2e2/79/x": (120, 79),
    }
    invalid = [
        "131",
        "127/",
        "/80",
        "142/x",
        "126d/81",
        "nan/77",
        "1 35/8 7",
        "1e999/70",
        "120//80",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid, (None, None))
    rows = with_blood_pressure(
        create_small_table(
            spark, [(text,) for text in expected], "blood_pressure STRING"
        )
    ).collect()
    assert {
        row.blood_pressure: (row.systolic_bp, row.diastolic_bp) for row in rows
    } == expected


def test_well_formed_blood_pressure_requires_exactly_two_integers(results):
    cases = {
        "120/80": True,
        "+120/\t-80": True,
        "124/82/66": False,
        "133.5/85": False,
        "131": False,
        None: False,
    }
    assert results(pressure.is_well_formed, cases) == cases


def test_csv_cells_enforces_strict_quoting(results):
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b","say ""x""","",\\': ["a,b", 'say "x"', "", "\\"],
        '"open,b': [],
        'a"b,c': [],
        '"a" ,b': [],
    }
    assert results(csv_cells.csv_cells, cases) == cases


def test_long_cells_and_lines_are_not_truncated(results):
    note = 'word, ""quote"" ' * 50_000
    cases = {
        f'1,"{note}"': ["1", note.replace('""', '"')],
        '"x",' * 50_000: ["x"] * 50_000 + [""],
    }
    assert results(csv_cells.csv_cells, cases) == cases


def test_header_names_are_normalised(results):
    cases = {
        '\ufeff" Patient ID ",Heart  Rate,\tÂGE': ["patient_id", "heart__rate", "âge"]
    }
    assert results(csv_cells.header_names, cases) == cases


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            "age",
            {
                "53": 53,
                '" 4e1 "': 40,
                "true": 1,
                "false": 0,
                '"true"': None,
                '"12d"': None,
                "1e999": None,
            },
        ),
        (
            "smoking",
            {
                '"Y"': 1,
                '" TRUE "': 1,
                '"no"': 0,
                "2": 2,
                "0.9": 0,
                "-1.5": -1,
                '"1.0"': None,
                '"2"': None,
            },
        ),
        (
            "smoking",
            {
                "1.0": 1,
                "false": 0,
                "[1]": None,
                "1e999": None,
                '"NaN"': None,
                "null": None,
            },
        ),
        (
            "diet",
            {
                '" Raw"': " Raw",
                '"12"': "12",
                "12": None,
                '"[1]"': "[1]",
                "[1]": None,
                "1e999": None,
                '""': "",
            },
        ),
        ("blood_pressure", {'"1 35 / 8 7"': "135/87", "135": None}),
    ],
)
def test_json_values_are_coerced_by_type_and_role(spark, field, expected):
    payloads = [(value, f'{{"{field}": {value}}}') for value in expected]
    payloads_df = create_small_table(spark, payloads, "value STRING, payload STRING")
    assert (
        dict(partial_records(payloads_df, [field]).select("value", field).collect())
        == expected
    )


def test_payload_must_be_single_valid_json_object(spark):
    valid = ["{}", ' {"a": {"b": 1, "b": 2}}\n', '{"a": "} ]"}']
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} {}",
        "{},{}",
        '{},{"seal": 1}] x',
        '{"a": NaN}',
        "{'a': 1}",
        None,
    ]
    expected = dict.fromkeys(valid, "missing_fields") | dict.fromkeys(
        invalid, "bad_json"
    )
    parsed_df = parse_payloads(
        create_small_table(spark, [(text,) for text in expected], "payload STRING")
    )
    assert dict(parsed_df.select("payload", "status").collect()) == expected


def test_typical_payloads_are_parsed_without_python_udfs(spark):
    payloads = [("{}",), ("{",), (None,), (f'{{"note": "{"x" * 5000}"}}',)]
    parsed_df = parse_payloads(create_small_table(spark, payloads, "payload STRING"))
    assert "EvalPython" not in parsed_df._jdf.queryExecution().executedPlan().toString()


def test_explicit_threshold_is_inclusive_and_default_is_exclusive(results):
    assert results(lambda score: decisions.is_flagged(score, 0.5), [0.5], "DOUBLE") == {
        0.5: True
    }
    assert results(decisions.is_default_positive, [0.5], "DOUBLE") == {0.5: False}


def test_risk_bands(results):
    bands = {
        0.3799: "BELOW THRESHOLD",
        0.38: "SCREENING RANGE",
        0.4299: "SCREENING RANGE",
        0.43: "ABOVE THRESHOLD",
    }
    bands[None] = None
    assert (
        results(lambda score: decisions.risk_band(score, 0.38), bands, "DOUBLE")
        == bands
    )
