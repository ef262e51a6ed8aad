"""Generators for small versions of all input tables, designed to cover edge cases.

All patients, payloads, model cards and log entries are synthetic test data, including the corrupted ones.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulsegate.fields import (
    BINARY_FEATURES,
    FORM_BOUNDS,
    FORM_CHOICES,
    INPUT_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_INPUTS,
)
from pulsegate.sources.tables import SCHEMAS

START = datetime(2025, 2, 27, 23, 59, 59)
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
COUNTRIES = [
    ("Norland", "Europe", "Northern Hemisphere"),
    ("Côte d'Est, Upper", "Africa", "Southern Hemisphere"),
    ("Sudmark", "Australia", "Southern Hemisphere"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " Male",
    "norland",
    "Co\u0302te d'Est, Upper",
    "\uffee",
    "😀",
    'say "x"',
    "${a}\\",
    "12",
    "true",
]
EDGE_CASE_PRESSURES = [
    None,
    "",
    "131",
    "127/",
    "/80",
    "142/x",
    " 124/82/66 ",
    "1 35/8 7",
    "1.2e2/79",
    "1e999/70",
    "\t9/8\t",
]

# Raw JSON literals covering every value type and alternative representations.
EDGE_CASE_JSON = [
    *(
        "null",
        "true",
        "false",
        '"true"',
        '"false"',
        '"null"',
        "2",
        '"2"',
        "1.0",
        '"1.0"',
        "-1.5",
        "0.9",
        "-0",
        "1e999",
    ),
    *('""', '" 42 "', '"\\tYES\\n"', '"n"', '"12d"', '"0x1p3"', '"NaN"', '"\\u0031"'),
    *("[1]", '"[1]"', '{"age": 1}', '"{}"'),
]
_PATIENT_SCHEMA = ", ".join(
    f"{name} {'STRING' if name in ('patient_id', *TEXT_INPUTS) else 'DOUBLE' if name in FORM_BOUNDS else 'INT'}"
    for name in ("patient_id", *INPUT_COLUMNS, LABEL)
)
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the named input table."""
    fields = (field.split() for field in SCHEMAS.get(name, _PATIENT_SCHEMA).split(","))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def awkward_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    terms, lookups = _make_model_rows(rng)
    submissions = _make_submissions(rng)
    return {
        "patients": [
            (_patient_id(i), *_make_record(rng).values(), _make_label(rng))
            for i in range(240)
        ],
        "countries": COUNTRIES,
        "export_lines": _make_export_lines(rng),
        "submissions": submissions,
        "outcomes": _make_outcomes(rng, submissions),
        "run_scores": _make_run_scores(rng),
        "fold_scores": _make_fold_scores(rng),
        "runs": [
            (run_id, "twice", "linear", None, "stage1") for run_id in (1, 2, 3, 99)
        ],
        "run_log": _make_run_log(rng),
        "model_cards": _make_model_cards(),
        "model_terms": terms,
        "model_countries": lookups,
    }


def _maybe_edge_case(rng, value, edge_cases, probability=0.12):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _patient_id(index):
    return f"{'Pp😀\uffeeé'[index % 5]}{index}"


def _make_label(rng, risk=0.35):
    return _maybe_edge_case(rng, int(rng.random() < risk), [None, 2, -1])


def _make_record(rng, numeric_edge_cases=NOT_FINITE):
    values = {
        "blood_pressure": _maybe_edge_case(
            rng,
            f"{rng.randint(95, 170)}/{rng.randint(55, 105)}",
            EDGE_CASE_PRESSURES,
            0.3,
        )
    }
    for name, (low, high) in FORM_BOUNDS.items():
        values[name] = _maybe_edge_case(
            rng,
            round(rng.uniform(low, high), 1),
            [*numeric_edge_cases, low, high, low - 1, high + 1],
        )
    for name in BINARY_FEATURES:
        values[name] = _maybe_edge_case(rng, rng.randint(0, 1), [None, 2, -1])
    for name, choices in (
        FORM_CHOICES | {"country": [row[0] for row in COUNTRIES]}
    ).items():
        values[name] = _maybe_edge_case(rng, rng.choice(choices), EDGE_CASE_TEXTS)
    values["sleep_hours_per_day"] = _maybe_edge_case(rng, 7.1, [None])
    return {name: values[name] for name in INPUT_COLUMNS}


def _csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _make_export_lines(rng):
    columns = ["patient_id", *INPUT_COLUMNS, LABEL]
    header_names = [name.replace("_", " ").title() for name in columns]
    layouts = [
        (columns, _csv_line(header_names)),
        (
            columns[::-1],
            "\ufeff" + ",".join(f'" {name.upper()}\t"' for name in header_names[::-1]),
        ),
        (
            [LABEL, "age", "diet", "patient_id"],
            'Heart Attack Risk,AGE,"Visit  Notes, ""free""",Patient ID',
        ),
        ([LABEL], LABEL),
        (columns, None),
        (columns[:-1], _csv_line(header_names[:-1])),
        ([*columns, "age"], _csv_line([*header_names, "AGE "])),
        (columns, 'Patient "ID",Heart Attack Risk'),
    ]
    edge_cases = [
        "NA",
        "N/A",
        " NA",
        "None",
        "yes",
        "1.0",
        "1.7",
        " 1 ",
        "1e0",
        "12d",
        "1" * 19,
        "-0",
        "٤٢",
    ]
    rows = [(99, 1, START, LABEL)]
    for file_id, (file_columns, header) in enumerate(layouts):
        lines = ["", "1,2", '"open', 'a"b', '"a"b,1,2,3', header or "x"]
        for _ in range(40):
            record = {
                "patient_id": _patient_id(rng.randint(220, 250)),
                **_make_record(rng),
                LABEL: _make_label(rng),
            }
            lines += [
                _csv_line(
                    [
                        _maybe_edge_case(rng, record[name], edge_cases)
                        for name in file_columns
                    ]
                )
            ] * rng.choice([1, 1, 2])
        arrived_at = START + timedelta(days=(3 - file_id) // 2)
        rows += [
            (file_id, line_no, arrived_at, text)
            for line_no, text in enumerate([header, *lines], start=1)
            if text is not None
        ]
    return rows


def _make_submissions(rng):
    def make_payload(edge_case_rate):
        values = {
            name: _maybe_edge_case(
                rng, json.dumps(value), EDGE_CASE_JSON, edge_case_rate
            )
            for name, value in _make_record(rng, []).items()
        }
        if rng.random() < edge_case_rate:
            values["Age"] = values.pop(rng.choice(INPUT_COLUMNS))
        if rng.random() < edge_case_rate:
            values["device"] = '{"age": "1", "age": 2, "note": "a\\":\\"b,}"}'
        members = rng.sample(list(values.items()), len(values))
        return "{" + ", ".join(f'"{key}" : {text}' for key, text in members) + "}"

    valid_payload = make_payload(0)
    invalid_payloads = [
        None,
        "",
        "null",
        "7",
        '""',
        "{}",
        f"[{valid_payload}]",
        valid_payload[:-1],
    ]
    invalid_payloads += [
        valid_payload + "}",
        valid_payload + "] x",
        f"{valid_payload},{valid_payload}",
    ]
    invalid_payloads += [
        valid_payload[:-1] + suffix
        for suffix in (",}", ',"x":NaN}', ",'x':1}", ',"x":01}')
    ]
    payloads = [
        *invalid_payloads,
        f"\n {valid_payload}\t",
        valid_payload,
        *(make_payload(0.2) for _ in range(260)),
    ]
    rows = []
    for submission_id, text in enumerate(payloads):
        model_id = (
            1 if submission_id < 20 else rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 77, None])
        )
        submitted_at = START + timedelta(hours=rng.choice([0, 1, 24, 25, 220]))
        arrived_at = submitted_at + timedelta(seconds=rng.choice([0, 1, 900_000]))
        rows += [
            (submission_id, model_id, submitted_at, arrived_at, text)
        ] * rng.choice([1, 1, 1, 2])
    return rows + [rows[30]] * 100


def _make_outcomes(rng, submissions):
    delays = [
        timedelta(days, microseconds=offset)
        for days in (0, 3, 30)
        for offset in (-1, 0, 1)
    ]
    rows = [(9999, 123_456, 1, START)]
    for outcome_id in range(500):
        submission_id, _, submitted_at, *_ = rng.choice(submissions)
        rows += [
            (
                outcome_id,
                submission_id,
                _make_label(rng),
                submitted_at + rng.choice(delays),
            )
        ] * rng.choice([1, 1, 2])
    return rows


def _make_run_scores(rng):
    edge_cases = [
        *NOT_FINITE,
        0.0,
        0.29,
        0.3,
        0.380669721,
        0.430669721,
        0.5,
        1.0,
        -0.2,
        1.5,
        1e300,
    ]
    score_fns = {
        1: lambda risk: _maybe_edge_case(rng, risk, edge_cases),
        2: lambda risk: round(risk, 1),
        3: lambda risk: 0.5,
        4: lambda risk: _maybe_edge_case(rng, 1 - risk, [1.0]),
        5: lambda risk: 0.4 + risk * 1e-12,
        6: lambda risk: math.nan,
    }
    rows = [(7, _patient_id(i), "test", 0, i / 20, START) for i in range(21)]
    rows += [(8, _patient_id(i), "val", 1, i / 9, START) for i in range(5)]
    for run_id, score_fn in score_fns.items():
        for _ in range(600 if run_id == 1 else 150):
            risk, patient_id = rng.random(), _patient_id(
                _maybe_edge_case(rng, rng.randint(0, 260), [3], 0.3)
            )
            split_name = rng.choice(["val", "test", "test", "Test"])
            scored_at = START + timedelta(rng.randint(0, 1))
            rows.append(
                (
                    run_id,
                    patient_id,
                    split_name,
                    _make_label(rng, risk * 0.55),
                    score_fn(risk),
                    scored_at,
                )
            )
    return rows + rows[::9]


def _make_fold_scores(rng):
    def make_candidate_rows(candidate_id, folds):
        risks = (rng.random() for _ in range(90))
        return [
            (
                candidate_id,
                rng.choice(folds),
                "P",
                _make_label(rng, r),
                _maybe_edge_case(rng, r, NOT_FINITE),
            )
            for r in risks
        ]

    base_rows = make_candidate_rows(1, [0, 1, 2])
    tied_rows = [(0, *row[1:]) for row in base_rows]
    return [
        *base_rows,
        *tied_rows,
        *make_candidate_rows(2, [0, 1, 2]),
        *make_candidate_rows(3, [0, 2]),
        (4, 0, "P", None, 0.5),
        (5, 1, "P", 0, 0.5),
    ]


def _make_run_log(rng):
    names = ["recall_at_precision_40"] * 3 + [
        "pr_auc",
        "roc_auc",
        "threshold_at_precision_40",
        "f1",
        "stage",
    ]
    names += ["model_name", "model_type", "cfg_name", "seed", "seed-2", "Seed"]
    values = [
        "0.5",
        "0.5",
        " 5e-1 ",
        "0",
        "-0",
        "0.75",
        "0.25",
        "nan",
        "",
        None,
        "deep",
    ]
    rows = [
        (5000, 9, 900, "tag", "stage", "crashed", START),
        (5001, 8, 901, "metric", names[0], "0.1", START),
    ]
    for entry_id in rng.sample(range(1500), 1500):
        entry_type = rng.choice(["metric", "metric", "param", "tag"])
        logged_at = START + timedelta(rng.randint(0, 2))
        run_key = rng.choice([1, 1, 1, 2, 3]), rng.randint(1, 45)
        rows += [
            (
                entry_id,
                *run_key,
                entry_type,
                rng.choice(names),
                rng.choice(values),
                logged_at,
            )
        ] * rng.choice([1, 1, 2])
    return rows


def _make_model_cards():
    def make_card(**overrides):
        return json.dumps(
            {"model_name": "plain", "precision_floor": 0.4, "threshold": 0.45}
            | overrides,
            indent=2,
        )

    cards = {
        1: make_card(created_at="2024-07-05T14:56:45+00:00"),
        2: make_card(model_name=12, threshold=" 5e-1 ", created_at=20240705),
        3: make_card(model_name=None, precision_floor="0"),
        4: make_card(threshold=True),
        5: make_card()[:-2],
        6: make_card(),
        7: None,
        8: '{"Threshold": 0.4, "inner": {"model_name": "x"}, "precision_floor": 0.4}',
        9: make_card() + " and more",
        10: make_card(threshold=None),
    }
    day_offsets = {1: 1, 2: 1, 3: 0}
    return [
        (model_id, START + timedelta(day_offsets.get(model_id, 5)), text)
        for model_id, text in cards.items()
    ]


def _make_model_rows(rng):
    """Generate model term and country lookup rows.

    Models 1 and 2 have many edge-case and invalid terms, 3 has only an invalid term, 6 has no terms,
    and 11 has no model card.
    """
    terms = [
        (model_id, "intercept", "", "", 0.0, 0.0, 1.0, 0.1)
        for model_id in (4, 5, 7, 8, 9, 10, 11)
    ]
    terms.append((3, "spline", "age", "", 0.0, 0.0, 1.0, 3.0))
    lookups = []
    for model_id in (1, 2):
        for name in NUMERIC_FEATURES[1:]:
            low, high = FORM_BOUNDS.get(name, (50, 170))
            scale = {"sleep_hours_per_day": 0.0, "bmi": math.nan}.get(
                name, (high - low) / 3
            )
            center = 7.0 if scale == 0 else (low + high) / 2
            terms.append(
                (
                    model_id,
                    "numeric",
                    name,
                    "",
                    center * 1.1,
                    center,
                    scale,
                    rng.gauss(0, 0.3),
                )
            )
        extra_terms = [
            ("intercept", "", ""),
            ("intercept", "", "again"),
            ("intercept", "age", ""),
        ]
        extra_terms += [("numeric", "age", "log"), ("numeric", "smoking", "")]
        extra_terms += [("country", "country", ""), ("country", "continent", "")]
        extra_terms += [
            ("product", "income", name)
            for name in ("income", "heart_rate", "bmi", "age", "systolic_bp", "sex")
        ]
        extra_terms += [
            ("product", "heart_rate", "income"),
            ("binary", "smoking", "again"),
            ("binary", "age", ""),
        ]
        extra_terms += [("binary", name, "") for name in BINARY_FEATURES[1:]]
        extra_terms += [
            ("category", "sex", "Male"),
            ("category", "sex", ""),
            ("category", "country", "Norland"),
        ]
        extra_terms += [
            ("category", "continent", "Africa"),
            ("category", "diet", "${a}\\"),
            ("category", "age", "1"),
        ]
        terms += [
            (model_id, *term, rng.random(), 0.0, 1.0, rng.gauss(0, 0.3))
            for term in extra_terms
        ]
        lookups += [
            (model_id, "Norland", rng.random()),
            (model_id, "Sudmark", math.nan),
            (model_id, "", 2.0),
        ]
    return terms, lookups
