"""Test jobs against hand-calculated results on small tables. All patients, payloads and models are synthetic."""

import json
import math
import re
from datetime import date, datetime

import numpy as np
import pytest

from pulsegate.fields import INPUT_COLUMNS
from pulsegate.jobs import JOBS
from pulsegate.operators.curves import filter_valid_scores
from pulsegate.plans import evaluation, serving
from pulsegate.sources.tables import read_table
from tests import made_up
from tests.running import run_in_parallel

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 9) for month in (1, 2, 3))
BELOW = "BELOW THRESHOLD"
SCREENING = "SCREENING RANGE"
ABOVE = "ABOVE THRESHOLD"
LOG_3 = math.log(3)


def make_record(**overrides):
    return dict.fromkeys(INPUT_COLUMNS) | overrides


def make_model_card(threshold):
    return json.dumps(
        {"model_name": "m", "precision_floor": 0.6, "threshold": threshold}
    )


# Model 1 triples the odds for each ten years above 50: ages 40, 50, 60 and 70 score 0.25, 0.5, 0.75 and 0.9.
# Model 2 (current) starts at 1:1 odds and triples them for smoking and again for living in Europe.
INPUT_TABLES = {
    "model_cards": [
        (1, JANUARY, make_model_card(0.48)),
        (2, FEBRUARY, make_model_card(0.8)),
    ],
    "model_terms": [
        (1, "numeric", "age", "", 50.0, 50.0, 10.0, LOG_3),
        (2, "binary", "smoking", "", 1.0, 0.0, 1.0, LOG_3),
        (2, "category", "continent", "Europe", 0.0, 0.0, 1.0, LOG_3),
    ],
    "model_countries": [],
    "countries": [("Norland", "Europe", "North"), ("Sudmark", "Africa", "South")],
    "patients": [
        ("A", *make_record(age=1, smoking=1, continent="Europe").values(), 1),
        ("B", *make_record(age=121, smoking=0, continent="Europe").values(), 0),
        ("C", *make_record(age=math.nan, smoking=0).values(), 1),
        ("D", *make_record(age=0, smoking=1).values(), None),
    ],
    "submissions": [
        *[(1, 1, JANUARY, JANUARY, json.dumps(make_record(age=70, smoking="no")))] * 2,
        (
            2,
            1,
            JANUARY,
            MARCH,
            json.dumps(make_record(age="?", smoking=1, continent="Europe")),
        ),
        (3, 1, JANUARY, JANUARY, json.dumps(make_record(age=60))),
        (4, 1, FEBRUARY, MARCH, json.dumps(make_record(age=40))),
        (5, 1, JANUARY, JANUARY, '{"age": 70}'),
        (6, 9, JANUARY, JANUARY, json.dumps(make_record())),
    ],
    "outcomes": [
        *[(1, 1, 0, JANUARY), (2, 1, 1, FEBRUARY), (3, 1, 7, MARCH)],
        *[(4, 2, 1, MARCH), (5, 2, 0, MARCH), (6, 4, 1, MARCH)],
    ],
    "run_scores": [
        *[
            (1, "A", "val", 1, 0.9, JANUARY),
            (2, "A", "test", 1, 0.9, JANUARY),
            (2, "A", "val", 1, 0.1, MARCH),
        ]
        * 2,
        *[
            (1, "B", "val", 0, 0.1, JANUARY),
            (2, "B", "val", 1, 0.2, JANUARY),
            (2, "B", "val", 1, 0.7, JANUARY),
        ],
        *[
            (1, "C", "val", 0, 0.380669721, MARCH),
            (2, "C", "val", 0, 1.0, MARCH),
            (3, "C", "val", 0, math.nan, MARCH),
        ],
        (3, "D", "val", 1, 0.5, MARCH),
    ],
    "fold_scores": [
        *(
            (candidate_id, 0, *row)
            for candidate_id in (1, 2)
            for row in [("A", 1, 0.9), ("B", 0, 0.1)]
        ),
        *(
            (candidate_id, 1, *row)
            for candidate_id in (1, 2)
            for row in [("C", 1, 0.2), ("D", 0, 0.8)]
        ),
        *[
            (3, 0, "A", 1, 0.5),
            (3, 0, "B", 0, 0.5),
            (3, 1, "C", 1, 0.5),
            (3, 1, "D", 0, 0.5),
            (4, 0, "A", 1, 0.9),
        ],
    ],
    "run_log": [
        (1, 1, 10, "metric", "recall_at_precision_40", "0.9", JANUARY),
        (2, 1, 10, "metric", "recall_at_precision_40", "0.5", MARCH),
        (3, 1, 11, "metric", "recall_at_precision_40", "0.5", JANUARY),
        (4, 1, 11, "metric", "pr_auc", "0.1", JANUARY),
        (5, 1, 11, "param", "seed", "42", JANUARY),
        (6, 1, 11, "param", "Depth", "3", JANUARY),
        (7, 1, 11, "param", "note", None, JANUARY),
        (8, 1, 12, "metric", "recall_at_precision_40", "nan", JANUARY),
        (9, 2, 20, "tag", "stage", "crashed", JANUARY),
    ],
}
UNCHANGED = (3, 0, 0, 0, 1, 0.5, 0.5, 1)
EXPECTED = {
    "model_swap_impact": [
        (1, ABOVE, BELOW, 2, 2, 0.825, 0.625),
        (1, BELOW, BELOW, 2, 1, 0.25, 0.75),
        (1, SCREENING, ABOVE, 2, 1, 0.5, 0.9),
    ],
    "country_shift_impact": [
        ("Norland", 4, 0.825, 2, 1, 0),
        ("Sudmark", 4, 0.625, 0, 0, 1),
    ],
    "served_precision_audit": [
        (1, date(2025, 1, 1), 3, 3, 1, 1, 1, 0, 0, 0.5, 1, False),
        (1, date(2025, 2, 1), 1, 0, 0, 0, 0, 1, 0, 0, 0, False),
    ],
    "serving_input_skew": [(1, "age", 4, 1, 0.5, math.sqrt(1.25))],
    "input_ablation": sorted(
        (name, *metrics)
        for name, metrics in (
            dict.fromkeys(["none", *INPUT_COLUMNS], UNCHANGED)
            | {
                "smoking": (3, 0.4 / 3, 1, 0, 0.5, 0.5, 0.25, 1),
                "continent": (3, 0.4 / 3, 0, 1, 0, 0, 0.75, 1),
            }
        ).items()
    ),
    "run_flag_agreement": [(1, 2, 3, 1, 1, 1, 0, 1, 0)],
    "rank_search_candidates": [
        (1, 2, 0.75, 0.5, 1, 1, True),
        (2, 2, 0.75, 0.5, 1, 1, False),
        (3, 2, 0.5, 0.5, 0.5, 3, False),
        (4, 1, None, 1, 1, 4, False),
    ],
    "best_logged_runs": [(1, 11, 2, 0.5, None, 0.1, 0.5, ["Depth=3", "seed=42"])],
    "range_violations": [
        ("age", 1, 120, 1, 1, 1, 1),
        ("bmi", 10, 60, 4, 0, 0, 0),
        ("cholesterol", 50, 600, 4, 0, 0, 0),
        ("exercise_hours_per_week", 0, 40, 4, 0, 0, 0),
        ("heart_rate", 20, 220, 4, 0, 0, 0),
        ("income", 0, 1_000_000, 4, 0, 0, 0),
        ("physical_activity_days_per_week", 0, 7, 4, 0, 0, 0),
        ("sedentary_hours_per_day", 0, 24, 4, 0, 0, 0),
        ("sleep_hours_per_day", 0, 24, 4, 0, 0, 0),
        ("stress_level", 1, 10, 4, 0, 0, 0),
        ("triglycerides", 10, 1500, 4, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("by_hand"), **INPUT_TABLES)
    return run_in_parallel(
        request, lambda name: sorted(JOBS[name](spark, data_dir).collect())
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    for row, expected in zip(results[name].result(), EXPECTED[name], strict=True):
        assert [
            pytest.approx(value) if isinstance(value, float) else value for value in row
        ] == list(expected)


@pytest.mark.parametrize(
    ("job", "large_keys", "shuffles"),
    [
        (serving.backtest_saved_models, "score|_range", 2),
        (evaluation.run_flag_agreement, "patient_id", 1),
    ],
)
def test_plan_has_no_redundant_score_shuffles(
    spark, sample_tables, configure, capsys, job, large_keys, shuffles
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", str(2**62))
    job(spark, sample_tables).explain()
    plan = re.sub(r"#\d+L?|\[plan_id.*", "", capsys.readouterr().out)
    exchanges = re.findall(r"- Exchange hashpartitioning\((.*)", plan)
    assert len({keys for keys in exchanges if re.search(large_keys, keys)}) == shuffles
