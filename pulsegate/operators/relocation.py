"""Counterfactual screening results with all patients relocated to each listed country."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegate.fields import COUNTRY, GEOGRAPHIC_FEATURES, INPUT_COLUMNS
from pulsegate.operators.lookup import iter_chunks
from pulsegate.operators.scoring import SingleScorer
from pulsegate.operators.serving import screen_patients
from pulsegate.operators.shaping import with_expressions, aggregate_by, union_all
from pulsegate.session import ship_package

# Every patient is scored once per listed country; this caps the number of countries in a single pass.
COUNTRIES_PER_PASS = 10_000

_COUNTS = ("patient_count", "flagged", "newly_flagged", "no_longer_flagged")
_SCHEMA = ", ".join([f"{COUNTRY} STRING", "score_sum DOUBLE", *(f"{name} BIGINT" for name in _COUNTS)])


def relocation_effects(patients_df: DataFrame, countries_df: DataFrame, scorer: SingleScorer) -> DataFrame:
    """Compute the mean score and flag changes for each listed country as if every patient lived there.

    Geography is an additive term in the log odds, so patients and countries are each scored only
    once. Each task then substitutes every country's term in turn and emits only partial aggregates.
    """
    blank_records_df = with_expressions(countries_df, {name: "string(NULL)" for name in INPUT_COLUMNS if name not in GEOGRAPHIC_FEATURES})
    scored_countries_df = scorer.score(blank_records_df).select(COUNTRY, "geography_sum", "threshold")
    ship_package(patients_df.sparkSession)
    screened_df = screen_patients(patients_df, scorer).select("log_odds", "geography_sum", "is_high_risk")
    country_chunks = (list(map(tuple, chunk)) for chunk in iter_chunks(scored_countries_df, COUNTRIES_PER_PASS))
    partial_totals_df = union_all(screened_df.mapInArrow(partial(_aggregate_relocations, chunk), _SCHEMA) for chunk in country_chunks)
    zero_totals_df = countries_df.selectExpr(COUNTRY, "0D", *(f"0L AS {name}" for name in _COUNTS))
    totals_df = aggregate_by(
        partial_totals_df.union(zero_totals_df),
        [COUNTRY],
        **{name: f"sum({name})" for name in _COUNTS},
        mean_score="try_divide(sum(score_sum), sum(patient_count))",
    )
    return totals_df.select(COUNTRY, "patient_count", "mean_score", *_COUNTS[1:])


def _aggregate_relocations(places: list[tuple], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    score_sums, counts = np.zeros(len(places)), np.zeros((len(_COUNTS), len(places)), np.int64)
    for batch in batches:
        log_odds, original_geography, was_flagged = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for country_index, (_, target_geography, threshold) in enumerate(places):
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-(log_odds + (target_geography - original_geography))))
            now_flagged = scores >= threshold
            score_sums[country_index] += scores.sum()
            counts[:, country_index] += len(scores), *map(np.count_nonzero, (now_flagged, now_flagged & ~was_flagged, was_flagged & ~now_flagged))
    country_names = pa.array([country for country, _, _ in places], pa.string())
    yield pa.record_batch([country_names, score_sums, *counts], [COUNTRY, "score_sum", *_COUNTS])
