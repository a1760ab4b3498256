"""Test that the models beat simple baselines on holdout data, with no target leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pledgeline.functions.dates import timestamp_ntz_literal, parse_date
from pledgeline.models.effects import recruiter_agent_effects
from pledgeline.models.forecast import call_volume_forecast, forecast_daily_calls
from pledgeline.models.notes import drop_reason_classifier, note_themes
from pledgeline.models.probability import fit_until_converged
from pledgeline.models.risk import call_reach_model, dropout_risk_model
from pledgeline.models.segments import (
    PROFILE_FEATURES,
    assign_segments,
    recruiter_segments,
)
from pledgeline.models.solver import NotConvergedError
from pledgeline.plans.common_sql import REACHED_CODES, STOP_CODES
from pledgeline.plans.dialer_sql import LEADS_WITH_OUTCOMES
from pledgeline.plans.recruitment_sql import (
    RECRUITED_LEADS,
    RECRUITER_SCORECARD,
    TIDY_NOTE,
)
from pledgeline.plans.sync import report_sync
from pledgeline.sources.tables import Tables
from tests.support import assert_same_rows, frame, run_sql, tuples, write_tables

FIRST_SCORED_DAY = date(2024, 12, 24)
EARLIER, RECENT = "1-11-2024", "1-1-2025"

DROPOUT_LABELS_SQL = f"""
SELECT lead_pk, recruited_on >= DATE '{FIRST_SCORED_DAY}', recruiter,
       CASE WHEN reached = 'Ja' THEN CASE dropped WHEN 'Ja' THEN 1 WHEN 'Nee' THEN 0 END END
FROM ({LEADS_WITH_OUTCOMES}) WHERE recruited_on IS NOT NULL
"""

REACH_LABELS_SQL = f"""
SELECT call_pk, finished_at >= DATE '{FIRST_SCORED_DAY}', hour(finished_at),
       if(call_pk = last_call_pk AND last_result_code IN {REACHED_CODES}, 1, 0)
FROM calls JOIN leads USING (lead_pk) WHERE finished_at IS NOT NULL
"""

STOP_CODE_LABELS_SQL = f"""
SELECT lead_pk, recruited_on >= DATE '{FIRST_SCORED_DAY}', lower(note), last_result_code
FROM ({LEADS_WITH_OUTCOMES})
WHERE recruited_on IS NOT NULL AND last_result_code IN {STOP_CODES} AND {TIDY_NOTE} <> ''
"""


def compute_baseline(data_dir: str, sql: str, summarise) -> dict[int, tuple]:
    """Map each holdout key to its label and a baseline from its group's training labels."""
    rows = run_sql(data_dir, sql)
    training = [
        (group, label) for _, is_holdout, group, label in rows if not is_holdout
    ]
    by_group = defaultdict(list)
    for group, label in training:
        if label is not None:
            by_group[group].append(label)
    overall = summarise([label for labels in by_group.values() for label in labels])
    baselines = {
        group: summarise(labels)
        for group, labels in by_group.items()
        if group is not None
    }
    holdout = [row for row in rows if row[1]]
    return {
        key: (label, baselines.get(group, overall)) for key, _, group, label in holdout
    }


def commonest(codes: list[str]) -> str:
    return min(Counter(codes).items(), key=lambda item: (-item[1], item[0]))[0]


def area_under_roc(pairs) -> float:
    scores = pd.DataFrame(pairs, columns=["label", "score"]).dropna()
    positives = (scores.label == 1).sum()
    negatives = (scores.label == 0).sum()
    rank_sum = scores.score.rank()[scores.label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def brier_score(pairs) -> float:
    return fmean((label - probability) ** 2 for label, probability in pairs)


def accuracy(pairs) -> float:
    return fmean(actual == predicted for actual, predicted in pairs)


def collect_validated_scores(spark, job, data_dir: str, expected: dict) -> list[tuple]:
    """Collect a model's predictions and validate their keys, labels and probability range."""
    rows = tuples(job(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows], [(key, pair[0]) for key, pair in expected.items()]
    )
    assert all(0 <= row[-1] <= 1 for row in rows)
    return rows


def make_lead(lead_pk: int, recruited_on: str, code: str, **overrides) -> dict:
    base_fields = {
        "recruited_on_raw": recruited_on,
        "last_result_code": code,
        "sys_status": 2,
    }
    return {"lead_pk": lead_pk, **base_fields, **overrides}


def test_dropout_model_beats_recruiter_baseline_on_auc(spark, sample):
    expected = compute_baseline(sample, DROPOUT_LABELS_SQL, fmean)
    rows = collect_validated_scores(spark, dropout_risk_model, sample, expected)
    assert area_under_roc([row[1:] for row in rows]) > area_under_roc(expected.values())


def test_reach_model_beats_hourly_baseline_on_brier_score(spark, sample):
    expected = compute_baseline(sample, REACH_LABELS_SQL, fmean)
    rows = collect_validated_scores(spark, call_reach_model, sample, expected)
    assert brier_score(row[1:] for row in rows) < brier_score(expected.values())


def test_drop_reason_classifier_beats_note_lookup_on_accuracy(spark, sample):
    expected = compute_baseline(sample, STOP_CODE_LABELS_SQL, commonest)
    rows = collect_validated_scores(spark, drop_reason_classifier, sample, expected)
    assert accuracy(row[1:3] for row in rows) > accuracy(expected.values())


@pytest.mark.parametrize(
    ("job", "sql", "summarise"),
    [
        (dropout_risk_model, DROPOUT_LABELS_SQL, fmean),
        (drop_reason_classifier, STOP_CODE_LABELS_SQL, commonest),
    ],
    ids=["dropout", "stop code"],
)
def test_holdout_lead_labels_do_not_leak_into_predictions(
    spark, awkward, job, sql, summarise
):
    before = collect_validated_scores(
        spark, job, awkward, compute_baseline(awkward, sql, summarise)
    )
    tables = Tables.from_folder(spark, awkward)
    code = F.col("last_result_code")
    swapped_code = (
        F.when(code == "202", "208").when(code == "100", "200").otherwise(code)
    )
    is_holdout = parse_date("recruited_on_raw") >= F.lit(FIRST_SCORED_DAY)
    new_code = F.when(is_holdout, swapped_code).otherwise(code)
    leads_df = tables["leads"].withColumn("last_result_code", new_code)
    after = tuples(job(spark, tables.replacing(leads=leads_df)))
    assert [row[1] for row in after] != [row[1] for row in before]
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], abs=1e-9
    )


def test_holdout_call_labels_do_not_leak_into_predictions(spark, awkward):
    expected = compute_baseline(awkward, REACH_LABELS_SQL, fmean)
    before = collect_validated_scores(spark, call_reach_model, awkward, expected)
    tables = Tables.from_folder(spark, awkward)
    holdout_calls_df = (
        tables["calls"]
        .groupBy("lead_pk")
        .agg(
            F.min("finished_at").alias("first"),
            F.max_by("call_pk", "finished_at").alias("late"),
        )
        .where(F.col("first") >= timestamp_ntz_literal(FIRST_SCORED_DAY))
    )
    leads_df = tables["leads"].join(holdout_calls_df, "lead_pk", "left")
    leads_df = leads_df.withColumn("last_call_pk", F.coalesce("late", "last_call_pk"))
    after = tuples(call_reach_model(spark, tables.replacing(leads=leads_df)))
    assert [row[1] for row in after] != [row[1] for row in before]
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], abs=1e-9
    )


@pytest.mark.parametrize(("history", "risk"), [([], 0.5), (["202", "202"], 0.75)])
def test_predictions_with_empty_or_single_class_training_data(
    spark, tmp_path, history, risk
):
    leads = [
        make_lead(n, EARLIER, code, note="too dear") for n, code in enumerate(history)
    ]
    data_dir = write_tables(
        tmp_path, {"leads": [*leads, make_lead(9, RECENT, "204", note="moved")]}
    )
    assert tuples(dropout_risk_model(spark, data_dir)) == [(9, 1, risk)]
    expected_prediction = ("202", 1.0) if history else (None, None)
    assert tuples(drop_reason_classifier(spark, data_dir)) == [
        (9, "204", *expected_prediction)
    ]


def test_model_fits_after_report_sync_in_same_session(spark, awkward):
    report_sync(spark, awkward)
    assert dropout_risk_model(spark, awkward).collect()


def test_drop_reason_classifier_ignores_note_case_and_padding(spark, tmp_path):
    training = [
        make_lead(1, EARLIER, "204", note="too dear"),
        make_lead(2, EARLIER, "207", note="moved"),
    ]
    notes = ["too dear", "  TOO Dear ", "!"]
    holdout = [
        make_lead(10 + n, RECENT, "202", note=note) for n, note in enumerate(notes)
    ]
    data_dir = write_tables(tmp_path, {"leads": training + holdout})
    plain, mixed_case, punctuation_only = tuples(
        drop_reason_classifier(spark, data_dir)
    )
    assert plain[2:] == mixed_case[2:] and plain[2] == "204"
    assert punctuation_only[2] in ("204", "207")


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_effects_match_dense_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
    SELECT recruiter, CAST(agent_pk AS VARCHAR), if(dropped = 'Ja', 1, 0)
    FROM ({RECRUITED_LEADS}) JOIN calls ON call_pk = last_call_pk
    WHERE decided AND agent_pk IS NOT NULL
    """
    leads = pd.DataFrame(run_sql(data_dir, sql), columns=["recruiter", "agent", "y"])
    design = pd.get_dummies(leads[["recruiter", "agent"]], prefix_sep=":", dtype=float)
    x, mean = design.to_numpy(), leads.y.mean()
    effects = np.linalg.solve(x.T @ x + 20 * np.eye(x.shape[1]), x.T @ (leads.y - mean))

    result = recruiter_agent_effects(spark, data_dir).collect()
    rows = {f"{row.person_role}:{row.person}": row for row in result}
    assert {
        name: row.lead_count for name, row in rows.items()
    } == design.sum().to_dict()
    assert {name: row.adjusted_rate for name, row in rows.items()} == pytest.approx(
        dict(zip(design.columns, mean + effects)), abs=1e-10
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_are_compact_and_ordered_by_dropout_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
    SELECT recruiter, reached_count / lead_count, dropped_count / lead_count,
           coalesce(median_amount, 0)
    FROM ({RECRUITER_SCORECARD}) WHERE lead_count >= 20
    """
    rows = tuples(recruiter_segments(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], run_sql(data_dir, sql))

    result = pd.DataFrame(rows, columns=["recruiter", *PROFILE_FEATURES, "segment"])
    features = result[list(PROFILE_FEATURES)]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(result.segment).mean()
    assert list(centroids.index) == list(range(1, min(len(rows), 4) + 1))
    assert centroids.dropped_share.is_monotonic_increasing
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), result.segment - 1]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_distances.sum() <= 0.6 * (scaled.to_numpy() ** 2).sum()


def test_identical_recruiter_profiles_form_one_segment(spark, tmp_path):
    leads = [make_lead(n, RECENT, "100", recruiter="ab"[n % 2]) for n in range(40)]
    rows = tuples(recruiter_segments(spark, write_tables(tmp_path, {"leads": leads})))
    assert rows == [("a", 1.0, 0.0, 0.0, 1), ("b", 1.0, 0.0, 0.0, 1)]


def test_forecast_is_no_worse_than_four_week_weekday_mean(spark, sample):
    sql = "SELECT project_pk, CAST(finished_at AS DATE), count(*) FROM calls GROUP BY 1, 2"
    counts = Counter(
        {row[:2]: row[2] for row in run_sql(sample, sql) if None not in row}
    )
    first_day = date(2025, 1, 6)
    rows = tuples(call_volume_forecast(spark, sample))
    queues = {queue for queue, day in counts if day < first_day}
    days = [first_day + timedelta(days=n) for n in range(14)]
    actuals = [(queue, day, counts[queue, day]) for queue in queues for day in days]
    assert_same_rows([row[:3] for row in rows], actuals)

    def predict_baseline(queue: int, day: date) -> float:
        same_weekday = first_day + timedelta(days=day.weekday())
        return fmean(
            counts[queue, same_weekday - timedelta(weeks=n)] for n in range(1, 5)
        )

    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert error <= sum(
        abs(actual - predict_baseline(queue, day)) for queue, day, actual, _ in rows
    )


def test_forecast_ignores_calls_in_forecast_horizon(spark, awkward):
    tables = Tables.from_folder(spark, awkward)
    history_df = tables["calls"].where(
        F.col("finished_at") < timestamp_ntz_literal(datetime(2025, 1, 6))
    )
    from_all_calls, from_history = (
        tuples(call_volume_forecast(spark, source).drop("actual_calls"))
        for source in (tables, tables.replacing(calls=history_df))
    )
    assert from_all_calls == from_history and len(from_all_calls) == 28
    assert all(0 <= forecast < float("inf") for _, _, forecast in from_all_calls)


def test_forecast_includes_old_calls_with_decayed_weight(spark):
    def forecast_monday(oldest_week_calls: int) -> float:
        weeks = [*range(1, 9)] * 100 + [9] * oldest_week_calls
        rows = [(1, datetime(2025, 1, 6) - timedelta(weeks=week)) for week in weeks]
        calls_df = frame(spark, "project_pk bigint, finished_at timestamp_ntz", rows)
        return (
            forecast_daily_calls(calls_df, date(2025, 1, 6), 1).first().forecast_calls
        )

    assert forecast_monday(100) == pytest.approx(100)
    # The nine weeks have weights 256, 128, ..., 1, from newest to oldest.
    assert forecast_monday(1_000) == pytest.approx(100 + 900 / 511)


def test_fit_raises_when_iteration_limit_is_reached(spark):
    df = frame(spark, "x double, label double", [(n, n % 3 and 1.0) for n in range(30)])
    training_df = df.withColumn(
        "features", array_to_vector(F.array("x", F.col("x") % 3))
    )
    estimator = LogisticRegression(regParam=0.01)
    assert 2 < fit_until_converged(estimator, training_df).summary.totalIterations < 100
    with pytest.raises(NotConvergedError):
        fit_until_converged(estimator, training_df, max_steps=2)


def test_high_within_segment_variance_is_logged(spark, caplog, monkeypatch):
    monkeypatch.setattr("pledgeline.models.segments._MAX_STARTS", 2)
    cube_corners_df = frame(
        spark,
        " double, ".join(PROFILE_FEATURES) + " double",
        product((0.0, 1.0), repeat=3),
    )
    assert assign_segments(cube_corners_df, segments=2).count() == 8
    assert "of the spread" in caplog.text


def test_themes_group_similar_notes_and_exclude_those_redundant_with_result_code(
    spark, tmp_path
):
    # These notes are synthetic test data.
    notes = [
        *[
            ("Ann", code, "The recruiter was rude")
            for code in ("100", "202", "204") * 2
        ],
        ("ann ", "100", "Fine, but the recruiter was so rude!"),
        ("Bob", None, "Donor says: RECRUITER  RUDE."),
        *[("Bob", "203", "wrong number")] * 6,
        ("Bob", "100", "has a parrot"),
        ("Bob", "100", None),
        (None, "100", " \t"),
    ]
    leads = [
        make_lead(n, RECENT, code, recruiter=recruiter, note=note)
        for n, (recruiter, code, note) in enumerate(notes)
    ]
    rows = note_themes(spark, write_tables(tmp_path, {"leads": leads})).collect()
    month, overall = date(2025, 1, 1), 8 / 15
    assert_same_rows(
        rows,
        [
            (
                "the recruiter was rude",
                "ann",
                month,
                7,
                7,
                1.0,
                1 / overall,
                "100",
                3 / 8,
            ),
            (
                "the recruiter was rude",
                "bob",
                month,
                1,
                8,
                1 / 8,
                1 / 8 / overall,
                "100",
                3 / 8,
            ),
        ],
    )


def count_leads_per_theme(spark, data_dir, *notes: str) -> dict[str, int]:
    """Create ten leads per note, with distinct result codes, and return lead counts by theme."""
    leads = [
        make_lead(n, RECENT, str(n), note=note) for n, note in enumerate(notes * 10)
    ]
    themes_df = note_themes(spark, write_tables(data_dir, {"leads": leads}))
    return dict(themes_df.select("theme", "lead_count").collect())


def test_notes_with_common_suffix_form_separate_themes(spark, tmp_path):
    # These notes are synthetic test data.
    rude = "recruiter was very rude at the door so donor already asked twice"
    stolen = "bank card got stolen during holiday so the donor already asked twice"
    assert count_leads_per_theme(spark, tmp_path / "short", rude, stolen) == {
        rude: 10,
        stolen: 10,
    }
    longer = (f"{rude} today", f"{stolen} today")
    assert count_leads_per_theme(spark, tmp_path / "long", *longer) == dict.fromkeys(
        longer, 10
    )


def test_theme_shares_are_consistent_on_edge_case_notes(spark, awkward):
    rows = note_themes(spark, awkward).collect()
    assert rows and len({row[:3] for row in rows}) == len(rows)
    assert all(0 < row.lead_count <= row.noted_leads for row in rows)
    assert any(row.recruiter is None for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        dropout_risk_model,
        call_reach_model,
        drop_reason_classifier,
        recruiter_agent_effects,
        recruiter_segments,
        call_volume_forecast,
        note_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
