"""Test models against brute-force fits, simple baselines and synthetic data with known structure."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from cohortwatch import STANDARD_PROGRAMME, CourseTables
from cohortwatch.course import LIVE
from cohortwatch.jobs import common_sql, modelling
from cohortwatch.jobs.catalogue import JOBS
from cohortwatch.jobs.common import MID_COURSE
from cohortwatch.jobs.files_sql import EVENT_CSV_INGEST, ROSTER_CSV_INGEST
from cohortwatch.models import anomalies, outcomes, topics
from cohortwatch.models.crossfit import FOLD_EXPR, cross_fit
from cohortwatch.models.segments import weighted_k_means
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_logs,
    make_roster,
    rows,
    get_data_dir,
)

ITEMS = STANDARD_PROGRAMME.item_names()
EARLY_EVENTS_SQL = common_sql.events_before(common_sql.MID_COURSE)
ITEM_POINTS = np.repeat([4, 5], 10)


@pytest.fixture
def data_dir() -> str:
    return get_data_dir("sf0.01")


def build_completion_matrix(
    data_dir: str, events_sql: str = common_sql.EVENTS
) -> pd.DataFrame:
    cells = (
        connect_duckdb(data_dir)
        .sql(
            f"SELECT id, item_name, done FROM {common_sql.student_item_cells(events_sql)}"
        )
        .df()
    )
    return cells.pivot(index="id", columns="item_name", values="done")[ITEMS]


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("id").sort_index()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize("course", ["shared", "odd"])
def test_decay_fit_is_no_worse_than_grid_search(spark, data_dir, odd_course, course):
    course_dir = data_dir if course == "shared" else odd_course
    completed = build_completion_matrix(course_dir)
    answers = (
        connect_duckdb(course_dir)
        .sql("SELECT id, pregunta_3 FROM estudiantes")
        .df()
        .set_index("id")
        .pregunta_3
    )
    decay_factors = np.exp(-np.geomspace(0.1, 20, 60)[:, None] * np.arange(10) / 9)
    starts = np.linspace(0, 1, 51).reshape(-1, 1, 1, 1)
    ends = np.linspace(0, 1, 51).reshape(-1, 1, 1)
    curves = ends + (starts - ends) * decay_factors

    fits = rows(modelling.participation_decay_fit(spark, course_dir))
    assert len(fits) == 2 * answers[answers.between(1, 5).fillna(False)].nunique()
    for kind, answer, n_students, start, end, decay, error in fits:
        group = completed.loc[answers.index[answers.eq(answer).fillna(False)]].filter(
            like=kind
        )
        rates = group.mean().to_numpy()
        assert (
            n_students == len(group)
            and 0 <= start <= 1
            and 0 <= end <= 1
            and 0.1 <= decay <= 20
        )
        assert error == pytest.approx(
            rmse(rates - end - (start - end) * np.exp(-decay * np.arange(10) / 9)),
            abs=1e-9,
        )
        assert error <= np.sqrt(((curves - rates) ** 2).mean(axis=-1).min()) + 1e-6


def test_item_difficulties_maximise_joint_posterior(spark, data_dir):
    completed = build_completion_matrix(data_dir).to_numpy(float)
    actual = {
        name: (count, odds)
        for name, count, odds in rows(modelling.item_difficulty(spark, data_dir))
    }
    difficulty = np.log([actual[name][1] for name in ITEMS])
    ability = np.zeros(len(completed))
    for _ in range(300):
        residual = completed - 1 / (1 + np.exp(difficulty - ability[:, None]))
        ability += (residual.sum(axis=1) - ability) / 6
    assert [actual[name][0] for name in ITEMS] == completed.sum(axis=0).tolist()
    assert np.abs(residual.sum(axis=0) + difficulty).max() < 1e-7


def test_dropout_model_beats_event_count_baseline_and_scores_after_reload(
    spark, data_dir, tmp_path
):
    tables = CourseTables(spark, data_dir)
    result = outcomes.dropout_prediction(
        tables.roster(), tables.logs(), MID_COURSE, str(tmp_path)
    )
    actual = to_pandas_by_id(result.predictions)
    expected = connect_duckdb(data_dir).sql(
        f"""
        SELECT id, count(DISTINCT (kind, evento_id)) FILTER (timestamp < {common_sql.MID_COURSE}) AS n_events,
               max(timestamp) < {common_sql.MID_COURSE} AS dropped
        FROM {common_sql.EVENTS} JOIN estudiantes ON id = estudiante_id GROUP BY id HAVING n_events > 0 ORDER BY id"""
    )
    assert (
        list(actual[["n_events", "dropped"]].itertuples(name=None))
        == expected.fetchall()
    )
    assert (
        actual.risk.between(0, 1).all()
        and abs(actual.risk.mean() - actual.dropped.mean()) < 0.01
    )
    assert (
        auc(actual.dropped, actual.risk) > auc(actual.dropped, -actual.n_events) + 0.01
    )
    assert result.quality["auc"] == pytest.approx(
        auc(actual.dropped, actual.risk), abs=1e-3
    )

    rescored = to_pandas_by_id(
        outcomes.score_dropout_risk(
            tables.roster(), tables.logs(), MID_COURSE, f"{tmp_path}/model"
        )
    )
    assert (
        rescored.index.equals(actual.index) and rmse(rescored.risk - actual.risk) < 0.05
    )


def test_score_forecast_beats_baselines_and_scores_after_reload(
    spark, data_dir, tmp_path
):
    tables = CourseTables(spark, data_dir)
    result = outcomes.final_score_forecast(
        tables.roster(), tables.logs(), MID_COURSE, str(tmp_path)
    )
    actual = to_pandas_by_id(result.predictions)
    assert (
        actual.points_now.tolist()
        == (build_completion_matrix(data_dir, EARLY_EVENTS_SQL) @ ITEM_POINTS).tolist()
    )
    assert (
        actual.points_final.tolist()
        == (build_completion_matrix(data_dir) @ ITEM_POINTS).tolist()
    )
    assert actual.forecast.between(actual.points_now, 90).all()
    error = rmse(actual.forecast - actual.points_final)
    assert (
        error < rmse((2 * actual.points_now).clip(upper=90) - actual.points_final)
        and error < actual.points_final.std()
    )
    assert result.quality["rmse"] == pytest.approx(error)

    rescored = to_pandas_by_id(
        outcomes.score_final_points(
            tables.roster(), tables.logs(), MID_COURSE, f"{tmp_path}/model"
        )
    )
    assert (
        rescored.index.equals(actual.index)
        and rmse(rescored.forecast - actual.forecast) < 1
    )


def test_cross_fit_does_not_leak_own_label(spark, tmp_path):
    def predict_with_label(label: int) -> pd.Series:
        training_df = spark.range(40).selectExpr(
            "id", FOLD_EXPR, "DOUBLE(id) AS x", f"IF(id = 3, {label}, id) AS y"
        )
        return to_pandas_by_id(
            cross_fit(training_df, ["x"], "y", "gaussian", str(tmp_path / "model"))
        ).prediction

    baseline = predict_with_label(3)
    perturbed = predict_with_label(5000)
    assert (
        perturbed[3] == pytest.approx(baseline[3])
        and (perturbed - baseline).abs().max() > 10
    )


def test_recommendations_are_pending_items_and_match_popularity_hit_rate(
    spark, data_dir, tmp_path
):
    pending = ~build_completion_matrix(data_dir, EARLY_EVENTS_SQL)
    hits = build_completion_matrix(data_dir) & pending
    recommendations = rows(
        modelling.pending_item_recommendation(spark, data_dir, str(tmp_path))
    )
    expected_counts = pending.sum(axis=1).clip(upper=3)
    expected_ranks = [
        (student, rank)
        for student, count in expected_counts.items()
        for rank in range(1, count + 1)
    ]
    assert [row[:2] for row in recommendations] == expected_ranks
    assert len({(student, item) for student, _, item in recommendations}) == len(
        recommendations
    )
    assert all(pending.at[student, item] for student, _, item in recommendations)

    popular_items = sorted(ITEMS, key=lambda name: (-hits[name].sum(), name))
    baseline_mask = pending[popular_items] & (
        pending[popular_items].cumsum(axis=1) <= 3
    )
    hit_rate = np.mean([hits.at[student, item] for student, _, item in recommendations])
    assert (
        hit_rate
        >= (hits[popular_items] & baseline_mask).sum().sum() / baseline_mask.sum().sum()
        - 0.01
    )
    assert spark.read.parquet(
        f"{tmp_path}/recommendations/quality"
    ).first().hit_share == pytest.approx(hit_rate)


def test_segments_are_locally_optimal_and_beat_fixed_bins(spark, data_dir, tmp_path):
    actual = to_pandas_by_id(
        modelling.engagement_segments(spark, data_dir, str(tmp_path))
    )
    features = actual[["n_live", "n_recorded", "n_delivered"]]
    assert (
        features.sum(axis=1).tolist()
        == build_completion_matrix(data_dir).sum(axis=1).tolist()
    )

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(actual.segment).mean().to_numpy()
    nearest = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 4 and (nearest == actual.segment).all()
    assert compute_inertia(actual.segment) < compute_inertia(
        (features.sum(axis=1) // 5).clip(upper=3)
    )
    saved = np.array(rows(spark.read.parquet(f"{tmp_path}/segments")))
    assert (
        np.allclose(saved[:, 1:4], centroids)
        and saved[:, 4].tolist() == actual.groupby("segment").size().tolist()
    )


@pytest.mark.parametrize(("size", "used"), [(0, 0), (1, 1), (3, 3), (4, 4), (9, 4)])
def test_k_means_populates_as_many_clusters_as_possible(size, used):
    points = np.arange(3 * size).reshape(size, 3)
    assert (
        len(
            set(
                weighted_k_means(points, np.arange(1, size + 1), np.zeros(size, int), 4)
            )
        )
        == used
    )


INTAKE_OUTCOMES_SQL = f"""
    WITH lines AS (SELECT *, event_time < '2024-03-04' AS early FROM ({EVENT_CSV_INGEST}) WHERE accepted),
    firsts AS (
        SELECT estudiante_id AS id, early,
               if(kind = 'trabajo', 5, if(tipo_asistencia IN ('EN VIVO', 'GRABACIÓN'), 4, 0)) AS worth
        FROM lines WHERE item_num BETWEEN 1 AND 10
        QUALIFY row_number() OVER (PARTITION BY id, kind, item_num ORDER BY event_time NULLS LAST, archivo, linea) = 1
    )
    SELECT id, (SELECT coalesce(sum(worth), 0)::INT FROM firsts WHERE id = s.id AND early) AS points_now,
           (SELECT coalesce(sum(worth), 0)::INT FROM firsts WHERE id = s.id) AS points_final,
           (SELECT if(bool_or(early), bool_and(early), NULL) FROM lines WHERE estudiante_id = s.id) AS dropped
    FROM (SELECT DISTINCT id FROM ({ROSTER_CSV_INGEST}) WHERE id IS NOT NULL) s"""


def test_saved_models_are_no_worse_than_baselines_on_later_intake(spark, tmp_path):
    scored = (
        modelling.later_intake_scoring(spark, get_data_dir("sf0.1"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    started = scored.dropna()
    dropped = started.dropped.astype(bool)
    assert (
        started.risk.rank()[dropped].mean()
        >= (-started.points_now).rank()[dropped].mean()
    )
    baseline = (2 * scored.points_now).clip(upper=90)
    assert ((scored.forecast - scored.points_final) ** 2).sum() <= (
        (baseline - scored.points_final) ** 2
    ).sum()
    assert spark.read.parquet(
        f"{tmp_path}/later-intake/dropout-quality"
    ).first().n_students == len(started)


def test_later_intake_scoring_handles_edge_case_rows(spark, odd_course):
    scored_df = modelling.later_intake_scoring(spark, odd_course)
    assert_matches_sql(
        scored_df.drop("risk", "forecast"), INTAKE_OUTCOMES_SQL, odd_course
    )
    assert scored_df.where(
        "(risk IS NULL) <> (dropped IS NULL) OR forecast NOT BETWEEN points_now AND 90"
    ).isEmpty()


def test_topic_model_recovers_known_topics_from_full_text(spark):
    # Synthetic answers: a long shared prefix, with three topic words only at the very end.
    topic_words = [
        ["negocio", "ventas", "mercado", "clientela", "taller"],
        ["SEÑAL", "señal", "celular", "datos", "antena"],
        ["beca", "examen", "universidad", "tesis", "título"],
    ]
    rng = Random(2)
    answers = {
        n: "Porque la verdad quiero " * 200
        + " ".join(rng.sample(topic_words[n % 3], 3))
        for n in range(90)
    }
    roster = make_roster(
        spark, range(93), pregunta_2=answers | {90: None, 91: "", 92: "🙂"}
    )
    assigned = rows(topics.assign_topics(roster, 3).select("id", "topic"))
    assert [student for student, _ in assigned] == list(range(90))
    assert sorted(
        Counter((student % 3, topic) for student, topic in assigned).values()
    ) == [30, 30, 30]
    assert {topic for _, topic in assigned} == {1, 2, 3}


def test_topic_model_handles_large_vocabulary_and_dominant_topic(spark):
    # Synthetic answers from 3,600 random words. Half belong to the first topic and all of those share one word.
    rng = Random(3)
    topic_words = [
        ["".join(rng.choices("abcdefgh", k=9)) for _ in range(600)] for _ in range(6)
    ]
    labels = [n % 2 and 1 + n % 5 for n in range(9000)]
    answers = {
        n: " ".join(rng.sample(topic_words[label], 5)) + " curso" * (not label)
        for n, label in enumerate(labels)
    }
    assigned = rows(
        topics.assign_topics(
            make_roster(spark, range(9000), pregunta_2=answers), 6
        ).select("id", "topic")
    )
    assert len(assigned) == 9000
    assert (
        len({(labels[student], topic) for student, topic in assigned})
        == len({topic for _, topic in assigned})
        == 6
    )


def test_duplicated_answers_share_topic_with_similar_answers(spark, data_dir):
    roster = CourseTables(spark, data_dir).roster().select("id", "pregunta_2")
    duplicates_df = spark.range(-700, 0).selectExpr(
        "id", "'Pienso impulsar mi taller en el mercado.' AS pregunta_2"
    )
    assigned_df = topics.assign_topics(roster.unionByName(duplicates_df), 6)
    assert assigned_df.where("id < 0").count() == 700
    assert (
        assigned_df.where("id < 0 OR array_contains(words, 'negocio')")
        .select("topic")
        .distinct()
        .count()
        == 1
    )


def test_topics_cover_roster_and_differ_in_completion(spark, data_dir):
    summary = (
        modelling.answer_topics(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("topic")
        .sort_index()
    )
    assert summary.n_students.sum() == len(build_completion_matrix(data_dir))
    words = [
        word
        for top_words in summary.top_words.iloc[1:]
        for word in top_words.split(", ")
    ]
    assert len(words) == len(set(words)) == 6 * topics.WORDS_PER_TOPIC
    assert summary.score_gap.max() > 10 and summary.score_gap.min() < -10


def test_unusual_accounts_flags_only_injected_anomalies(spark):
    normal = [
        (f"o{student}", student, 1, LIVE, "02-05 10:00") for student in range(400)
    ]
    shared_login = [
        (f"s{hour}", 1000, 1, LIVE, f"02-06 {hour:02}:00") for hour in range(20)
    ]
    burst = [
        (f"b{item}", 1001, item, LIVE, f"04-01 10:00:{item:02}") for item in range(1, 9)
    ]
    too_early = [
        (f"e{item}", 1002, item, LIVE, f"02-05 {item + 10}:00") for item in range(6, 10)
    ]
    logs = make_logs(spark, normal + shared_login + burst + too_early + normal[:1] * 50)
    scored_df = anomalies.unusual_accounts(
        make_roster(spark, [*range(400), 1000, 1001]), logs
    )
    assert scored_df.count() == 403
    assert rows(
        scored_df.where("anomaly_score > 0").select(
            "estudiante_id", "on_roster", "reasons"
        )
    ) == [
        (1000, True, "shared_login"),
        (1001, True, "burst"),
        (1002, False, "implausible_timing"),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "dropout_prediction",
        "final_score_forecast",
        "engagement_segments",
        "pending_item_recommendation",
        "answer_topics",
        "unusual_accounts",
    ],
)
def test_models_handle_edge_case_and_empty_courses(
    spark, odd_course, empty_course, name
):
    actual = (
        JOBS[name](spark, odd_course)
        .drop("username", "mean_score", "score_gap")
        .toArrow()
        .to_pandas()
    )
    assert len(actual) > 0 and not actual.isna().any(axis=None)
    assert JOBS[name](spark, empty_course).isEmpty()
