"""Tests that ML models beat their baselines on held-out data, avoid data leakage and handle minimal training data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from castmart.plans.learning.inflation import score_inflation, top_streamers_uninflated
from castmart.plans.learning.recommendations import recommend_games
from castmart.plans.learning.return_forecast import forecast_returns
from castmart.plans.learning.segments import segment_streamers
from castmart.plans.learning.title_classifier import classify_titles
from castmart.plans.learning.viewer_forecast import forecast_next_viewers
from castmart.plans.measures import last_week_start
from castmart.sources.dataset import read_fact
from tests.builders import DAY, fact_row, frame, raw_row, write_dataset
from tests.support import assert_rows, assert_same_rows


@pytest.fixture(scope="module", params=["large_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def is_large(data_dir, large_data) -> bool:
    """Return whether the dataset is large enough to assert on model accuracy."""
    return data_dir == large_data


@pytest.fixture(scope="module")
def rows(data_dir) -> pd.DataFrame:
    """Return the fact table sorted by time, with a `day` column and a `held_out` flag for the last week."""
    fact_pdf = pd.read_parquet(f"{data_dir}/fact_history.parquet").sort_values(
        "snapshot_timestamp"
    )
    day = fact_pdf.snapshot_timestamp.dt.normalize()
    return fact_pdf.assign(day=day.dt.date, held_out=(day.max() - day).dt.days < 7)


def test_viewer_forecast_beats_last_value_baseline(spark, data_dir, rows, is_large):
    output = forecast_next_viewers(read_fact(spark, data_dir))
    result = output.rows.toPandas()
    eligible = rows[rows.stream_id.notna() & (rows.viewer_count >= 0)]
    eligible = eligible.assign(
        before=eligible.groupby("stream_id").viewer_count.shift()
    ).query("held_out and before >= 0")
    expected = eligible[["stream_id", "snapshot_timestamp", "before", "viewer_count"]]
    assert sorted(result.iloc[:, :4].values.tolist()) == sorted(
        expected.values.tolist()
    )
    assert (
        np.isfinite(result.predicted_viewers).all()
        and (result.predicted_viewers >= 0).all()
    )
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((np.log1p(forecast) - np.log1p(result.actual_viewers)) ** 2))
        for forecast in (result.predicted_viewers, result.previous_viewers)
    )
    assert output.metrics == pytest.approx(
        {"model_error": model_rmsle, "baseline_error": baseline_rmsle}
    )
    assert model_rmsle <= 0.95 * baseline_rmsle or not is_large


def test_viewer_forecast_does_not_leak_current_or_future_counts(spark, sample_data):
    fact_df = read_fact(spark, sample_data)
    cutoff = fact_df.where(
        F.col("snapshot_timestamp") >= last_week_start(fact_df)
    ).select("snapshot_timestamp")
    cutoff = cutoff.agg(F.percentile_approx("snapshot_timestamp", 0.5)).scalar()
    offset = F.when(F.col("snapshot_timestamp") >= cutoff, 1000).otherwise(0)
    original, perturbed = (
        forecast_next_viewers(df)
        .rows.where(F.col("snapshot_timestamp") <= cutoff)
        .drop("actual_viewers")
        for df in (
            fact_df,
            fact_df.withColumn("viewer_count", F.col("viewer_count") + offset),
        )
    )
    assert_same_rows(original.collect(), perturbed.collect())


def test_return_forecast_predicts_returning_streamers(spark, data_dir, rows, is_large):
    output = forecast_returns(read_fact(spark, data_dir))
    returning_users = set(rows[rows.held_out].user_id)
    history = rows[~rows.held_out].groupby("user_id").day.agg(["nunique", "max"])
    expected = [
        (*streamer, streamer[0] in returning_users) for streamer in history.itertuples()
    ]
    assert_rows(output.rows, "user_id active_days last_active_date returned", expected)
    result = output.rows.toPandas()
    positives, negatives = (
        result.return_probability[result.returned == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
    assert result.return_probability.between(0, 1).all()
    assert output.metrics["area_under_roc"] == pytest.approx(auc)
    assert auc >= 0.7 or not is_large


def test_return_forecast_does_not_leak_held_out_week(spark, sample_data):
    fact_df = read_fact(spark, sample_data)
    masked_user_id = F.when(
        F.col("snapshot_timestamp") < last_week_start(fact_df), F.col("user_id")
    )
    original, perturbed = (
        dict(
            forecast_returns(df).rows.select("user_id", "return_probability").collect()
        )
        for df in (fact_df, fact_df.withColumn("user_id", masked_user_id))
    )
    assert original == pytest.approx(perturbed)


def test_segments_form_five_compact_clusters(spark, data_dir, rows, is_large):
    output = segment_streamers(read_fact(spark, data_dir))
    result = output.rows.toPandas().set_index("user_id").sort_index()
    by_user = rows[rows.viewer_count >= 0].groupby("user_id")
    features = pd.concat(
        [
            by_user.viewer_count.mean(),
            by_user.day.nunique(),
            by_user.size() / by_user.day.nunique(),
        ],
        axis=1,
    )
    assert list(result.index) == list(features.index) and np.allclose(
        result.iloc[:, :3], features
    )
    assert {
        summary["segment"]: summary["streamers"]
        for summary in output.metrics["segments"]
    } == Counter(result.segment)
    if is_large:
        points = np.log(features.to_numpy() + [1, 0, 0])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[result.segment == segment].mean(axis=0) for segment in range(5)]
        )
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == result.segment
        ).mean() >= 0.95
        assert ((points - centroids[result.segment]) ** 2).sum() <= 0.55 * (
            points**2
        ).sum()


def test_recommendations_exclude_seen_games_and_beat_popularity_baseline(
    spark, data_dir, rows, is_large
):
    output = recommend_games(read_fact(spark, data_dir))
    eligible = rows[rows.game_id.fillna("") != ""]
    train, test = (
        eligible[eligible.held_out == flag]
        .groupby("user_id")
        .game_id.agg(set)
        .to_dict()
        for flag in (False, True)
    )
    streamer_counts = Counter(game for games in train.values() for game in games)
    games_by_popularity = sorted(
        streamer_counts, key=lambda game: (-streamer_counts[game], game)
    )
    recs_by_user = defaultdict(list)
    for row in sorted(output.rows.collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= train.keys()
    hits = []
    for user_id, games in train.items():
        popular = [
            game for game in games_by_popularity[: len(games) + 5] if game not in games
        ][:5]
        recommended = {row.game_id for row in recs_by_user[user_id]}
        scores = [row.score for row in recs_by_user[user_id]]
        assert [row.place for row in recs_by_user[user_id]] == list(
            range(1, len(popular) + 1)
        )
        assert len(streamer_counts.keys() & (recommended - games)) == len(
            popular
        ) and scores == sorted(scores, reverse=True)
        if new_games := test.get(user_id, set()) - games:
            hits.append([bool(new_games & recommended), bool(new_games & set(popular))])
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    expected = {
        "testable_streamers": len(hits),
        "model_hit_rate": model_hit_rate,
        "baseline_hit_rate": baseline_hit_rate,
    }
    assert output.metrics == pytest.approx(expected)
    assert model_hit_rate > baseline_hit_rate or not is_large


def test_title_classifier_doubles_majority_class_accuracy(
    spark, data_dir, rows, is_large
):
    output = classify_titles(read_fact(spark, data_dir))
    eligible = rows.dropna(subset=["stream_title", "game_id"])
    test = eligible[eligible.held_out]
    assert_rows(
        output.rows, "stream_title game_id", set(zip(test.stream_title, test.game_id))
    )
    result, train_labels = (
        output.rows.toPandas(),
        eligible[~eligible.held_out & (eligible.game_id != "")].game_id,
    )
    assert result.predicted_game_id.isin(train_labels).all()
    assert result.groupby("stream_title").predicted_game_id.nunique().max() == 1
    result = result[result.game_id != ""]
    accuracy, baseline = (
        (result.game_id == pred).mean()
        for pred in (result.predicted_game_id, train_labels.mode()[0])
    )
    assert output.metrics == pytest.approx(
        {"model_accuracy": accuracy, "baseline_accuracy": baseline}
    )
    assert accuracy >= 2 * baseline or not is_large


def test_models_fall_back_without_training_data(spark):
    fact_df = frame(spark, "fact_history", [fact_row("a", 0, 3), fact_row("a", 15, 8)])
    assert_rows(forecast_next_viewers(fact_df).rows, "predicted_viewers", [(3.0,)])
    assert_rows(classify_titles(fact_df).rows, "predicted_game_id", [(None,)])
    assert_rows(segment_streamers(fact_df).rows, "segment", [(0,)])
    assert (
        forecast_returns(fact_df).rows.collect()
        == recommend_games(fact_df).rows.collect()
        == []
    )


def test_models_handle_zero_variance_training_data(spark):
    constant_rows = [
        fact_row(name, day * DAY, 5, user=name)
        for name in "ab"
        for day in range(0, 28, 2)
    ]
    fact_df = frame(spark, "fact_history", constant_rows)
    assert {
        round(row.predicted_viewers, 6)
        for row in forecast_next_viewers(fact_df).rows.collect()
    } == {5}
    assert_rows(
        forecast_returns(fact_df).rows, "returned return_probability", [(True, 1.0)] * 2
    )
    assert_rows(segment_streamers(fact_df).rows, "segment", [(0,)] * 2)
    assert recommend_games(fact_df).rows.collect() == []


def test_only_viewer_plateaus_are_flagged_as_inflated(spark):
    # Synthetic curves: organic viewer counts ramp up and fluctuate, while inflated counts stay flat.
    rng = np.random.default_rng(1)
    steps = np.arange(24)
    ramp = 1 - 0.6 ** (steps + 1)
    raid = 1 + 8 * (steps >= 10) * 0.4 ** np.abs(steps - 10)
    curves = {"idle": [0] * 24, "brief": [900]}
    for i, level in enumerate(np.geomspace(2, 50_000, 100)):
        curves[f"real {i}"] = rng.poisson(level * ramp)
        curves[f"raided {i}"] = rng.poisson(level * ramp * raid)
    for level in (200, 1000, 20_000):
        curves[f"bought {level}"] = level + rng.integers(3, size=24)
        curves[f"bought later {level}"] = np.where(
            steps < 8, rng.poisson(20, 24), curves[f"bought {level}"]
        )
    fact_rows = [
        fact_row(name, 15 * step, int(count))
        for name in curves
        for step, count in enumerate(curves[name])
    ]
    expected = [(name, name.startswith("bought")) for name in curves]
    assert_rows(
        score_inflation(frame(spark, "fact_history", fact_rows)),
        "stream_id is_inflated",
        expected,
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_noisy_plateaus_are_flagged_as_inflated_but_raids_are_not(spark, seed):
    # Synthetic curves with random magnitudes, durations and decay rates.
    rng = np.random.default_rng(seed)
    steps = np.arange(48)
    curves = {}
    for i in range(100):
        level = 10 ** rng.uniform(1, 3)
        start = rng.integers(2, 10)
        duration = rng.integers(12, 30)
        spike_size = level * 10 ** rng.uniform(1.3, 2.7)
        elapsed = steps - start
        plateau = (
            spike_size
            * ((elapsed >= 0) & (elapsed < duration))
            * rng.uniform(0.95, 1.05, len(steps))
        )
        decay = spike_size * (elapsed >= 0) * rng.uniform(0.3, 0.97) ** np.abs(elapsed)
        for name, extra in {
            "bought": plateau,
            "raided": decay,
            "raided and cut": decay * (elapsed < duration),
        }.items():
            curves[f"{name} {i}"] = rng.poisson(level + extra)
    fact_rows = [
        fact_row(name, 15 * step, int(count))
        for name in curves
        for step, count in enumerate(curves[name])
    ]
    expected = [(name, name.startswith("bought")) for name in curves]
    assert_rows(
        score_inflation(frame(spark, "fact_history", fact_rows)),
        "stream_id is_inflated",
        expected,
    )


def test_broadcasts_with_viewer_counts_get_finite_scores_and_few_are_flagged(
    spark, data_dir, rows
):
    scores = (
        score_inflation(read_fact(spark, data_dir)).toPandas().set_index("stream_id")
    )
    assert (scores.steps + 1).to_dict() == rows[rows.viewer_count >= 0].groupby(
        "stream_id"
    ).size().to_dict()
    assert (
        np.isfinite(scores.inflation_score).all()
        and (scores.inflation_score >= 0).all()
    )
    assert scores.is_inflated.mean() < 0.02


def test_uninflated_ranking_excludes_inflated_broadcast_but_keeps_streamer(
    spark, tmp_path
):
    inflated_rows = [
        fact_row("bought", 15 * step, 5000, user="a") for step in range(20)
    ]
    organic_rows = [
        fact_row("small", DAY, 10, user="a"),
        fact_row(None, 0, 40, user="b"),
    ]
    users_row = raw_row(
        "users",
        0,
        {"id": "a", "display_name": "Ann"},
        {"id": "b", "display_name": "Bo"},
    )
    data_dir = write_dataset(
        tmp_path, fact_history=inflated_rows + organic_rows, raw_users=[users_row]
    )
    assert top_streamers_uninflated(spark, data_dir).collect() == [
        (1, "Bo", 40, 1),
        (2, "Ann", 10, 1),
    ]
