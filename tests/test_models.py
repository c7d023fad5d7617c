"""Tests for model training, persistence and evaluation on held-out readings."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitmetry.functions.clock import timestamp_literal
from pitmetry.jobs import prediction as job
from pitmetry.ml import detector, fault_kinds, forecast
from pitmetry.ml.forest import ForestConfig, score
from pitmetry.ml.tuning import tune_max_depth
from pitmetry.plans import prediction, streams
from pitmetry.plans.prediction import SPLIT_TIME
from pitmetry.plans.sql import get_statement
from pitmetry.schemas import MACHINES, MEASURES, MESSAGES, READINGS
from pitmetry.session import cached
from pitmetry.sources.models import load_model
from pitmetry.sources.store import MissingTableError, Store
from tests.builders import make_df, make_reading, collect_sorted
from tests.comparison import assert_same_rows, run_sql


def area_under_roc(scores_pdf: pd.DataFrame) -> float:
    is_fault = scores_pdf["target"] == 1
    u_statistic = (
        scores_pdf["probability"].rank()[is_fault].sum()
        - is_fault.sum() * (is_fault.sum() + 1) / 2
    )
    return u_statistic / (is_fault.sum() * (~is_fault).sum())


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture
def sample_store(spark, sample, tmp_path):
    return Store(spark, tmp_path, sample)


def test_training_set_includes_every_reading(spark, awkward_dir):
    features_sql = ", ".join(
        f"coalesce({name}, 0)::DOUBLE AS {name}" for name in detector.DETECTOR.features
    )
    expected_sql = f"""
        SELECT id, {features_sql}, (alert_label IS DISTINCT FROM 'Normal')::DOUBLE AS label
        FROM sensor_data LEFT JOIN machines USING (machine_id)
    """
    assert_same_rows(
        prediction.detector_training_set(spark, awkward_dir).drop("split"),
        run_sql(awkward_dir, expected_sql),
    )


def test_train_split_ratio_holds_per_label_and_day(spark, sample_dir):
    deviations = run_sql(
        sample_dir,
        """
        SELECT abs(avg((split = 'train')::INT) - 0.8) * sqrt(count(*)) AS deviation
        FROM result JOIN sensor_data USING (id)
        GROUP BY GROUPING SETS ((), (label), (alert_label), (timestamp::DATE))
        """,
        result=prediction.detector_training_set(spark, sample_dir),
    )
    assert max(deviations["deviation"].to_pylist()) <= 2


def test_training_is_independent_of_partitioning_and_row_order(awkward):
    features_df = detector.with_train_test_split(
        detector.build_detector_features(awkward.read(READINGS), awkward.read(MACHINES))
    )
    repartitioned_df = features_df.repartition(5).sortWithinPartitions(
        F.desc("oil_temp_c")
    )
    expected_df, actual_df = (
        score(detector.train_detector(df), features_df)
        for df in (features_df, repartitioned_df)
    )
    assert collect_sorted(
        expected_df, "id", "held_out", "probability"
    ) == collect_sorted(actual_df, "id", "held_out", "probability")


def test_prediction_job_beats_always_normal_baseline(sample_store, sample_dir):
    assert job.refresh_predictions(sample_store, sample_store)

    report = sample_store.read(job.DETECTOR_ACCURACY).first()
    totals_sql = "SELECT count(*) a, count(*) FILTER (alert_label IS DISTINCT FROM 'Normal') b FROM sensor_data"
    totals = run_sql(sample_dir, totals_sql)
    assert totals.to_pylist() == [{"a": report.total_rows, "b": report.total_faults}]
    assert (
        report.test_rows
        == report.true_pos + report.false_pos + report.true_neg + report.false_neg
    )
    assert 0.18 < report.test_rows / report.total_rows < 0.22
    assert report.true_pos > 2 * report.false_pos
    assert float(report.accuracy_text.rstrip("%")) == pytest.approx(
        100 * report.accuracy, abs=0.005
    )

    alerts_df = sample_store.read(job.PREDICTIVE_ALERTS)
    latest_readings_sql = """
        SELECT id, machine_id, timestamp, alert_label AS actual_label
        FROM sensor_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 500
    """
    assert_same_rows(
        alerts_df.drop("predicted_anomaly_flag"),
        run_sql(sample_dir, latest_readings_sql),
    )
    top_machines_sql = """
        SELECT machine_id, count(*) AS num_predictions, sum(predicted_anomaly_flag)::BIGINT AS anomalies_predites,
            (row_number() OVER (ORDER BY anomalies_predites DESC, machine_id NULLS LAST))::INT AS rank_no
        FROM alerts GROUP BY machine_id QUALIFY rank_no <= 10
    """
    assert_same_rows(
        detector.top_predicted_machines(alerts_df),
        run_sql(sample_dir, top_machines_sql, alerts=alerts_df),
    )


def test_refresh_preserves_predictions_on_insufficient_or_missing_input(
    spark, store, tmp_path
):
    store.replace(
        READINGS,
        make_df(spark, READINGS, [make_reading(key, key) for key in range(100)]),
    )
    assert job.refresh_predictions(store, store)

    store.replace(
        READINGS,
        make_df(spark, READINGS, [make_reading(key, key) for key in range(1000, 1099)]),
    )
    assert not job.refresh_predictions(store, store)
    with pytest.raises(MissingTableError):
        job.refresh_predictions(Store(spark, tmp_path / "nowhere"), store)
    stored_predictions = collect_sorted(
        store.read(job.PREDICTIVE_ALERTS), "id", "predicted_anomaly_flag"
    )
    assert stored_predictions == [(key, 0) for key in range(100)]


def test_saved_detector_scores_match_retrained_detector(sample_store):
    assert job.score_history(sample_store)
    scores_df = sample_store.read(job.FAULT_SCORES)
    scores_pdf = to_pandas(scores_df)
    assert area_under_roc(scores_pdf[scores_pdf["held_out"]]) >= 0.7
    assert ((scores_pdf["probability"] > 0.5) == (scores_pdf["prediction"] == 1)).all()

    features_df = detector.with_train_test_split(
        detector.build_detector_features(
            sample_store.read(READINGS), sample_store.read(MACHINES)
        )
    )
    expected_df = score(detector.train_detector(features_df), features_df)
    assert_same_rows(
        scores_df.select("id", "probability"), expected_df.select("id", "probability")
    )


def test_detector_scores_vibration_faults_higher_with_few_false_positives(
    spark, sample_dir
):
    recall_df = prediction.detector_recall_by_fault(spark, sample_dir)
    counts_sql = (
        "SELECT alert_label, count(*) AS readings FROM sensor_data GROUP BY ALL"
    )
    assert_same_rows(
        recall_df.select("alert_label", "readings"), run_sql(sample_dir, counts_sql)
    )
    recall_by_label = {row.alert_label: row for row in recall_df.collect()}
    assert recall_by_label["Normal"].flagged_share < 0.03
    assert (
        recall_by_label["Balourd Rotor"].mean_probability
        >= 3 * recall_by_label["Normal"].mean_probability
    )


def test_wide_detector_meets_auc_threshold_on_temporal_holdout(
    sample_store, sample_dir
):
    assert job.train_wide_detector(sample_store, SPLIT_TIME)
    scores_df = sample_store.read(job.WIDE_SCORES)
    holdout_sql = """
        SELECT id, (alert_label IS DISTINCT FROM 'Normal')::DOUBLE AS target
        FROM sensor_data WHERE timestamp >= '2025-04-04'
    """
    assert_same_rows(scores_df.select("id", "target"), run_sql(sample_dir, holdout_sql))
    assert area_under_roc(to_pandas(scores_df)) >= 0.85
    assert load_model(sample_store, "wide_detector") is not None


def test_vibration_features_have_higher_importance_than_uninformative_features(
    spark, sample_dir
):
    ranking_pdf = to_pandas(
        prediction.feature_importance(spark, sample_dir)
    ).sort_values("rank_no")
    assert ranking_pdf["rank_no"].tolist() == list(range(1, 20))
    assert ranking_pdf["importance"].is_monotonic_decreasing
    importances = ranking_pdf.set_index("feature")["importance"]
    assert importances.sum() == pytest.approx(1)
    uninformative_features = ["idle_time_pct", "cycle_speed_s", "ambient_temp"]
    assert (
        importances[["vibration_rms_mm_s", "vibration_accel_g"]].sum()
        > importances[uninformative_features].sum()
    )


def test_cross_validation_groups_folds_by_machine_and_saves_best_model(
    sample_store, sample_dir
):
    assert job.tune_detector(sample_store)
    trials_df = sample_store.read(job.DEPTH_TRIALS)
    folds_sql = """
        SELECT fold, count(*) AS test_rows, (sum(count(*)) OVER () - count(*))::BIGINT AS train_rows,
            count(*) FILTER (alert_label IS DISTINCT FROM 'Normal') AS test_faults
        FROM (
            SELECT *, ((dense_rank() OVER (ORDER BY machine_id) - 1) % 3)::INT AS fold
            FROM sensor_data WHERE machine_id IS NOT NULL
        )
        GROUP BY fold
    """
    assert_same_rows(
        trials_df.drop("max_depth", "auc", "chosen").distinct(),
        run_sql(sample_dir, folds_sql),
    )
    trials_pdf = to_pandas(trials_df)
    mean_auc_by_depth = trials_pdf.groupby("max_depth")["auc"].mean()
    assert (
        trials_pdf[trials_pdf["chosen"]]["max_depth"].tolist()
        == [mean_auc_by_depth.idxmax()] * 3
    )
    assert mean_auc_by_depth.max() >= 0.7
    assert (
        load_model(sample_store, "tuned_detector").stages[-1].getMaxDepth()
        == mean_auc_by_depth.idxmax()
    )


def test_cross_validation_fits_once_per_fold_and_matches_per_depth_fits(
    sample, monkeypatch
):
    original_grow = ForestConfig.grow
    training_dfs = []

    def spy_grow(config, examples_df):
        training_dfs.append(examples_df)
        return original_grow(config, examples_df)

    monkeypatch.setattr(ForestConfig, "grow", spy_grow)
    trials_df = tune_max_depth(sample.read(READINGS), sample.read(MACHINES)).trials
    assert len(training_dfs) == 3 + 1

    with cached(training_dfs[-1]) as examples_df:
        for fold, depth in enumerate((3, 5, 8)):
            model = original_grow(
                replace(detector.DETECTOR, depth=depth),
                examples_df.where(F.col("fold") != fold),
            )
            scores_df = score(
                model, examples_df.where(F.col("fold") == fold)
            ).selectExpr("label AS target", "probability")
            actual_auc = (
                trials_df.where(f"fold = {fold} AND max_depth = {depth}").first().auc
            )
            assert actual_auc == pytest.approx(
                area_under_roc(to_pandas(scores_df)), abs=1e-12
            )


def test_cross_validation_auc_is_null_for_single_machine(spark, store):
    labels = ["Normal", "Fuite"] * 50
    store.replace(
        READINGS,
        make_df(
            spark,
            READINGS,
            [make_reading(key, alert_label=label) for key, label in enumerate(labels)],
        ),
    )
    assert job.tune_detector(store)
    trials = collect_sorted(store.read(job.DEPTH_TRIALS), "max_depth", "auc", "chosen")
    assert trials == [
        (depth, None, depth == 3) for depth in (3, 5, 8) for _ in range(3)
    ]


def test_fault_classifier_is_accurate_on_holdout_and_consistent_after_reload(
    sample_store,
):
    assert job.classify_faults(sample_store, SPLIT_TIME)
    predictions_df = sample_store.read(job.FAULT_KINDS)
    predictions_pdf = to_pandas(predictions_df)
    assert (
        predictions_pdf["predicted_label"] == predictions_pdf["alert_label"]
    ).mean() >= 0.8
    assert predictions_pdf["confidence"].between(0, 1).all()
    holdout_df = sample_store.read(READINGS).where(
        F.col("timestamp") >= timestamp_literal(SPLIT_TIME)
    )
    assert_same_rows(
        fault_kinds.name_faults(load_model(sample_store, "fault_kinds"), holdout_df),
        predictions_df,
    )


def test_network_detector_reports_holdout_auc_and_feature_importance(
    sample_store, sample_dir
):
    assert job.train_network_detector(sample_store.read(MESSAGES), sample_store)
    scores_df = sample_store.read(job.DELIVERY_SCORES)
    report = sample_store.read(job.NETWORK_DETECTOR_REPORT).first()
    expected_sql = f"""
        SELECT delivery_id, message ->> 'machine_id' AS machine_id,
            epoch_us(received_at) - epoch_us(message_time) AS delay_us,
            epoch_us(message_time) - lag(epoch_us(message_time)) OVER arrival AS gap_us,
            abs(delay_us - lag(delay_us) OVER arrival) AS jitter_us,
            (json_exists(message, 'alert_label') AND (message ->> 'alert_label') IS DISTINCT FROM 'Normal')::DOUBLE
                AS target
        FROM ({get_statement("parts/timed_messages")})
        WHERE message_time IS NOT NULL AND json_type(message, 'machine_id') = 'VARCHAR'
        WINDOW arrival AS (PARTITION BY machine_id ORDER BY received_at, delivery_id)
    """
    assert_same_rows(
        scores_df.drop("held_out", "probability"), run_sql(sample_dir, expected_sql)
    )
    assert (
        0.75
        <= report.auc
        == pytest.approx(area_under_roc(to_pandas(scores_df.where("held_out"))))
    )
    assert sum(report[3:]) == pytest.approx(1) and report.physical_importance > 0.5
    assert load_model(sample_store, "network_detector").stages[-1].getNumTrees == 20


def test_fault_classifier_supports_high_cardinality_labels(spark):
    class_ids = [key % 120 for key in range(1200)]
    rows = [
        make_reading(
            key, alert_label=f"code {class_id}", **dict.fromkeys(MEASURES, class_id)
        )
        for key, class_id in enumerate(class_ids)
    ]
    readings_df = make_df(spark, READINGS, rows)
    predictions_df = fault_kinds.name_faults(
        fault_kinds.train_fault_classifier(readings_df), readings_df
    )
    assert collect_sorted(predictions_df, "id", "predicted_label") == collect_sorted(
        readings_df, "id", "alert_label"
    )
    with pytest.raises(ValueError, match="more than 119 different labels"):
        fault_kinds.train_fault_classifier(readings_df, max_kinds=119)


def test_fault_classifier_histogram_memory_is_under_1gb_for_eight_tasks(spark):
    rows = [
        make_reading(key, alert_label=f"code {key}", **dict.fromkeys(MEASURES, key))
        for key in range(20)
    ]
    _, forest_model, _ = fault_kinds.train_fault_classifier(
        make_df(spark, READINGS, rows)
    ).stages
    assert 8 * forest_model.getMaxMemoryInMB() < 1024


def test_forecast_uses_past_features_and_next_minute_labels(awkward, awkward_dir):
    expected_sql = """
        WITH timed AS (SELECT *, date_trunc('minute', timestamp) AS minute FROM sensor_data),
        levels AS (
            SELECT machine_id, minute, avg(oil_temp_c) AS temp FROM timed WHERE alert_label = 'Normal' GROUP BY ALL
        ),
        faults AS (SELECT machine_id, timestamp FROM sensor_data WHERE alert_label <> 'Normal')
        SELECT
            id,
            EXISTS (
                FROM faults f
                WHERE f.machine_id = c.machine_id
                    AND f.timestamp > c.timestamp AND f.timestamp <= c.timestamp + INTERVAL 60 SECOND
            )::DOUBLE AS label,
            (
                SELECT count(*) FROM faults f
                WHERE f.machine_id = c.machine_id
                    AND f.timestamp >= c.minute - INTERVAL 5 MINUTE AND f.timestamp < c.minute
            )::DOUBLE AS recent_faults,
            coalesce(
                oil_temp_c - (SELECT avg(temp) FROM levels l WHERE l.machine_id = c.machine_id AND l.minute < c.minute),
                0
            ) AS oil_temp_c_drift
        FROM timed c
        WHERE alert_label = 'Normal' AND machine_id IS NOT NULL
            AND timestamp <= (SELECT max(timestamp) FROM sensor_data) - INTERVAL 60 SECOND
    """
    examples_df = forecast.build_forecast_examples(awkward.read(READINGS))
    assert_same_rows(
        examples_df.select("id", "label", "recent_faults", "oil_temp_c_drift"),
        run_sql(awkward_dir, expected_sql),
    )


def test_forecast_meets_auc_threshold_on_temporal_holdout(sample_store):
    assert job.forecast_faults(sample_store, SPLIT_TIME)
    auc = area_under_roc(to_pandas(sample_store.read(job.FORECASTS)))
    assert auc >= 0.65
    assert sample_store.read(job.FORECAST_QUALITY).first().auc == pytest.approx(auc)


def test_stream_scores_messages_with_detector_trained_on_history(spark, sample_dir):
    scores_df = streams.stream_fault_scoring(spark, sample_dir)
    valid_messages_sql = f"""
        SELECT delivery_id, machine_id, (alert_label IS DISTINCT FROM 'Normal')::DOUBLE AS target
        FROM ({get_statement("parts/valid_messages")})
    """
    assert_same_rows(
        scores_df.select("delivery_id", "machine_id", "target"),
        run_sql(sample_dir, valid_messages_sql),
    )
    assert area_under_roc(to_pandas(scores_df)) >= 0.65
