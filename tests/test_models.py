"""Evaluate the models against simple baselines on holdout dates."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from alertctl.crosscheck import complete
from alertctl.period import DEFAULT_RUN
from alertctl.plans.models.anomalies import decision_anomaly_ranking
from alertctl.plans.models.forecast import hourly_volume_forecast
from alertctl.plans.models.risks import late_delivery_model, low_balance_model
from alertctl.plans.models.segments import (
    BALANCE_THRESHOLDS,
    balance_behaviour_segments,
)
from tests.awkward import generate_edge_case_tables
from tests.builders import balance, decision, message, write_tables
from tests.comparison import assert_tables_equal, run_sql


def mean_squared_error(predicted, actual) -> float:
    return float(np.mean((predicted - actual.astype(float)) ** 2))


def roc_auc(score: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(params=["small_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_delivery_risk_is_on_par_with_hourly_failure_rate_baseline(spark, data_dir):
    query = """
        select decision_id, transaction_date, outcome <> 'met_time' as failed,
               hour(timezone(if(processing_centre = 'B', 'America/Vancouver', 'America/Toronto'),
                             transaction_ts)) as hour
        from delivery_ledger"""
    alerts = run_sql(complete(query), data_dir).to_pandas()
    train = alerts[alerts.transaction_date < DEFAULT_RUN.start]
    scored = (
        late_delivery_model(spark, data_dir).toPandas().merge(alerts, validate="1:1")
    )
    baseline = scored.hour.map(train.groupby("hour").failed.mean()).fillna(
        train.failed.mean()
    )
    assert len(scored) == len(alerts) - len(train)
    assert scored.risk.between(0, 1).all()
    assert mean_squared_error(scored.risk, scored.failed) <= 1.01 * mean_squared_error(
        baseline, scored.failed
    )


def test_delivery_risk_has_no_target_leakage_from_scored_alerts(spark, tmp_path):
    train = [
        decision(
            n, transactionTimestamp="2024-10-20T16:00:00Z", processingCentre="OQ"[n % 2]
        )
        for n in range(40)
    ]
    on_time_messages = [
        message(n, f"d{n}", source="2024-10-20T16:00:01Z") for n in range(0, 40, 2)
    ]
    holdout = [
        decision(50 + n, processingCentre=centre)
        for n, centre in enumerate(["O", "new", None, "Q"])
    ]

    def predict_risks(name, messages):
        input_dir = write_tables(
            tmp_path / name,
            decision_feed=train + holdout,
            inbox_feed=on_time_messages + messages,
        )
        return [
            row.risk
            for row in late_delivery_model(spark, input_dir)
            .orderBy("decision_id")
            .collect()
        ]

    reliable_risk, unseen_risk, null_risk, failing_risk = risks = predict_risks(
        "lost", []
    )
    assert (
        reliable_risk < min(unseen_risk, null_risk)
        and max(unseen_risk, null_risk) < failing_risk
    )
    assert predict_risks(
        "delivered", [message(n, f"d{n}") for n in range(50, 54)]
    ) == pytest.approx(risks, abs=1e-12)


def test_balance_risk_outperforms_balance_ranking_baseline(spark, data_dir):
    query = """
        select distinct today.ar_id, today.snap_dt, today.bal::double as bal, tomorrow.bal < 100 as fell
        from balance_daily today
        join balance_daily tomorrow on tomorrow.ar_id = today.ar_id and tomorrow.snap_dt = today.snap_dt + 1
        where today.bal >= 100 and tomorrow.bal is not null"""
    examples = run_sql(query, data_dir).to_pandas()
    train = examples[examples.snap_dt < DEFAULT_RUN.start]
    predictions = low_balance_model(spark, data_dir).toPandas()
    scored = predictions.merge(examples, validate="1:1")
    assert len(predictions) == len(scored) == len(examples) - len(train)
    assert roc_auc(scored.risk, scored.fell) >= roc_auc(-scored.bal, scored.fell)
    assert mean_squared_error(scored.risk, scored.fell) < mean_squared_error(
        train.fell.mean(), scored.fell
    )


def test_balance_risk_has_no_lookahead_bias(spark, tmp_path):
    balances = generate_edge_case_tables(seed=1)["balance_daily"]
    cutoff = date(2024, 11, 1)
    altered = [
        (
            row
            if row["snap_dt"] <= cutoff or row["bal"] is None
            else row | {"bal": -row["bal"]}
        )
        for row in balances
    ]
    original_df, altered_df = (
        low_balance_model(
            spark, write_tables(tmp_path / name, balance_daily=rows)
        ).where(f"snap_dt <= '{cutoff}'")
        for name, rows in (("as_is", balances), ("altered", altered))
    )
    assert original_df.count() > 0
    assert_tables_equal(original_df.drop("fell"), altered_df.drop("fell"))


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    balances = [balance(date(2024, 11, 1), "150"), balance(date(2024, 11, 2), "50")]
    input_dir = write_tables(
        tmp_path, decision_feed=[decision(1)], balance_daily=balances
    )
    assert [
        model(spark, input_dir).first().risk
        for model in (late_delivery_model, low_balance_model)
    ] == [0.5, 0.5]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    query = """
        select date_trunc('hour', source_ts) as hour, count(distinct event_id) as events
        from parse_decision_feed where source_ts is not null group by all"""
    hours = pd.date_range("2024-10-08", periods=4 * 168, freq="h", tz="UTC")
    counts = run_sql(complete(query), data_dir).to_pandas().set_index("hour").events
    *prior_weeks, actual = (
        counts.reindex(hours, fill_value=0).to_numpy().reshape(4, 168)
    )
    result = (
        hourly_volume_forecast(spark, data_dir)
        .orderBy("hour_start")
        .toArrow()
        .to_pandas()
    )
    assert list(result.hour_start) == list(hours[-168:]) and list(
        result.actual
    ) == list(actual)
    assert (
        np.abs(result.forecast - actual).mean()
        < np.abs(prior_weeks[-1] - actual).mean()
    )


def test_forecast_has_no_leakage_from_target_week(spark, tmp_path):
    rows = hourly_volume_forecast(
        spark, write_tables(tmp_path, decision_feed=[decision(1)] * 2)
    ).collect()
    assert len(rows) == 168 and sum(row.actual for row in rows) == 1
    assert {row.forecast for row in rows} == {0.0}


def test_segments_converge_with_lower_inertia_than_fixed_bins(spark, data_dir):
    segments = balance_behaviour_segments(spark, data_dir)
    features = ", ".join(
        f"avg((bal < {threshold})::int) as {name}"
        for name, threshold in BALANCE_THRESHOLDS.items()
    )
    query = f"select ar_id, {features} from (select distinct * from balance_daily where bal is not null) group by all"
    assert_tables_equal(segments.drop("segment"), run_sql(query, data_dir))

    accounts = segments.toPandas()
    points = accounts[list(BALANCE_THRESHOLDS)]

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert set(accounts.segment) == set(range(5))
    assert compute_inertia(accounts.segment) < compute_inertia(
        np.digitize(accounts.under_500, [0.2, 0.4, 0.6, 0.8])
    )
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(accounts.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == accounts.segment).mean() >= 0.99


def test_segments_separate_accounts_in_same_fixed_bin(spark, tmp_path):
    amounts = ["-1", "-2", "50", "200", "300", None]
    balances = [
        balance(date(2024, 11, 1), bal, f"a{n}") for n, bal in enumerate(amounts)
    ]
    rows = (
        balance_behaviour_segments(
            spark, write_tables(tmp_path, balance_daily=balances)
        )
        .orderBy("ar_id")
        .collect()
    )
    segments = [row.segment for row in rows]
    assert [segments.index(segment) for segment in segments] == [0, 0, 2, 3, 3]


def test_injected_anomalies_rank_first_with_expected_reasons(any_spark, tmp_path):
    days = [date(2024, 10, 10) + timedelta(n) for n in range(20)]

    def make_alert(event_id, account, day, hour=16, **fields):
        return decision(
            event_id,
            accountId=f"{account:07}",
            transactionTimestamp=f"{day}T{hour:02}:00:00Z",
            **fields,
        )

    inliers = [
        make_alert(100 * account + n, account, day)
        for account in range(1, 7)
        for n, day in enumerate(days)
    ]
    anomalies = {
        "amount": [make_alert(1, 1, "2024-11-01", previousBalance="90000")],
        "balance": [
            make_alert(2, 2, "2024-11-01", previousBalance="-8900", alertAmount="-9000")
        ],
        "timing": [make_alert(3, 3, "2024-11-01", hour=7)],
        "frequency": [make_alert(10 + n, 4, "2024-11-01") for n in range(8)],
    }
    malformed_alert = make_alert(
        4, 7, "2024-11-01", previousBalance=None, alertAmount="n/a"
    )
    decisions = [
        *inliers,
        *inliers[:30],
        malformed_alert,
        *(row for rows in anomalies.values() for row in rows),
    ]
    balances = [
        balance(day, "50", f"{account:015}") for account in range(1, 6) for day in days
    ]
    input_dir = write_tables(tmp_path, decision_feed=decisions, balance_daily=balances)
    ranking = decision_anomaly_ranking(any_spark, input_dir).orderBy("place").collect()
    assert [row.place for row in ranking] == list(range(1, len(inliers) + 13))
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    expected = {
        row["event_id"]: reason for reason, rows in anomalies.items() for row in rows
    }
    assert {row.event_id: row.reason for row in ranking[:11]} == expected


def test_high_volume_account_is_not_overrepresented_in_top_anomalies(
    spark, medium_data
):
    ranking = (
        decision_anomaly_ranking(spark, medium_data).select("place", "ar_id").toPandas()
    )
    is_busiest = ranking.ar_id == ranking.ar_id.mode()[0]
    assert is_busiest[ranking.place <= 500].mean() < 2 * is_busiest.mean()


@pytest.mark.parametrize(
    "model",
    [
        late_delivery_model,
        low_balance_model,
        balance_behaviour_segments,
        decision_anomaly_ranking,
    ],
)
def test_empty_input_returns_no_scores(spark, empty_data, model):
    assert model(spark, empty_data).collect() == []
