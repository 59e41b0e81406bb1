"""Tests comparing sketch estimates with exact counts, and iterative reports with brute-force results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from alertctl.plans.delivery.delay_statistics import (
    approx_delay_quantiles,
    robust_delay_baseline,
)
from alertctl.plans.delivery.ledger import delivery_ledger
from alertctl.plans.feeds.sketches import approx_clients_alerted, approx_heavy_accounts
from alertctl.plans.warehouse.client_groups import linked_client_groups
from alertctl.sources.feeds import read_decisions, read_messages
from alertctl.sources.tables import read_table
from tests.brute_force import clipped, find_connected_components


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_delays_by(spark, data_dir, group_col) -> dict:
    groups = defaultdict(list)
    for key, delay in (
        delivery_ledger(spark, data_dir).select(group_col, "delay_seconds").collect()
    ):
        if delay is not None:
            groups[key].append(delay)
    return groups


def test_approx_quantiles_are_observed_delays_within_rank_tolerance(spark, data_dir):
    delays_by_date = group_delays_by(spark, data_dir, "transaction_date")
    if delays_by_date:
        delays_by_date[None] = [
            delay for delays in delays_by_date.values() for delay in delays
        ]
    rows = approx_delay_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (day, len(delays)) for day, delays in delays_by_date.items()
    )
    for row in rows:
        delays = delays_by_date[row.transaction_date]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) / len(delays)
                <= quantile + 0.005
            )
            assert (
                sum(delay <= estimate for delay in delays) / len(delays)
                >= quantile - 0.005
            )


def test_distinct_client_estimates_are_within_five_percent(spark, data_dir):
    alerts = read_decisions(spark, data_dir).filter("activity = 'AlertDecision'")
    alerts = alerts.select("transaction_date", "client_id").dropna().collect()
    rows = approx_clients_alerted(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        Counter(day for day, _ in alerts).items()
    )
    for row in rows:
        for lookback_days, estimate in zip((0, 6, 100_000), row[2:]):
            window_start = row.transaction_date - timedelta(lookback_days)
            exact_count = len(
                {
                    client
                    for day, client in alerts
                    if window_start <= day <= row.transaction_date
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_heavy_hitters_include_frequent_accounts_and_exclude_rare_accounts(
    spark, data_dir
):
    rows = approx_heavy_accounts(spark, data_dir).collect()
    for feed, read_feed in (("decision", read_decisions), ("inbox", read_messages)):
        exact_counts = Counter(
            row[0]
            for row in read_feed(spark, data_dir)
            .select("account_id")
            .dropna()
            .collect()
        )
        reported = {row.account_id: row for row in rows if row.feed == feed}
        assert {
            account
            for account, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= set(reported)
        for account, row in reported.items():
            assert row.feed_rows == exact_counts.total()
            assert (
                exact_counts[account]
                >= 0.005 * exact_counts.total()
                >= abs(row.est_rows - exact_counts[account])
            )


def test_delay_baseline_matches_brute_force(spark, data_dir):
    delays_by_centre = group_delays_by(spark, data_dir, "processing_centre")
    rows = robust_delay_baseline(spark, data_dir).collect()
    assert len(rows) == len(delays_by_centre)
    for row in rows:
        assert row[1:] == pytest.approx(
            clipped(delays_by_centre[row.processing_centre]), rel=1e-12
        )


def test_client_groups_match_connected_components(spark, data_dir):
    relations_df = (
        read_table(spark, data_dir, "relation_daily")
        .select("clnt_no", "ar_id", "reltn_typ")
        .distinct()
    )
    edges = [
        (client, client if role in (4, 5, 6) else account)
        for client, account, role in relations_df.collect()
    ]
    expected = []
    for component in find_connected_components(edges):
        clients = [node for node in component if isinstance(node, int)]
        expected += [
            (client, min(clients), len(clients), len(component) - len(clients))
            for client in clients
        ]
    assert sorted(linked_client_groups(spark, data_dir).collect()) == sorted(expected)
