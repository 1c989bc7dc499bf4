"""Compare every query that is fully expressible in SQL with its DuckDB reference query."""

import pytest

from tillwatch import plans
from tillwatch.plans import (
    audits,
    audits_sql,
    behaviour,
    behaviour_sql,
    estimates,
    estimates_sql,
    graphs,
    graphs_sql,
    learning,
    learning_sql,
    merges,
    merges_sql,
    rules,
    rules_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    warehouse.ingest_json_log: warehouse_sql.LANDED_EVENTS,
    warehouse.clean_log: warehouse_sql.CLEAN_LOG,
    warehouse.user_daily_profile: warehouse_sql.DAILY_PROFILES,
    warehouse.multi_rule_alerts: warehouse_sql.ALL_RULE_ALERTS,
    warehouse.daily_run: warehouse_sql.NIGHTLY_REPORTS,
    warehouse.daily_run_restart: warehouse_sql.SERVED_USER_DAYS,
    warehouse.rescore_days: warehouse_sql.RESCORED_ALERTS,
    warehouse.topic_nightly_run: warehouse_sql.LANDED_TOPIC_DAYS,
    merges.late_files_merge: merges_sql.MERGED_CLEAN_TABLE,
    merges.event_day_rebuild: merges_sql.EVENT_DAY_ARRIVALS,
    merges.lifetime_profile_merge: merges_sql.LIFETIME_PROFILES,
    merges.blacklist_merge: merges_sql.CUMULATIVE_BLACKLIST,
    merges.blacklist_spells: merges_sql.LISTING_PERIODS,
    merges.blacklist_release: merges_sql.STATUS_AFTER_REVIEWS,
    merges.account_rings_merge: merges_sql.RING_CHANGES,
    serving.export_alerts: serving_sql.SERVED_AFTER_APPEND,
    serving.export_replace_days: serving_sql.SERVED_AFTER_REPLACE,
    serving.dashboard_summary: serving_sql.DASHBOARD_SUMMARY,
    serving.latest_alerts: serving_sql.LATEST_ALERTS,
    serving.risk_type_distribution: serving_sql.RISK_TYPE_DISTRIBUTION,
    audits.log_quality_report: audits_sql.LOG_QUALITY,
    audits.duplicate_conflicts: audits_sql.DUPLICATE_CONFLICTS,
    audits.topic_delivery_audit: audits_sql.TOPIC_DELIVERY,
    audits.export_reconciliation: audits_sql.EXPORT_DIFFERENCES,
    audits.batch_stream_reconciliation: audits_sql.BATCH_STREAM_DIFFERENCES,
    traffic.daily_traffic_by_type: traffic_sql.DAILY_TRAFFIC,
    traffic.counter_recount: traffic_sql.EVENTS_PER_COUNTER,
    traffic.event_rate_hourly: traffic_sql.HOURLY_RATES,
    traffic.traffic_spikes: traffic_sql.TRAFFIC_SPIKES,
    traffic.combined_counter_view: traffic_sql.COMBINED_HISTORY,
    traffic.province_traffic_rollup: traffic_sql.TRAFFIC_BY_LOCATION,
    rules.burst_hits: rules_sql.BURST_HITS,
    rules.burst_episodes: rules_sql.BURST_EPISODES,
    rules.burst_threshold_sweep: rules_sql.BURST_THRESHOLD_SWEEP,
    rules.rule_backtest: rules_sql.RULE_BACKTEST,
    rules.top_targeted_items: rules_sql.TOP_TARGETED_ITEMS,
    rules.ip_switch_users: rules_sql.IP_SWITCH_USERS,
    rules.login_sprays: rules_sql.LOGIN_SPRAYS,
    rules.impossible_travel: rules_sql.IMPOSSIBLE_TRAVEL,
    rules.remote_logins: rules_sql.REMOTE_LOGINS,
    rules.coupon_abuse_users: rules_sql.COUPON_ABUSE_USERS,
    rules.coupon_leakage: rules_sql.COUPON_LEAKAGE,
    rules.orders_without_views: rules_sql.ORDERS_WITHOUT_VIEWS,
    rules.steady_rhythm_runs: rules_sql.CONSTANT_INTERVAL_RUNS,
    rules.shared_devices: rules_sql.SHARED_DEVICES,
    rules.new_device_payments: rules_sql.NEW_DEVICE_PAYMENTS,
    behaviour.rolling_user_profile: behaviour_sql.ROLLING_PROFILES,
    behaviour.user_risk_features: behaviour_sql.RISK_PROFILES,
    behaviour.action_velocity: behaviour_sql.ACTION_VELOCITY,
    behaviour.user_sessions: behaviour_sql.SESSIONS,
    behaviour.purchase_funnel: behaviour_sql.PURCHASE_FUNNEL,
    behaviour.activity_after_listing: behaviour_sql.ACTIVITY_AFTER_LISTING,
    behaviour.frequent_action_patterns: behaviour_sql.FREQUENT_PATTERNS,
    behaviour.sequence_surprise: behaviour_sql.SEQUENCE_SURPRISE,
    graphs.account_rings: graphs_sql.ACCOUNT_RINGS,
    graphs.lockstep_order_pairs: graphs_sql.LOCKSTEP_PAIRS,
    graphs.similar_buyers: graphs_sql.SIMILAR_BUYERS,
    estimates.approx_gap_quantiles: estimates_sql.GAP_QUANTILES,
    learning.scorecard_bins: learning_sql.SCORECARD_BINS,
    learning.profile_drift: learning_sql.ACTIVITY_DRIFT,
    streams.stream_event_counters: streams_sql.EVENT_COUNTERS,
    streams.stream_counters_restart: streams_sql.COUNTERS_AFTER_RESTART,
    streams.stream_dashboard_run: streams_sql.HOURLY_DASHBOARD_METRICS,
    streams.stream_parse_events: streams_sql.PARSED_MESSAGES,
    streams.stream_land_raw_log: streams_sql.LANDED_PAYLOADS,
    streams.stream_event_rate: streams_sql.EVENT_RATES,
    streams.stream_user_profile: streams_sql.LIVE_PROFILES,
    streams.stream_burst_alerts: streams_sql.LIVE_BURSTS,
    streams.stream_ip_switch: streams_sql.LIVE_SWITCHES,
    streams.stream_coupon_surges: streams_sql.COUPON_SURGES,
    streams.stream_blacklist_hits: streams_sql.BLACKLIST_HITS,
    streams.stream_unpaid_orders: streams_sql.UNPAID_ORDERS,
    streams.stream_sessions: streams_sql.LIVE_SESSIONS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases(odd, query):
    odd.assert_equal(odd.run(query), REFERENCE_SQL[query])


@pytest.mark.parametrize("name", plans.catalog())
def test_query_handles_empty_tables(make_tables, name):
    expected_counts = {
        "dashboard_summary": 1,
        "province_traffic_rollup": 1,
        "burst_threshold_sweep": 20,
    }
    assert len(
        make_tables().run(plans.catalog()[name]).collect()
    ) == expected_counts.get(name, 0)


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_burst_alerts_match_reference_sql_ignoring_check_time(request, dataset):
    tables = request.getfixturevalue(dataset)
    alerts = tables.run(warehouse.burst_blacklist)
    tables.assert_equal(alerts.drop("check_time"), warehouse_sql.BURST_ALERTS)
    assert alerts.select("check_time").dropna().distinct().count() == 1


def test_stream_deduplication_keeps_one_intact_row_per_on_time_action(odd):
    output_rows = [tuple(row) for row in odd.run(streams.stream_clean_log).collect()]
    on_time_rows = set(odd.rows(streams_sql.TIMELY_EVENTS))
    assert set(output_rows) <= on_time_rows
    assert (
        len(output_rows)
        == len({row[:3] for row in output_rows})
        == len({row[:3] for row in on_time_rows})
    )
