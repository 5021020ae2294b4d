import pytest

from drillyard.operators import bom, dashboard, events, history, listings, rollups, views
from drillyard.plans import reports
from tests.oracle import assert_matches

CASES = [
    ("rig_health", rollups.RIG_HEALTH_SQL),
    ("maintenance_by_rig", rollups.MAINTENANCE_BY_RIG_SQL),
    ("rig_overview", rollups.RIG_OVERVIEW_SQL),
    ("assets_by_rig", rollups.ASSETS_BY_RIG_SQL),
    ("company_overview", rollups.COMPANY_OVERVIEW_SQL),
    ("asset_summary", rollups.ASSET_SUMMARY_SQL),
    ("rig_kpis", rollups.RIG_KPIS_SQL),
    ("contract_kpis", rollups.CONTRACT_KPIS_SQL),
    ("maintenance_kpis", rollups.MAINTENANCE_KPIS_SQL),
    ("transfer_kpis", rollups.TRANSFER_KPIS_SQL),
    ("asset_view", views.ASSET_VIEW_SQL),
    ("maintenance_view", views.MAINTENANCE_VIEW_SQL),
    ("transfer_view", views.TRANSFER_VIEW_SQL),
    ("contract_view", views.CONTRACT_VIEW_SQL),
    ("list_assets", listings.LIST_ASSETS_SQL),
    ("list_maintenance", listings.LIST_MAINTENANCE_SQL),
    ("maintenance_alerts", listings.MAINTENANCE_ALERTS_SQL),
    ("upcoming_maintenance", listings.UPCOMING_MAINTENANCE_SQL),
    ("list_transfers", listings.LIST_TRANSFERS_SQL),
    ("list_contracts", listings.LIST_CONTRACTS_SQL),
    ("contracts_expiring", listings.CONTRACTS_EXPIRING_SQL),
    ("contract_watchlist", listings.CONTRACT_WATCHLIST_SQL),
    ("list_users", listings.LIST_USERS_SQL),
    ("recent_asset_history", history.RECENT_ASSET_HISTORY_SQL),
    ("maintenance_log_history", history.MAINTENANCE_LOG_HISTORY_SQL),
    ("notification_inbox", history.NOTIFICATION_INBOX_SQL),
    ("unread_counts", history.UNREAD_COUNTS_SQL),
    ("bom_tree", bom.BOM_TREE_SQL),
    ("bom_summary", bom.BOM_SUMMARY_SQL),
    ("asset_cost_by_rig", bom.ASSET_COST_BY_RIG_SQL),
    ("list_bom", bom.LIST_BOM_SQL),
    ("maintenance_cost_by_rig", rollups.MAINTENANCE_COST_BY_RIG_SQL),
    ("overdue_aging", rollups.OVERDUE_AGING_SQL),
    ("dashboard_snapshot", dashboard.DASHBOARD_SNAPSHOT_SQL),
    ("bom_integrity", bom.BOM_INTEGRITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_dir, duck, name, sql):
    df = getattr(reports, name)(spark, data_dir)
    assert_matches(df, duck, sql)


def test_rate_limits_with_low_thresholds(spark, data_dir, duck):
    from drillyard.sources import api_log
    from drillyard.sources.tables import read_table
    calls = api_log.distinct_calls(read_table(spark, data_dir, "api_requests"))
    got = events.rate_limit_breaches(calls, {"api": 3, "auth": 1})
    sql = events.RATE_LIMIT_BREACHES_SQL.replace("then 200 else 20", "then 3 else 1")
    assert got.count() > 0
    assert_matches(got, duck, sql)


def test_quality_checks_match_reference_sql(spark, data_dir, duck):
    from drillyard.operators import quality
    from drillyard.plans import quality_jobs
    assert_matches(quality_jobs.check_references(spark, data_dir), duck,
                   quality.CHECK_REFERENCES_SQL)
    assert_matches(quality_jobs.check_unique(spark, data_dir), duck, quality.CHECK_UNIQUE_SQL)
    assert_matches(quality_jobs.check_constraints(spark, data_dir), duck,
                   quality.CHECK_CONSTRAINTS_SQL)


def test_written_outputs_read_back_as_reference_sql(spark, data_dir, duck):
    from drillyard.plans import quality_jobs
    from drillyard.sources import writers
    assert_matches(quality_jobs.asset_history_archive(spark, data_dir), duck,
                   writers.ASSET_HISTORY_ARCHIVE_SQL)
    assert_matches(quality_jobs.export_results_json(spark, data_dir), duck,
                   rollups.EXPORT_RESULTS_JSON_SQL)
