"""Plan checks: read jobs stay in the JVM and never pair rows without a key."""

import contextlib
import io

import pytest

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df, mode):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.fixture
def whole_plans(spark, monkeypatch):
    """Numbered lists store their rows first; without that, plans reach down to the scans."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: df)


def test_list_filters_reach_the_scan(spark, data_dir):
    from drillyard.functions.text import filter_equal, search_any, where_opt
    from drillyard.operators.views import asset_view
    from drillyard.sources.tables import Fleet
    f = Fleet(spark, data_dir)
    v = filter_equal(asset_view(f.assets, f.rigs, f.companies, f.contracts), status="Active")
    v = where_opt(v, search_any(["asset_id", "name", "serial_number"], "pump")).select(
        "id", "asset_id", "name", "rig_name")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        v.explain(mode="formatted")
    plan = buf.getvalue()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)]" in plan
    assert "serial_number" in plan and "manufacturer" not in plan
