import datetime as dt
import glob
import json
import os
from decimal import Decimal

from drillyard.sources import writers
from tests.builders import table, ts


def test_json_lines_keep_nulls_nesting_dates_and_scale(spark, tmp_path):
    df = spark.createDataFrame(
        [("r1", None, Decimal("1.50"), dt.date(2025, 1, 2), [("a", None), ("b", 2)]),
         ("r2", 7, None, None, [])],
        "k string, n int, v decimal(18,2), d date, xs array<struct<s:string,i:int>>")
    path = writers.export_json_lines(df, str(tmp_path / "out"))
    lines = [json.loads(line) for f in glob.glob(os.path.join(path, "part-*"))
             for line in open(f)]
    first = next(x for x in lines if x["k"] == "r1")
    assert first["n"] is None and first["d"] == "2025-01-02" and first["v"] == 1.5
    assert first["xs"][0] == {"s": "a", "i": None}
    back = writers.read_json_lines(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_archive_partitions_by_utc_month(spark, tmp_path):
    rows = [{"id": f"h{i}", "asset_id": "a", "action": "Created",
             "created_at": ts(1 + i % 28, 23)} for i in range(10)]
    rows.append({"id": "h-dec", "asset_id": "a", "action": "Created",
                 "created_at": dt.datetime(2024, 12, 31, 23, 59)})
    df = table(spark, "asset_history", rows)
    path = writers.archive_by_month(df, str(tmp_path / "arch"))
    months = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "month=*")))
    assert months == ["month=2024-12-01", "month=2025-01-01"]
    from drillyard.sources.tables import schema_of
    back = writers.read_archive(spark, path, schema_of("asset_history"))
    assert back.count() == 11
    assert {r.month.isoformat() for r in back.collect()} == {"2024-12-01", "2025-01-01"}
