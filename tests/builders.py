"""Small hand-built tables for tests: unspecified columns are null."""

import datetime as dt

from drillyard.sources.tables import schema_of

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """An instant in January 2025 (UTC), naive as Spark returns it."""
    return dt.datetime(2025, 1, day, hour, minute, second)


def table(spark, name: str, rows: list[dict]):
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def call(seq: int, method: str, path: str, actor=None, body=None, at=None, received=None,
         client="10.0.0.1", auth_ok=None) -> dict:
    at = at or ts(15, 0, 0, seq % 60)
    return {"seq": seq, "ts": at, "received_at": received or at, "client": client,
            "actor_id": actor, "method": method, "path": path, "body": body, "auth_ok": auth_ok}


def user(uid: str, role: str = "Admin", status: str = "Active", email=None) -> dict:
    return {"id": uid, "full_name": f"User {uid}", "email": email or f"{uid}@x.test",
            "role": role, "status": status, "avatar_color": "#0070F2", "alert_maint": True,
            "alert_certs": True, "alert_contracts": False, "alert_assets": False,
            "created_at": ts(1), "updated_at": ts(1)}
