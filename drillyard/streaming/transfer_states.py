"""Streaming transfer state machine.

Calls land in arrival order. Events that reach the log more than ``lateness``
after they happened are late: written aside and ignored. The others are
judged row by row (actor, role, action, comment, request checks against the
static tables), keyed by transfer, and handed in groups to a stateful operator
(``applyInPandasWithState``) that buffers each transfer's events until event
time has passed them, then folds them in seq order: no earlier event can still
arrive once the watermark is beyond it. Each folded event is emitted once with
its verdict and the transfer's state after it; accepted transitions feed
relocations and notifications. When the log ends, ``call_log.close_log`` moves event
time on, and the last buffered events are folded.

The state machine itself (``fold``) is plain Python over one transfer's few events.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from drillyard.operators import changes, transfers as tr
from drillyard.sources import api_log
from drillyard.streaming.call_log import CLOCK, LANDING_HOURS, call_log_stream, read_output, run_available

LATENESS_HOURS = 6
TRANSFER_GROUPS = 1024

ROW_FIELDS = ["row_id", "transfer_id", "asset_id", "destination", "dest_rig_id",
              "dest_company_id", "status", "ops_approved_by", "ops_action", "ops_date",
              "ops_comment", "mgr_approved_by", "mgr_action", "mgr_date", "mgr_comment",
              "updated_at"]

EVENT_SCHEMA = (
    "seq bigint, ts timestamp, key string, transfer_key string, kind string, pre string, "
    "decision string, comment string, actor_id string, new_id string, new_code string, "
    "new_asset_id string, new_destination string, new_dest_rig_id string, "
    "new_dest_company_id string, init_row_id string, init_transfer_id string, "
    "init_asset_id string, init_destination string, init_dest_rig_id string, "
    "init_dest_company_id string, init_status string, init_ops_approved_by string, "
    "init_ops_action string, init_ops_date date, init_ops_comment string, "
    "init_mgr_approved_by string, init_mgr_action string, init_mgr_date date, "
    "init_mgr_comment string, init_updated_at timestamp")

OUTPUT_SCHEMA = (
    "seq bigint, key string, kind string, verdict string, status_after string, ts timestamp, "
    "actor_id string, decision string, exists boolean, row_id string, transfer_id string, "
    "asset_id string, destination string, dest_rig_id string, dest_company_id string, "
    "status string, ops_approved_by string, ops_action string, ops_date date, "
    "ops_comment string, mgr_approved_by string, mgr_action string, mgr_date date, "
    "mgr_comment string, updated_at timestamp")

STATE_SCHEMA = "payload string"

OUTCOME = tr.OUTCOME


# ---- the state machine -------------------------------------------------------

def initial_state(first: dict) -> dict:
    """State of a transfer before its first buffered event (from an event dict,
    whose dates are ISO text and times epoch microseconds already)."""
    exists = first.get("init_status") is not None
    state = {"exists": exists, "last_seq": -1, "pending": []}
    for f in ROW_FIELDS:
        state[f] = first.get(f"init_{f}")
    return state


def fold(state: dict, events: list[dict]) -> list[dict]:
    """Apply events (in seq order) to ``state`` in place; one output per event."""
    out = []
    for e in sorted(events, key=lambda x: x["seq"]):
        kind, status = e["kind"], state["status"] if state["exists"] else None
        if kind == "create":
            verdict = e["pre"] or ("duplicate" if state["exists"] or state.get("created") else "ok")
        elif e["pre"]:
            verdict = e["pre"]
        elif status is None:
            verdict = "not_found"
        elif kind in tr.DECISION_STATE and status != tr.DECISION_STATE[kind]:
            verdict = "wrong_state"
        elif kind == "cancel" and status not in ("Pending", "On Hold"):
            verdict = "not_found"
        else:
            verdict = "ok"
        if verdict == "ok":
            day = pd.Timestamp(e["ts_us"], unit="us").date().isoformat()
            if kind == "create":
                state.update(exists=True, created=True, status="Pending", row_id=e["new_id"],
                             transfer_id=e["new_code"], asset_id=e["new_asset_id"],
                             destination=e["new_destination"],
                             dest_rig_id=e["new_dest_rig_id"],
                             dest_company_id=e["new_dest_company_id"],
                             ops_approved_by=None, ops_action=None, ops_date=None,
                             ops_comment=None, mgr_approved_by=None, mgr_action=None,
                             mgr_date=None, mgr_comment=None)
            elif kind == "cancel":
                state.update(exists=False, status=None)
            else:
                stage = "ops" if kind == "approve-ops" else "mgr"
                state["status"] = OUTCOME[kind][e["decision"]]
                state.update({f"{stage}_approved_by": e["actor_id"],
                              f"{stage}_action": e["decision"], f"{stage}_date": day,
                              f"{stage}_comment": e["comment"]})
            state["updated_at"] = e["ts_us"]
        state["last_seq"] = max(state["last_seq"], e["seq"])
        row = {f: state.get(f) for f in ROW_FIELDS}
        row.update(seq=e["seq"], kind=kind, verdict=verdict,
                   status_after=state["status"] if state["exists"] else None,
                   ts_us=e["ts_us"], actor_id=e["actor_id"], decision=e["decision"],
                   exists=state["exists"])
        out.append(row)
    return out


def stateful_fold(group, pdfs, state):
    """applyInPandasWithState body: buffer, then fold what event time has passed.

    The state holds the transfers of one group by their keys.
    """
    transfers = json.loads(state.get[0]) if state.exists else {}
    for pdf in pdfs:
        for e in map(json.loads, pdf["event"]):
            if e["key"] == CLOCK:
                continue
            st = transfers.get(e["key"]) or initial_state(e)
            transfers[e["key"]] = st
            if e["seq"] > st["last_seq"] and all(e["seq"] != p["seq"] for p in st["pending"]):
                st["pending"].append(e)
    if not transfers:
        return
    wm = state.getCurrentWatermarkMs() * 1000
    out, waiting = [], []
    for key, st in transfers.items():
        ready = [e for e in st["pending"] if e["ts_us"] < wm]
        st["pending"] = [e for e in st["pending"] if e["ts_us"] >= wm]
        waiting += [e["ts_us"] for e in st["pending"]]
        out += [json.dumps(row | {"key": key}) for row in fold(st, ready)]
    state.update((json.dumps(transfers),))
    if waiting:
        state.setTimeoutTimestamp(max(min(waiting), wm) // 1000 + 1)
    if out:
        yield pd.DataFrame({"result": out})


def folded_events(events: DataFrame) -> DataFrame:
    """Every event in ``EVENT_SCHEMA`` once event time has passed it, in ``OUTPUT_SCHEMA``.

    Most transfers have a few events only, and handing over a group of rows costs more than
    folding them. So transfers share ``TRANSFER_GROUPS`` groups, and each event travels as
    one JSON text, in which times are epoch microseconds.
    """
    fields = [F.unix_micros(f.name).alias("ts_us" if f.name == "ts" else f.name)
              if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in events.schema.fields]
    group = F.pmod(F.xxhash64("key"), F.lit(TRANSFER_GROUPS)).alias("group")
    packed = events.select(group, "ts", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("event"))
    results = (packed.withWatermark("ts", f"{LATENESS_HOURS + LANDING_HOURS} hours").groupBy("group")
               .applyInPandasWithState(stateful_fold, "result string", STATE_SCHEMA, "append",
                                       GroupStateTimeout.EventTimeTimeout))
    text = OUTPUT_SCHEMA.replace(" ts timestamp", " ts_us bigint").replace("timestamp", "bigint")
    rows = results.select(F.from_json("result", text).alias("_r")).select("_r.*")
    times = {"ts": "ts_us", "updated_at": "updated_at"}
    return rows.select(*[F.timestamp_micros(times[c]).alias(c) if c in times else F.col(c)
                         for c in StructType.fromDDL(OUTPUT_SCHEMA).fieldNames()])


# ---- building the event stream -----------------------------------------------

def late_condition(hours: int = LATENESS_HOURS):
    return F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {hours} HOURS")


def is_transfer_call():
    m, res, act = F.col("method"), F.col("resource"), F.col("action")
    return (res == "transfers") & (
        ((m == "POST") & (act.isNull() | act.isin("approve-ops", "approve-mgr")))
        | ((m == "DELETE") & act.isNull()))


def transfer_event_rows(calls: DataFrame, users: DataFrame, transfers: DataFrame,
                        assets: DataFrame, rigs: DataFrame, companies: DataFrame) -> DataFrame:
    """Routed calls (batch or stream) as keyed fold events in EVENT_SCHEMA."""
    judged = changes.judged_calls(calls, users)
    index = transfers.select(
        F.explode(F.array_distinct(F.array("id", "transfer_id"))).alias("_k"),
        *[F.col(c).alias(f"init_{c}") for c in
          ["transfer_id", "asset_id", "destination", "dest_rig_id", "dest_company_id",
           "status", "ops_approved_by", "ops_action", "ops_date", "ops_comment",
           "mgr_approved_by", "mgr_action", "mgr_date", "mgr_comment", "updated_at"]],
        F.col("id").alias("init_row_id")).where(F.col("_k").isNotNull()).dropDuplicates(["_k"])
    index = changes.static_side(index, calls)
    decisions = tr.transfer_events(judged)
    decisions = decisions.join(index, decisions["transfer_key"] == index["_k"], "left").drop("_k")
    decisions = decisions.withColumn("key", F.coalesce(
        F.col("init_row_id"), F.concat(F.lit("code:"), F.col("transfer_key"))))
    reqs = tr.request_candidates(judged, assets, transfers, rigs, companies).select(
        "seq", "ts", F.coalesce(F.concat(F.lit("code:"), F.col("transfer_id")),
                                F.concat(F.lit("seq:"), F.col("seq").cast("string"))).alias("key"),
        F.col("transfer_id").alias("transfer_key"), F.lit("create").alias("kind"),
        F.col("reject").alias("pre"), F.lit(None).cast("string").alias("decision"),
        F.lit(None).cast("string").alias("comment"), "actor_id",
        F.col("id").alias("new_id"), F.col("transfer_id").alias("new_code"),
        F.col("asset_id").alias("new_asset_id"), F.col("destination").alias("new_destination"),
        F.col("dest_rig_id").alias("new_dest_rig_id"),
        F.col("dest_company_id").alias("new_dest_company_id"))
    schema = StructType.fromDDL(EVENT_SCHEMA)

    def conform(df: DataFrame) -> DataFrame:
        return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                           .cast(f.dataType).alias(f.name) for f in schema.fields])

    # the row that closes a log must reach the watermark, so it counts as an event
    clock = calls.where(F.col("method") == CLOCK).select("ts", F.lit(CLOCK).alias("key"))
    return conform(decisions).unionByName(conform(reqs)).unionByName(conform(clock))


def start_transfer_states(spark: SparkSession, landing_dir: str, tables: dict[str, DataFrame],
                          out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None):
    """Run the state machine over what has landed; also writes late events aside,
    however late they are (a call delivered twice is written twice)."""
    raw = call_log_stream(spark, landing_dir, files_per_trigger)
    routed = api_log.with_routes(raw)
    late = routed.where(is_transfer_call() & late_condition()).select("seq", "ts", "received_at")
    run_available(late.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir}/late_events")
                  .option("checkpointLocation", f"{checkpoint_dir}/late"), "transfer_late_events")
    events = transfer_event_rows(routed.where(~late_condition()), tables["users"], tables["transfers"],
                                 tables["assets"], tables["rigs"], tables["companies"])
    run_available(folded_events(events).writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_dir}/transitions")
                  .option("checkpointLocation", f"{checkpoint_dir}/states"),
                  "transfer_states")


def final_states(spark: SparkSession, transfers: DataFrame, outputs: DataFrame) -> DataFrame:
    """The transfers after every folded event: ``transfer_id, status, ops_action,
    mgr_action, updated_at`` (cancelled transfers are gone)."""
    last = outputs.groupBy("key").agg(F.max_by(F.struct(*outputs.columns), "seq").alias("_l"))
    last = last.select("_l.*")
    touched = last.where(F.col("exists")).select(
        "transfer_id", "status", "ops_action", "mgr_action", "updated_at")
    gone = last.select(F.col("row_id").alias("id")).where(F.col("id").isNotNull())
    untouched = transfers.join(gone, "id", "left_anti").select(
        "transfer_id", "status", "ops_action", "mgr_action", "updated_at")
    return untouched.unionByName(touched)


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The calls that came too late to count, once each."""
    return read_output(spark, f"{out_dir}/late_events",
                       "seq bigint, ts timestamp, received_at timestamp").dropDuplicates(["seq"])


def emitted_transitions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has emitted so far."""
    return read_output(spark, f"{out_dir}/transitions", OUTPUT_SCHEMA)
