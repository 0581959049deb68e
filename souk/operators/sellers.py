"""Seller sign-ups, sessions and plan changes applied in bulk from the command log.

Each operator applies one kind of command against one snapshot of the store,
with the result equal to applying the events one at a time in ``seq`` order
(a refused event changes nothing). Sign-ups and plan changes reduce to set
operations and running aggregates; sessions are a sequential fold per seller.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import (FAILED, OK, PLAN_DOWNGRADE, SESSIONS_FULL,
                                    SIGNIN_FAILED, hour_of)
from souk.operators.commands import events
from souk.operators.fold import none_if_nan, ordered_fold
from souk.operators.scan import chunk_width, running_before


def register_sellers(commands: DataFrame, sellers: DataFrame,
                     plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``sign_up`` events; returns ``(outcomes, added_sellers)``.

    An event is valid when its id is set, at most 36 characters, not a stored
    seller and its plan exists. Of the valid events of one id only the first
    succeeds (later ones find it taken), so no fold is needed: the first
    valid ``seq`` per id is found with a partially aggregated ``min``.
    """
    ev = events(commands, "sign_up").select("seq", "seller_id", "plan_id")
    valid = (ev.where(F.col("seller_id").isNotNull() & (F.char_length("seller_id") <= 36))
             .join(plans.select("plan_id"), "plan_id", "left_semi")
             .join(sellers.select("seller_id"), "seller_id", "left_anti"))
    first = valid.groupBy("seller_id").agg(F.min("seq").alias("seq"), F.lit(True).alias("_ok"))
    outcomes = (ev.join(first, ["seller_id", "seq"], "left")
                .select("seq", "seller_id",
                        F.when(F.col("_ok"), OK).otherwise(FAILED).alias("outcome")))
    added = (valid.join(first.select("seller_id", "seq"), ["seller_id", "seq"], "left_semi")
             .select("seller_id", F.lit(0).alias("session_count"), "plan_id"))
    return outcomes, added


def change_plans(commands: DataFrame, sellers: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply ``subscribe`` events; one row per event with the plan after it.

    Accepted moves never lower the session cap, and a refused move asked for a
    cap below the current one, so the cap a seller holds before an event is
    the larger of its initial cap and the caps of all its earlier valid
    events: a running maximum. The plan after an event is that of the last
    accepted event up to it. Both are chunked running aggregates, so a seller
    with most of the events is still processed in parallel.
    """
    ev = events(commands, "subscribe").select("seq", "seller_id", "plan_id")
    caps = plans.select("plan_id", F.col("max_parallel_sessions").alias("cap"))
    start = (sellers.select("seller_id", F.col("plan_id").alias("init_plan"))
             .join(caps.withColumnRenamed("plan_id", "init_plan")
                   .withColumnRenamed("cap", "init_cap"), "init_plan", "left"))
    e = (ev.join(caps, "plan_id", "left")
         .join(start.withColumn("_known", F.lit(True)), "seller_id", "left"))
    valid = F.col("_known").isNotNull() & F.col("cap").isNotNull()
    e = e.withColumn("_valid_cap", F.when(valid, F.col("cap")))
    e = running_before(e, ["seller_id"], "seq", "_valid_cap", "max", "_prev_cap")
    current = F.greatest(F.coalesce("init_cap", F.lit(0)), F.coalesce("_prev_cap", F.lit(0)))
    outcome = (F.when(~valid, FAILED)
               .when(F.col("cap") >= current, OK).otherwise(PLAN_DOWNGRADE))
    e = e.withColumn("outcome", outcome)
    e = e.withColumn("_ok_plan", F.when(F.col("outcome") == OK, F.col("plan_id")))
    e = running_before(e, ["seller_id"], "seq", "_ok_plan", "last", "_plan_after",
                       inclusive=True)
    plan_after = F.when(F.col("_known").isNull(), F.lit(None).cast("bigint")) \
        .otherwise(F.coalesce("_plan_after", "init_plan"))
    return e.select("seq", "seller_id", "outcome", plan_after.alias("plan_id"))


def final_plans(sellers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Sellers with the plan of their last accepted plan change."""
    last = (outcomes.where(F.col("outcome") == OK)
            .groupBy("seller_id").agg(F.max_by("plan_id", "seq").alias("_new_plan")))
    return (sellers.join(last, "seller_id", "left")
            .select("seller_id", "session_count",
                    F.coalesce("_new_plan", "plan_id").alias("plan_id")))


SESSION_SCHEMA = "seq bigint, seller_id string, outcome string, session_count int"


def _session_step(state, row):
    count = int(row["init_count"]) if state is None else state
    cap = none_if_nan(row["cap"])
    if row["command"] == "sign_in":
        if row["credentials_ok"] is not True:
            outcome = SIGNIN_FAILED
        elif cap is None:
            outcome = FAILED
        elif count < cap:
            count, outcome = count + 1, OK
        else:
            outcome = SESSIONS_FULL
    elif count == 0:
        outcome = FAILED
    else:
        count, outcome = count - 1, OK
    return count, {"seq": row["seq"], "seller_id": row["seller_id"], "outcome": outcome,
                   "session_count": count}


def admit_sessions(commands: DataFrame, sellers: DataFrame, plans: DataFrame,
                   width: int | None = None) -> DataFrame:
    """Apply sign-ins, sign-outs and quits; one row per event with the count after.

    Events of unknown sellers are settled without state. Those of known
    sellers are split into sequence chunks of ``width`` (see
    ``sessions_by_chunks``), so a seller with most of the events is still
    processed in parallel.
    """
    ev = events(commands, "sign_in", "sign_out", "quit").select(
        "seq", "command", "seller_id", "credentials_ok")
    start = (sellers.select("seller_id", F.col("session_count").alias("init_count"), "plan_id")
             .join(plans.select("plan_id", F.col("max_parallel_sessions").alias("cap")),
                   "plan_id", "left")
             .drop("plan_id"))
    e = ev.join(start, "seller_id", "left")
    known = e.where(F.col("init_count").isNotNull())
    unknown = e.where(F.col("init_count").isNull()).select(
        "seq", "seller_id",
        F.when(F.col("command") == "sign_in", SIGNIN_FAILED).otherwise(FAILED).alias("outcome"),
        F.lit(None).cast("int").alias("session_count"))
    known = known.select("seller_id", "seq", "command", "credentials_ok", "init_count", "cap")
    return sessions_by_chunks(known, width or chunk_width(known, "seq")).unionByName(unknown)


def _table_step(state, row):
    if state is None:
        top = max(int(row["init_count"]), int(none_if_nan(row["cap"]) or 0))
        state = {"v": np.arange(top + 1), "init": int(row["init_count"])}
    v, cap = state["v"], none_if_nan(row["cap"])
    if row["command"] == "sign_in":
        if row["credentials_ok"] is True and cap is not None:
            state["v"] = np.where(v < cap, v + 1, v)
    else:
        state["v"] = np.where(v != 0, v - 1, v)
    return state, None


def _table_finish(key, state):
    return [{"seller_id": key[0], "chunk": key[1], "init": state["init"],
             "table": [int(x) for x in state["v"]]}]


def _chain_tables(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("chunk")
    count = int(pdf["init"].iloc[0])
    starts = []
    for table in pdf["table"]:
        starts.append(count)
        count = int(table[count])
    return pd.DataFrame({"seller_id": pdf["seller_id"], "chunk": pdf["chunk"],
                         "start": starts})


def sessions_by_chunks(known: DataFrame, width: int) -> DataFrame:
    """Session fold split into sequence chunks of ``width`` per seller.

    From a count of at least zero, the count stays within [0, max(initial,
    cap)], a small domain. Each (seller, chunk) is summarised in parallel by
    its transfer table (the count after the chunk for every count before
    it); the tables of a seller (one per chunk) are chained in chunk order
    to find each chunk's starting count; the chunks are then replayed in
    parallel from those counts. Sellers stored with a negative count (invalid
    rows) are folded whole.
    """
    regular = known.where(F.col("init_count") >= 0).withColumn(
        "chunk", F.floor(F.col("seq") / F.lit(width)).cast("bigint"))
    tables = ordered_fold(regular, ["seller_id", "chunk"], "seq", _table_step,
                          "seller_id string, chunk bigint, init int, table array<int>",
                          finish=_table_finish)
    starts = tables.groupBy("seller_id").applyInPandas(
        _chain_tables, "seller_id string, chunk bigint, start int")
    replay = (regular.join(starts, ["seller_id", "chunk"])
              .withColumn("init_count", F.col("start")).drop("start"))
    chunked = ordered_fold(replay, ["seller_id", "chunk"], "seq", _session_step,
                           SESSION_SCHEMA)
    irregular = ordered_fold(known.where(F.col("init_count") < 0), ["seller_id"], "seq",
                             _session_step, SESSION_SCHEMA)
    return chunked.unionByName(irregular)


def final_session_counts(sellers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Sellers with the session count after their last event."""
    last = (outcomes.where(F.col("session_count").isNotNull())
            .groupBy("seller_id").agg(F.max_by("session_count", "seq").alias("_count")))
    return (sellers.join(last, "seller_id", "left")
            .select("seller_id", F.coalesce("_count", "session_count").alias("session_count"),
                    "plan_id"))


def session_timeline(outcomes: DataFrame, commands: DataFrame, sellers: DataFrame) -> DataFrame:
    """Hourly events, accepted events and last session count per known seller."""
    ts = events(commands, "sign_in", "sign_out", "quit").select("seq", "ts")
    known = sellers.select("seller_id").distinct()
    e = (outcomes.join(known, "seller_id", "left_semi").join(ts, "seq")
         .withColumn("hour", hour_of(F.col("ts"))))
    return e.groupBy("seller_id", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("outcome") == OK, 1)).alias("ok_events"),
        F.max_by("session_count", "seq").cast("int").alias("last_count"))
