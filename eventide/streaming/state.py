"""Per-key state machines for streams, run with ``applyInPandasWithState``.

Each function receives one key's new rows of a micro-batch (possibly split in
several pandas chunks), sorts them by the job's order column, and carries a
small state tuple between micro-batches. State lives in Spark's checkpointed
state store, so it survives restarts of the query.

Rows of one key are ordered within a micro-batch; the result equals the table
form when each key's rows arrive in order across micro-batches. A key's rows
of one micro-batch are held together in one Python worker, so when one key is
very busy, bound the micro-batch (``eventide.stream.maxFilesPerTrigger`` for the
runners, ``max_files_per_trigger`` on the stream readers).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

US = 1_000_000


def _rows(chunks: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="mergesort").reset_index(drop=True)


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


# --- fraud: a large payment directly after a tiny one -------------------------

FRAUD_STATE = T.StructType([
    T.StructField("last_txn_id", T.LongType()),
    T.StructField("flag_txn_id", T.LongType()),
    T.StructField("flag_ts_us", T.LongType()),
])

FRAUD_OUTPUT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("prev_txn_id", T.LongType()),
])


def fraud_detector(small: float, large: float, within_us: int | None):
    """State: the last transaction id seen and the pending tiny payment, if any.

    With ``within_us`` the tiny payment expires: an event-time timeout frees
    the account's state once the watermark passes its deadline.
    """

    def detect(key, chunks, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        last_id, flag_id, flag_ts = state.get if state.exists else (None, None, None)
        batch = _rows(chunks, ["txn_id"])
        out = []
        for row in batch.itertuples(index=False):
            if last_id is not None and row.txn_id <= last_id:
                continue
            amount = None if pd.isna(row.amount) else float(row.amount)
            ts_us = _micros(row.ts)
            if (flag_id is not None and amount is not None and amount > large
                    and (within_us is None or ts_us < flag_ts + within_us)):
                out.append((key[0], row.txn_id, row.ts, amount, flag_id))
            if amount is not None and amount < small:
                flag_id, flag_ts = row.txn_id, ts_us
            else:
                flag_id, flag_ts = None, None
            last_id = row.txn_id
        state.update((last_id, flag_id, flag_ts))
        if within_us is not None and flag_id is not None:
            state.setTimeoutTimestamp(max((flag_ts + within_us) // 1000, state.getCurrentWatermarkMs() + 1))
        if out:
            yield pd.DataFrame(out, columns=FRAUD_OUTPUT.fieldNames())

    return detect


# --- running count of a driver's events ----------------------------------------

COUNT_STATE = T.StructType([T.StructField("count", T.LongType())])

COUNT_OUTPUT = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("ingest_time", T.TimestampType()),
])


def running_counter(key, chunks, state: GroupState):
    """Emit every event with its driver's count so far (state: the count)."""
    count = state.get[0] if state.exists else 0
    batch = _rows(chunks, ["ingest_time"])
    if batch.empty:
        return
    counts = count + pd.RangeIndex(1, len(batch) + 1)
    state.update((int(counts[-1]),))
    yield pd.DataFrame({"driver_id": key[0], "event_count": counts.astype("int64"),
                        "ride_id": batch["ride_id"], "is_start": batch["is_start"],
                        "ingest_time": batch["ingest_time"]})


# --- one slot per side: pairing START events with fares ------------------------

ITEM_FIELDS = [
    ("start_time", T.TimestampType()), ("start_lon", T.FloatType()), ("start_lat", T.FloatType()),
    ("end_lon", T.FloatType()), ("end_lat", T.FloatType()), ("passenger_cnt", T.ShortType()),
    ("taxi_id", T.LongType()), ("driver_id", T.LongType()), ("ride_ingest_time", T.TimestampType()),
    ("fare_start_time", T.TimestampType()), ("payment_type", T.StringType()), ("tip", T.FloatType()),
    ("tolls", T.FloatType()), ("total_fare", T.FloatType()), ("fare_ingest_time", T.TimestampType()),
    ("fare_driver_id", T.LongType()),
]
RIDE_PART = [n for n, _ in ITEM_FIELDS[:9]]
FARE_PART = [n for n, _ in ITEM_FIELDS[9:]]

PAIR_STATE = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("ingest_time", T.TimestampType())]
                          + [T.StructField(n, t) for n, t in ITEM_FIELDS])

PAIR_OUTPUT = T.StructType([T.StructField("ride_id", T.LongType())]
                           + [T.StructField(n, t) for n, t in ITEM_FIELDS if n != "fare_driver_id"])


def _typed(v, dtype: T.DataType):
    """A pandas cell as a plain Python value of the Spark type (pandas widens nullable ints to float)."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(v)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(v)
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    if isinstance(dtype, T.TimestampType):
        return pd.Timestamp(v).to_pydatetime()
    return v


_ITEM_TYPES = dict(ITEM_FIELDS)


def slot_matcher(key, chunks, state: GroupState):
    """Pair a ride's START with its fare; a newer waiting item replaces an older one."""
    return _match_slots(key, chunks, state, None)


def expiring_slot_matcher(max_wait_us: int):
    """:func:`slot_matcher` whose waiting item is dropped once the watermark on
    arrival time passes its arrival plus ``max_wait_us``."""

    def match(key, chunks, state: GroupState):
        return _match_slots(key, chunks, state, max_wait_us)

    return match


def _match_slots(key, chunks, state: GroupState, max_wait_us: int | None):
    if state.hasTimedOut:
        state.remove()
        return
    waiting = dict(zip(PAIR_STATE.fieldNames(), state.get)) if state.exists else None
    batch = _rows(chunks, ["ingest_time", "kind"])
    out = []
    for row in batch.to_dict("records"):
        if waiting is not None and waiting["kind"] != row["kind"]:
            ride, fare = (waiting, row) if waiting["kind"] == 0 else (row, waiting)
            out.append([key[0]] + [_typed(ride[n], _ITEM_TYPES[n]) for n in RIDE_PART]
                       + [_typed(fare[n], _ITEM_TYPES[n]) for n in FARE_PART if n != "fare_driver_id"])
            waiting = None
        else:
            waiting = row
    if waiting is None:
        if state.exists:
            state.remove()
    else:
        state.update(tuple(_typed(waiting[f.name], f.dataType) for f in PAIR_STATE.fields))
        if max_wait_us is not None:
            deadline_ms = (_micros(waiting["ingest_time"]) + max_wait_us) // 1000
            state.setTimeoutTimestamp(max(deadline_ms, state.getCurrentWatermarkMs() + 1))
    if out:
        yield pd.DataFrame(out, columns=PAIR_OUTPUT.fieldNames())


# --- control stream: a word is blocked once its control entry arrived ----------

CONTROL_STATE = T.StructType([T.StructField("blocked_from", T.LongType())])


def control_gate(key, chunks, state: GroupState):
    """Pass word rows (kind 0) unless a control row (kind 1) with a smaller seq was seen."""
    blocked = state.get[0] if state.exists else None
    batch = _rows(chunks, ["seq"])
    keep = []
    for row in batch.itertuples(index=False):
        if row.kind == 1:
            blocked = row.seq if blocked is None else min(blocked, row.seq)
        elif blocked is None or row.seq < blocked:
            keep.append((row.seq, row.ts, row.word))
    if blocked is not None:
        state.update((int(blocked),))
    if keep:
        yield pd.DataFrame(keep, columns=["seq", "ts", "word"])
