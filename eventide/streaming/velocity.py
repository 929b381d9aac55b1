"""What an account did lately, kept in the state of a stream as a list that forgets by itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

MICRO = 1_000_000
HISTORY_STATE = T.StructType([T.StructField("history", T.BinaryType())])
VELOCITY_OUTPUT = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("account_id", T.LongType()), T.StructField("at", T.LongType()),
    T.StructField("amount", T.DoubleType()), T.StructField("prior_txns", T.LongType()), T.StructField("prior_spend", T.DoubleType()),
    T.StructField("prior_tiny", T.LongType())])


def prior_activity(history: np.ndarray, new: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the window before each of the ``new`` transactions, as far as arrived by then.

    Rows are (time, amount, is tiny), ``history`` by time and ``new`` by arrival. Returns a row of (number, amount,
    tiny ones) for each new transaction, and the history with them. Stretches that arrive in order of
    time are taken together; a late transaction is looked up and put in its place alone.
    """
    found = np.zeros((len(new), 3), dtype=np.int64)
    latest = np.maximum.accumulate(np.append(history[-1:, 0], new[:, 0]))[-len(new):]
    late = new[:, 0] < latest
    cuts = np.flatnonzero(late | np.append(True, late[:-1]))
    for start, end in zip(cuts, np.append(cuts[1:], len(new))):
        stretch = new[start:end]
        if not late[start]:
            history = np.concatenate([history, stretch])
        sums = np.concatenate([np.zeros((1, 3), dtype=np.int64), np.cumsum(np.column_stack([np.ones(len(history), dtype=np.int64), history[:, 1:]]), axis=0)])
        upto, since = (np.searchsorted(history[:, 0], stretch[:, 0] - back) for back in (0, window))
        found[start:end] = sums[upto] - sums[since]
        if late[start]:
            history = np.insert(history, upto[0], stretch[0], axis=0)
    return found, history


def velocity_tracker(window_us: int):
    """State: the account's transactions that can still count, as packed 64-bit numbers."""

    def track(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        chunks = list(chunks)
        rows = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        order = rows["txn_id"].to_numpy().argsort()
        txn_id, at, amount = (rows[name].to_numpy()[order] for name in ("txn_id", "at", "amount"))
        history = np.frombuffer(state.get[0], dtype="<i8").reshape(-1, 3) if state.exists else np.empty((0, 3), dtype=np.int64)
        known = np.isfinite(amount)
        new = np.column_stack([at.astype(np.int64), np.rint(np.where(known, amount, 0) * MICRO).astype(np.int64), (amount < 1).astype(np.int64)])
        found, history = prior_activity(history, new, window_us)
        # Later rows are not older than the watermark, so they look back no further than this.
        history = history[np.searchsorted(history[:, 0], state.getCurrentWatermarkMs() * 1000 - window_us):]
        if len(history):
            state.update((history.astype("<i8").tobytes(),))
            state.setTimeoutTimestamp(max((int(history[-1, 0]) + window_us) // 1000, state.getCurrentWatermarkMs()) + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"txn_id": txn_id, "account_id": key[0], "at": at, "amount": amount, "prior_txns": found[:, 0],
                            "prior_spend": np.round(found[:, 1] / MICRO, 2), "prior_tiny": found[:, 2]})

    return track
