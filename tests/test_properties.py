"""Ordered per-key jobs against plain simulations of their state machines, on random input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import joins, payments
from eventide.sources.schemas import FARE_SCHEMA, RIDE_SCHEMA, TXN_SCHEMA, WORD_SCHEMA

T0 = dt.datetime(2026, 3, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ride(ride_id, second):
    t = T0 + dt.timedelta(seconds=second)
    return (ride_id, True, t, dt.datetime(1970, 1, 1), -73.9, 40.7, -73.95, 40.75, 1, 7, 9, t)


def _fare(ride_id, second):
    t = T0 + dt.timedelta(seconds=second)
    return (ride_id, 7, 9, t, "CARD", 1.0, 0.0, 10.0, t)


def simulate_pairs(items):
    """One waiting slot per ride: items are (ride_id, kind, second), kind 0 ride, 1 fare."""
    out, slots = [], {}
    for ride_id, kind, sec in sorted(items, key=lambda i: (i[0], i[2], i[1])):
        waiting = slots.get(ride_id)
        if waiting is not None and waiting[0] != kind:
            r, f = (waiting[1], sec) if waiting[0] == 0 else (sec, waiting[1])
            out.append((ride_id, r, f))
            slots[ride_id] = None
        else:
            slots[ride_id] = (kind, sec)
    return sorted(out)


def _pairs(spark, items):
    rides = spark.createDataFrame([_ride(r, s) for r, k, s in items if k == 0], RIDE_SCHEMA)
    fares = spark.createDataFrame([_fare(r, s) for r, k, s in items if k == 1], FARE_SCHEMA)
    got = joins.pair_rides_fares(rides, fares).collect()
    return sorted((r["ride_id"], int((r["ride_ingest_time"] - T0).total_seconds()),
                   int((r["fare_ingest_time"] - T0).total_seconds())) for r in got)


def test_worked_pairing_sequences(spark):
    # R1 R2 F1 F2 -> (R2, F1); R1 F1 F2 R2 -> (R1, F1), (R2, F2); R1 F1 R2 -> (R1, F1); F1 R1 -> (R1, F1)
    cases = {1: [(1, 0, 1), (1, 0, 2), (1, 1, 3), (1, 1, 4)],
             2: [(2, 0, 1), (2, 1, 2), (2, 1, 3), (2, 0, 4)],
             3: [(3, 0, 1), (3, 1, 2), (3, 0, 3)],
             4: [(4, 1, 1), (4, 0, 2)]}
    items = [i for seq in cases.values() for i in seq]
    assert _pairs(spark, items) == [(1, 2, 3), (2, 1, 2), (2, 4, 3), (3, 1, 2), (4, 2, 1)]


items_strategy = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 1), st.integers(0, 30)),
                          min_size=1, max_size=25, unique_by=lambda i: (i[0], i[2]))


@SETTINGS
@given(items=items_strategy)
def test_pairing_matches_simulation(spark, items):
    assert _pairs(spark, items) == simulate_pairs(items)


def simulate_fraud(rows, small=1.0, large=500.0):
    alerts, flag = [], {}
    for txn_id, account, amount in sorted(rows):
        if flag.get(account) and amount is not None and amount > large:
            alerts.append(txn_id)
        flag[account] = amount is not None and amount < small
    return sorted(alerts)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.sampled_from([0.5, 1.0, 20.0, 500.0, 600.0, None])),
                     min_size=1, max_size=30))
def test_fraud_matches_simulation(spark, rows):
    data = [(i + 1, acct, T0 + dt.timedelta(seconds=i), amt) for i, (acct, amt) in enumerate(rows)]
    # Re-deliveries: every third transaction arrives twice.
    data += [d for d in data if d[0] % 3 == 0]
    got = sorted(r["txn_id"] for r in payments.fraud_alerts(spark.createDataFrame(data, TXN_SCHEMA)).collect())
    assert got == simulate_fraud([(d[0], d[1], d[3]) for d in data[:len(rows)]])


@SETTINGS
@given(events=st.lists(st.tuples(st.booleans(), st.sampled_from(["a", "b", "B", "a ", ""])),
                       min_size=1, max_size=30))
def test_control_filter_matches_simulation(spark, events):
    words, control, blocked, passed = [], [], set(), []
    for seq, (is_control, word) in enumerate(events, start=1):
        row = (seq, T0 + dt.timedelta(seconds=seq), word)
        if is_control:
            control.append(row)
            blocked.add(word)
        else:
            words.append(row)
            if word not in blocked:
                passed.append(seq)
    w = spark.createDataFrame(words, WORD_SCHEMA)
    c = spark.createDataFrame(control, WORD_SCHEMA)
    got = sorted(r["seq"] for r in joins.control_stream_filter(w, c).collect())
    assert got == passed
