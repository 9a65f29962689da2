"""Change-log folding checked against a plain Python replay, on hand cases and real tables."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from strata.operators.frequency import apply_changes
from strata.plans import change_jobs
from tests.helpers import write_table

SCHEMA = "update_id long, ts timestamp, term string, op string, amount long"
T0 = datetime.datetime(2026, 1, 1)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def replay(rows):
    """Apply distinct changes in (ts, update_id) order, one at a time."""
    seen, ordered = set(), []
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        if r[0] not in seen:
            seen.add(r[0])
            ordered.append(r)
    state, rejected = {}, set()
    for uid, _, term, op, amount in ordered:
        if op not in ("inc", "dec", "set", "remove") or (op != "remove" and (amount is None or amount < 0)):
            rejected.add(uid)
        elif op == "inc":
            state[term] = state.get(term, 0) + amount
        elif op == "set":
            state[term] = amount
        elif op == "remove":
            state.pop(term, None)
        elif term not in state or state[term] < amount:
            rejected.add(uid)
        else:
            state[term] -= amount
            if state[term] == 0:
                del state[term]
    return state, rejected


def run(spark, workdir, rows):
    write_table(spark, workdir, "count_updates", rows, SCHEMA)
    counts, rejected = change_jobs.final_counts(spark, workdir)
    return {r.term: r.cnt for r in counts.collect()}, {r.update_id for r in rejected.collect()}


def test_decrement_rules(spark, workdir):
    rows = [
        (1, at(0), "a", "inc", 2), (2, at(1), "b", "inc", 2), (3, at(2), "c", "inc", 1),
        (4, at(3), "c", "dec", 2), (5, at(4), "c", "dec", 1), (6, at(5), "d", "dec", 1),
        (7, at(6), "e", "set", 0), (8, at(7), "a", "INC", 1), (9, at(8), "a", "inc", None),
        (10, at(9), "b", "inc", -1), (11, at(10), "b", "remove", None), (11, at(10), "b", "remove", None),
    ]
    counts, rejected = run(spark, workdir, rows)
    assert counts == {"a": 2, "e": 0}
    assert rejected == {4, 6, 8, 9, 10}


def test_late_change_is_applied_in_time_order(spark, workdir):
    # update 3 arrives after 2 but happened before it
    rows = [(1, at(0), "x", "inc", 1), (2, at(10), "x", "dec", 2), (3, at(5), "x", "inc", 1)]
    counts, rejected = run(spark, workdir, rows)
    assert counts == {} and rejected == set()


def test_segments_across_many_hours(spark, workdir):
    rows, uid = [], 0
    for hour in range(30):
        for op, amount in (("inc", 3), ("dec", 2), ("dec", 5), ("set", hour) if hour % 7 == 0 else ("inc", 1)):
            uid += 1
            rows.append((uid, at(hour * 60 + uid % 50), "hot", op, amount))
    counts, rejected = run(spark, workdir, rows)
    state, want_rejected = replay(rows)
    assert counts == state and rejected == want_rejected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tables_match_replay(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip("table folder absent")
    raw = pd.read_parquet(os.path.join(tables, "count_updates.parquet"))
    rows = [
        (int(r.update_id), r.ts, r.term, r.op, None if pd.isna(r.amount) else int(r.amount))
        for r in raw.itertuples()
    ]
    state, want_rejected = replay(rows)
    counts, rejected = change_jobs.final_counts(spark, tables)
    assert {r.term: r.cnt for r in counts.collect()} == state
    assert {r.update_id for r in rejected.collect()} == want_rejected
    top = change_jobs.frequency_top(spark, tables).collect()
    want_top = sorted(state.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.term, r.cnt) for r in top] == want_top
    shares = change_jobs.relative_frequency(spark, tables).collect()
    total = sum(state.values())
    assert all(abs(r.freq - r.cnt / total) < 1e-12 for r in shares)


def test_large_amounts_stay_exact_beside_a_removal(spark):
    amount = 2**53 + 1  # the first integer that a double can't hold
    rows = [(1, at(0), "a", "set", 5), (2, at(1), "a", "remove", None), (3, at(2), "a", "inc", amount), (4, at(3), "b", "inc", amount)]
    applied, _ = apply_changes(spark.createDataFrame(rows, SCHEMA))
    assert {r.term: r.cnt for r in applied.collect()} == {"a": amount, "b": amount}


def test_history_gives_the_counts_of_every_moment(spark, workdir):
    rng = np.random.default_rng(11)
    ops = rng.choice(["inc", "dec", "set", "remove", "dec"], 400)
    rows = [  # several changes share a time, and times spread over many hours
        (i, at(int(rng.integers(0, 60)) * 17), str(rng.choice(["a", "b", "c"])), str(op), None if op == "remove" else int(rng.integers(0, 4)))
        for i, op in enumerate(ops)
    ]
    write_table(spark, workdir, "count_updates", [*rows, *rows[:20]], SCHEMA)
    history = [tuple(r) for r in change_jobs.count_history_job(spark, workdir).collect()]
    for moment in sorted({r[1] for r in rows}):
        expected, _ = replay([r for r in rows if r[1] <= moment])
        assert {t: n for t, n, start, end in history if start <= moment and (end is None or end > moment)} == expected
    by_term = sorted(history, key=lambda r: (r[0], r[2]))
    for (term, n, _, end), (other, m, start, _) in zip(by_term, by_term[1:]):
        assert term != other or end < start or (end == start and n != m)


def test_history_ends_with_the_count_table(spark, sf001):
    last = {r.term: r.cnt for r in change_jobs.count_history_job(spark, sf001).where("valid_to IS NULL").collect()}
    assert last == {r.term: r.cnt for r in change_jobs.update_counts(spark, sf001).collect()}
