"""The per-chunk summary kernel on hand-built chunks (no Spark)."""

from __future__ import annotations

import numpy as np

from trailmark.operators.sessions import SessionRule, summarize_chunks

RULE = SessionRule.minutes(30, 120)


def summary(chunks):
    vals = np.concatenate([np.asarray(c, np.int64) for c in chunks])
    offs = np.cumsum([0] + [len(c) for c in chunks]).astype(np.int64)
    out = summarize_chunks(vals, offs, RULE)
    return {k: v.to_pylist() for k, v in out.items()}


def test_head_only_chunk_keeps_its_gaps():
    # Clicks at 0, 10, 25 and 40 minutes: no break, so the whole chunk is head.
    s = summary([[0, 600, 1500, 2400]])
    assert s["has_tail"] == [False]
    assert s["head_span"] == [40]
    assert s["head_p"] == [[10, 25, 40]]
    assert s["head_sec"] == [[600, 1500, 2400]]
    assert s["tail_resets"] == [[]]


def test_break_starts_the_tail_and_the_cap_cuts_it():
    # A 31-minute gap, then clicks every 30 minutes: the tail opens at the break and the cap
    # (total over 120) cuts again at the fifth gap.
    t0 = 31 * 60
    tail = [t0 + 1800 * k for k in range(7)]
    s = summary([[0] + tail])
    assert s["has_tail"] == [True]
    assert s["head_span"] == [0]
    assert s["tail_opens"] == [2]
    assert s["tail_resets"] == [[tail[5]]]
    assert s["tail_exit"] == [30]


def test_sub_minute_clicks_add_nothing():
    s = summary([[59 * k for k in range(100)]])
    assert s["head_span"] == [0] and s["head_p"] == [[]]
    assert s["first_sec"] == [0] and s["last_sec"] == [59 * 99]


def test_many_chunks_at_once():
    s = summary([[0], [0, 3600], [100, 200, 7300]])
    assert s["has_tail"] == [False, True, True]
    assert s["tail_opens"] == [0, 1, 1]
    assert s["first_sec"] == [0, 0, 100] and s["last_sec"] == [0, 3600, 7300]
