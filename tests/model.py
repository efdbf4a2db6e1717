"""Plain sequential models of the jobs, used as brute-force oracles in tests."""

from __future__ import annotations

from collections import defaultdict


def sessionize_model(rows, gap=30, cap=120, unit=60):
    """rows: iterable of (user, micros, tie, payload). Returns {payload: (session_id, active, opens)}.

    Clicks are walked per user in (micros, tie) order; gaps use whole seconds (floor).
    """
    by_user = defaultdict(list)
    for user, micros, tie, payload in rows:
        if user is None or micros is None:
            continue
        by_user[user].append((micros, tie, payload))
    out = {}
    for user, clicks in by_user.items():
        clicks.sort(key=lambda c: (c[0], c[1]))
        index, total, prev = 0, 0, None
        for micros, _tie, payload in clicks:
            sec = micros // 1_000_000
            if prev is None:
                index, total, active, opens = 1, 0, 0, True
            else:
                g = (sec - prev) // unit
                if g <= gap and total + g <= cap:
                    total += g
                    active, opens = g, False
                else:
                    index += 1
                    total, active, opens = 0, 0, True
            prev = sec
            out[payload] = (f"{user}-{index}", active, opens)
    return out
