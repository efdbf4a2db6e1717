"""Sessionization with an inactivity gap and a cap on a session's total time.

The rule, per user and in time order: a click's gap is the difference of its whole epoch seconds
and those of the user's previous click, in whole units (minutes by default, truncated). The gap is
added to the session total. The click stays in the current session while ``gap <= gap_limit`` and
``total <= cap``; otherwise it opens the next session and the total restarts at 0. The user's first
click opens session 1. The session id is ``<user>-<index>``; a click's active time is its gap when
it stays and 0 when it opens a session.

The cap makes the rule sequential (where one session is cut decides where the next one is cut),
so neither ``session_window`` nor a fixed window frame can express it. Sending each user's whole
history to one task would not scale either: one crawler can own a third of all clicks. The plan
therefore splits every user's history into chunks of ``chunk_seconds`` (one UTC day by default), and days
with very many clicks further (see ``trailmark.operators.chunks``):

1. **Summaries.** The click seconds alone (a narrow projection) are hash-partitioned by
   (user, chunk), sorted, and summarized by a vectorized ``mapInArrow`` step that streams the
   sorted rows. A summary records everything the chunk's outcome depends on: its first and
   last second, the gaps inside its *head* (the clicks before its first inactivity break, where
   the outcome still depends on the state entering the chunk), and the fixed outcome of its
   *tail* (everything from the first break on, which restarts the state).
2. **Chain.** The summaries, one row per chunk, are grouped by user and walked in order, carrying
   the session total and index from chunk to chunk. This is the only sequential step, and it sees
   one row per user-day, not one per click. It emits, per chunk, whether its first click opens a
   session, that click's session index, its gap, and the seconds at which the cap cuts sessions.
3. **Assignment.** Each chunk's state is added to the chunk as one extra row that sorts before
   its clicks, and the clicks are numbered with built-in window functions partitioned by
   (user, chunk): ``first`` hands every click its chunk's state, ``lag`` gives each gap, and a
   running sum of session openings gives the index.

The full click rows are shuffled once and sorted once (by user and chunk, then time, for step
3); step 1 shuffles three narrow columns and step 2 one row per chunk. No step holds more than one chunk of
clicks.

Clicks with equal time keep the order of the tie-break columns; rows equal in time and tie-break
must be copies of each other for the result to be deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.time import epoch_seconds
from trailmark.operators.chunks import with_chunks

DAY_SECONDS = 86_400


@dataclass(frozen=True)
class SessionRule:
    """Thresholds of a session rule, in units of ``unit_seconds`` (60 = minutes, 1 = seconds)."""

    gap: int = 30
    cap: int = 120
    unit_seconds: int = 60

    @staticmethod
    def minutes(gap: int = 30, cap: int = 120) -> "SessionRule":
        return SessionRule(gap, cap, 60)

    @staticmethod
    def seconds(gap: int = 1800, cap: int = 7200) -> "SessionRule":
        return SessionRule(gap, cap, 1)


# ---------------------------------------------------------------------------------------------
# Step 1: per-chunk summaries (vectorized over every chunk of an Arrow batch).
# ---------------------------------------------------------------------------------------------

def _list_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat int64 values and 0-based offsets of a list array."""
    offsets = arr.offsets.to_numpy().astype(np.int64)
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values, offsets - offsets[0]


def _list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def summarize_chunks(vals: np.ndarray, offs: np.ndarray, rule: SessionRule) -> dict[str, pa.Array]:
    """Summaries of chunks: ``vals`` holds every chunk's click seconds, sorted within each
    chunk, and chunk ``i`` spans ``vals[offs[i]:offs[i + 1]]``."""
    starts, ends = offs[:-1], offs[1:]
    m, n = len(starts), len(vals)
    if m == 0:
        empty = np.zeros(0, np.int64)
        return dict(first_sec=pa.array(empty), last_sec=pa.array(empty), head_span=pa.array(empty),
                    has_tail=pa.array(np.zeros(0, bool)), tail_exit=pa.array(empty),
                    tail_opens=pa.array(empty), head_p=_list_array(empty, empty),
                    head_sec=_list_array(empty, empty), tail_resets=_list_array(empty, empty))
    pos = np.arange(n)
    sizes = ends - starts
    chunk_of = np.repeat(np.arange(m), sizes)
    is_start = np.zeros(n, bool)
    is_start[starts] = True

    gaps = np.zeros(n, np.int64)
    gaps[1:] = (vals[1:] - vals[:-1]) // rule.unit_seconds
    gaps[is_start] = 0
    brk = (gaps > rule.gap) & ~is_start

    # Head: from the chunk's first click up to (excluding) its first inactivity break.
    first_brk = np.minimum.reduceat(np.where(brk, pos, n), starts)
    head_end = np.minimum(first_brk, ends)
    in_head = pos < head_end[chunk_of]
    head_gaps = np.where(in_head, gaps, 0)
    cum = np.cumsum(head_gaps)
    prefix = cum - cum[starts][chunk_of]          # gaps summed since the chunk's first click
    head_span = prefix[head_end - 1]
    # The cap can only cut at a click whose gap is positive: keep those points only.
    head_pts = in_head & (gaps > 0)
    head_counts = np.add.reduceat(head_pts.astype(np.int64), starts)

    # Tail: segments that each open at a break; their outcome does not depend on earlier chunks.
    in_tail = ~in_head
    has_tail = head_end < ends
    seg_start = np.maximum.accumulate(np.where(brk, pos, 0))
    cum_all = np.cumsum(gaps)
    since = np.where(in_tail, cum_all - cum_all[seg_start], 0)   # total since the segment opened
    total = since.copy()
    reset = np.zeros(n, bool)
    over = in_tail & (since > rule.cap)
    if over.any():
        brk_pos = pos[brk]
        for s0 in np.unique(seg_start[over]):
            k = np.searchsorted(brk_pos, s0, side="right")
            e = min(brk_pos[k] if k < len(brk_pos) else n, ends[chunk_of[s0]])
            sub = since[s0:e]
            base = 0
            while True:
                j = int(np.searchsorted(sub, base + rule.cap, side="right"))
                if j >= len(sub):
                    break
                reset[s0 + j] = True
                base = sub[j]
                total[s0 + j:e] = sub[j:] - base
    tail_opens = np.add.reduceat((brk | reset).astype(np.int64), starts)
    tail_exit = np.where(has_tail, total[ends - 1], 0)
    reset_counts = np.add.reduceat(reset.astype(np.int64), starts)

    return dict(
        first_sec=pa.array(vals[starts]),
        last_sec=pa.array(vals[ends - 1]),
        head_span=pa.array(head_span),
        has_tail=pa.array(has_tail),
        tail_exit=pa.array(tail_exit),
        tail_opens=pa.array(tail_opens),
        head_p=_list_array(prefix[head_pts], head_counts),
        head_sec=_list_array(vals[head_pts], head_counts),
        tail_resets=_list_array(vals[reset], reset_counts),
    )


# ---------------------------------------------------------------------------------------------
# Step 2: the chain over one user's chunk summaries, in chunk order.
# ---------------------------------------------------------------------------------------------

class ChunkChain:
    """Carries the session state from chunk to chunk; rows arrive sorted by (user, chunk).

    Vectorized over a batch of chunk summaries. A chunk whose first click follows an inactivity
    break (or is the user's first) starts from a known state; the others depend on the chunk
    before them and are resolved in rounds, each round settling every chunk whose predecessor is
    settled. Python only walks the head of a chunk where the cap can actually cut it.
    """

    def __init__(self, rule: SessionRule):
        self.rule = rule
        self.user = None
        self.started = False
        self.exit_total = 0
        self.last_sec = 0
        self.index = 0

    def _walk_head(self, state: int, pts: np.ndarray, secs: np.ndarray) -> tuple[int, list[int]]:
        """Cuts made by the cap in a head entered with total ``state``; returns the prefix at the
        last cut (relative to the state) and the cut seconds."""
        base = -state
        cuts: list[int] = []
        while True:
            j = int(np.searchsorted(pts, base + self.rule.cap, side="right"))
            if j >= len(pts):
                return base, cuts
            cuts.append(int(secs[j]))
            base = int(pts[j])

    def run(self, batch: pa.RecordBatch, user_col: str) -> dict[str, pa.Array]:
        rule = self.rule
        m = batch.num_rows
        users = np.asarray(batch.column(user_col).to_pylist(), dtype=object)
        first_sec = batch.column("first_sec").to_numpy()
        last_sec = batch.column("last_sec").to_numpy()
        span = batch.column("head_span").to_numpy()
        has_tail = batch.column("has_tail").to_numpy(zero_copy_only=False)
        tail_exit = batch.column("tail_exit").to_numpy()
        tail_opens = batch.column("tail_opens").to_numpy()
        hp_vals, hp_offs = _list_parts(batch.column("head_p"))
        hs_vals, _ = _list_parts(batch.column("head_sec"))
        tr_vals, tr_offs = _list_parts(batch.column("tail_resets"))
        if m == 0:
            empty = np.zeros(0, np.int64)
            return dict(_open0=pa.array(np.zeros(0, bool)), _idx0=pa.array(empty),
                        _gap0=pa.array(empty), _cuts=_list_array(empty, empty),
                        _exit=pa.array(empty), _last=pa.array(empty), _idx_end=pa.array(empty))

        new_user = np.ones(m, bool)
        new_user[1:] = users[1:] != users[:-1]
        continues = self.started and users[0] == self.user
        new_user[0] = not continues
        prev_last = np.empty(m, np.int64)
        prev_last[1:] = last_sec[:-1]
        prev_last[0] = self.last_sec if continues else 0
        gap0 = (first_sec - prev_last) // rule.unit_seconds
        independent = new_user | (gap0 > rule.gap)

        state = np.zeros(m, np.int64)
        open0 = np.zeros(m, bool)
        head_cuts = np.zeros(m, np.int64)
        exit_total = np.zeros(m, np.int64)
        settled = np.zeros(m, bool)
        cut_chunks: list[np.ndarray] = []
        cut_secs: list[np.ndarray] = []

        def settle(idx: np.ndarray, s: np.ndarray) -> None:
            state[idx] = s
            head_exit = s + span[idx]
            walk = head_exit > rule.cap
            for k in np.nonzero(walk)[0]:
                i = idx[k]
                pts = hp_vals[hp_offs[i]:hp_offs[i + 1]]
                base, cuts = self._walk_head(int(s[k]), pts, hs_vals[hp_offs[i]:hp_offs[i + 1]])
                head_exit[k] = span[i] - base
                head_cuts[i] = len(cuts)
                if cuts:
                    cut_chunks.append(np.full(len(cuts), i, np.int64))
                    cut_secs.append(np.asarray(cuts, np.int64))
            exit_total[idx] = np.where(has_tail[idx], tail_exit[idx], head_exit)
            settled[idx] = True

        ind = np.nonzero(independent)[0]
        open0[ind] = True
        settle(ind, np.zeros(len(ind), np.int64))
        pending = np.nonzero(~independent)[0]
        if len(pending) and pending[0] == 0:
            t = self.exit_total + gap0[0]
            open0[0] = t > rule.cap
            settle(np.array([0]), np.array([0 if t > rule.cap else t], np.int64))
            pending = pending[1:]
        while len(pending):
            ready = pending[settled[pending - 1]]
            t = exit_total[ready - 1] + gap0[ready]
            over = t > rule.cap
            open0[ready[over]] = True
            settle(ready, np.where(over, 0, t))
            pending = pending[~settled[pending]]

        opens = open0.astype(np.int64) + head_cuts + np.where(has_tail, tail_opens, 0)
        run_start = np.maximum.accumulate(np.where(new_user, np.arange(m), 0))
        cum = np.cumsum(opens)
        before = cum - opens - (cum[run_start] - opens[run_start])
        base = np.where(run_start == 0, self.index if continues else 0, 0)
        idx0 = base + before + open0

        self.started = True
        self.user = users[-1]
        self.exit_total = int(exit_total[-1])
        self.last_sec = int(last_sec[-1])
        self.index = int(idx0[-1] - open0[-1] + opens[-1])

        tail_chunks = np.repeat(np.arange(m), np.diff(tr_offs))
        all_chunks = np.concatenate(cut_chunks + [tail_chunks])
        all_secs = np.concatenate(cut_secs + [tr_vals])
        order = np.argsort(all_chunks, kind="stable")
        counts = np.bincount(all_chunks, minlength=m)
        return dict(
            _open0=pa.array(open0),
            _idx0=pa.array(idx0.astype(np.int64)),
            _gap0=pa.array(gap0, mask=new_user),
            _cuts=_list_array(all_secs[order], counts),
            _exit=pa.array(exit_total),
            _last=pa.array(last_sec.astype(np.int64)),
            _idx_end=pa.array((idx0 - open0 + opens).astype(np.int64)),
        )


# ---------------------------------------------------------------------------------------------
# The Spark plan.
# ---------------------------------------------------------------------------------------------

def _summaries(keys: DataFrame, user: str, rule: SessionRule) -> DataFrame:
    user_type = keys.schema[user].dataType.simpleString()
    schema = (f"`{user}` {user_type}, _chunk bigint, first_sec bigint, last_sec bigint, "
              "head_span bigint, has_tail boolean, tail_exit bigint, tail_opens bigint, "
              "head_p array<bigint>, head_sec array<bigint>, tail_resets array<bigint>")

    def emit(users: pa.Array, chunks: np.ndarray, secs: np.ndarray,
             starts: np.ndarray) -> pa.RecordBatch:
        offs = np.append(starts, len(secs)).astype(np.int64)
        starts = np.asarray(starts, np.int64)
        cols = summarize_chunks(secs, offs, rule)
        return pa.RecordBatch.from_arrays(
            [users.take(pa.array(starts)), pa.array(chunks[starts])] + list(cols.values()),
            names=[user, "_chunk"] + list(cols.keys()))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by (user, chunk, second). A chunk may span many batches: its
        # pieces are held until the next chunk starts and joined once, so a crawler's long
        # chunk costs linear time.
        pieces: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        key = None

        def flush() -> pa.RecordBatch:
            users = pa.concat_arrays([p[0] for p in pieces])
            secs = np.concatenate([p[2] for p in pieces])
            chunks = np.concatenate([p[1] for p in pieces])
            return emit(users, chunks, secs, np.array([0]))

        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            users = b.column(user)
            chunks = b.column("_chunk").to_numpy()
            secs = b.column("_sec").to_numpy()
            new = np.zeros(n, bool)
            if n > 1:
                new[1:] = (np.asarray(pc.not_equal(users.slice(1), users.slice(0, n - 1)))
                           | (chunks[1:] != chunks[:-1]))
            new[0] = key is None or key != (users[0].as_py(), int(chunks[0]))
            starts = np.nonzero(new)[0]
            if len(starts) == 0:
                pieces.append((users, chunks, secs))
                continue
            head = starts[0]
            if pieces:
                if head:
                    pieces.append((users.slice(0, head), chunks[:head], secs[:head]))
                yield flush()
            last = starts[-1]
            if last > head:
                yield emit(users.slice(head, last - head), chunks[head:last], secs[head:last],
                           starts[:-1] - head)
            pieces = [(users.slice(last), chunks[last:], secs[last:])]
            key = (users[last].as_py(), int(chunks[last]))
        if pieces:
            yield flush()

    ordered = keys.repartition(user, "_chunk").sortWithinPartitions(user, "_chunk", "_sec")
    return ordered.mapInArrow(summarize, schema)


def _chain(summaries: DataFrame, user: str, rule: SessionRule) -> DataFrame:
    user_type = summaries.schema[user].dataType.simpleString()
    schema = (f"`{user}` {user_type}, _chunk bigint, _open0 boolean, _idx0 bigint, "
              "_gap0 bigint, _cuts array<bigint>, _exit bigint, _last bigint, _idx_end bigint")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = ChunkChain(rule)
        for b in batches:
            cols = walker.run(b, user)
            yield pa.RecordBatch.from_arrays(
                [b.column(user), b.column("_chunk")] + list(cols.values()),
                names=[user, "_chunk"] + list(cols.keys()))

    ordered = summaries.repartition(user).sortWithinPartitions(user, "_chunk")
    return ordered.mapInArrow(chain, schema)


def _prepare(df: DataFrame, user: str, ts: str, chunk_seconds: int) -> DataFrame:
    """Clicks with a user and a time, with their whole epoch second and chunk number."""
    ts_type = df.schema[ts].dataType
    clicks = (df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
              .withColumn("_sec", epoch_seconds(ts, ts_type)))
    return clicks.withColumn("_chunk",
                             F.floor(F.col("_sec") / F.lit(chunk_seconds)).cast("long"))


def _assign(clicks: DataFrame, states: DataFrame, columns: Sequence[str], user: str, ts: str,
            order_by: Sequence[str], rule: SessionRule, session_col: str,
            active_col: str | None, start_col: str | None) -> DataFrame:
    """Step 3: number the clicks of every chunk from the chunk's state."""
    # Each chunk's state travels as one extra row of the chunk, ordered before its clicks, so
    # the clicks need one exchange and one sort (a join would sort them twice).
    marker = (states.select(user, "_chunk", "_open0", "_idx0", "_gap0", "_cuts")
              .withColumn("_state_row", F.lit(True)))
    rows = clicks.withColumn("_state_row", F.lit(False)).unionByName(marker,
                                                                    allowMissingColumns=True)
    w = Window.partitionBy(user, "_chunk").orderBy(
        F.col("_state_row").desc(), F.col(ts).asc(), *[F.col(c).asc() for c in order_by])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = rows.select(
        "*", F.lag("_sec").over(w).alias("_prev"),
        *[F.first(c).over(upto).alias(f"_s{c}") for c in ("_open0", "_idx0", "_gap0", "_cuts")])
    first = F.col("_prev").isNull()
    gap = F.floor((F.col("_sec") - F.col("_prev")) / F.lit(rule.unit_seconds)).cast("long")
    opens = (F.when(F.col("_state_row"), F.lit(False))
             .when(first, F.col("_s_open0"))
             .otherwise((gap > rule.gap) | ((gap > 0) & F.array_contains("_s_cuts", F.col("_sec")))))
    running = F.sum(F.col("_opens").cast("long")).over(upto)
    out = (staged
           .withColumn("_gap", gap)
           .withColumn("_opens", opens)
           .withColumn("_index", F.col("_s_idx0") - F.col("_s_open0").cast("long") + running)
           .where(~F.col("_state_row")))
    out = out.withColumn(session_col, F.concat_ws("-", F.col(user).cast("string"),
                                                  F.col("_index").cast("string")))
    if active_col:
        out = out.withColumn(active_col, F.when(F.col("_opens"), F.lit(0).cast("long"))
                             .when(first, F.col("_s_gap0")).otherwise(F.col("_gap")))
    if start_col:
        out = out.withColumn(start_col, F.col("_opens"))
    added = [session_col] + ([active_col] if active_col else []) + ([start_col] if start_col else [])
    # Output columns replace input columns of the same name (re-sessionizing stored sessions).
    return out.select(*[c for c in columns if c not in added], *added)


STATE_COLUMNS = ["_chunk", "exit_total", "last_sec", "sessions_so_far"]


def _public_states(states: DataFrame, user: str) -> DataFrame:
    return states.select(user, "_chunk", F.col("_exit").alias("exit_total"),
                         F.col("_last").alias("last_sec"),
                         F.col("_idx_end").alias("sessions_so_far"))


def sessionize(
    df: DataFrame,
    user: str = "user_id",
    ts: str = "click_ts",
    order_by: Sequence[str] = (),
    rule: SessionRule = SessionRule(),
    session_col: str = "session_id",
    active_col: str | None = "active_minutes",
    start_col: str | None = None,
    chunk_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Assign every click a session id (and optionally its active time and a session-start flag).

    Rows with a null user or time are dropped; all other columns are kept unchanged. ``order_by``
    names the tie-break columns for clicks with equal time.
    """
    added = {session_col, active_col, start_col} - {None}
    df = df.drop(*[c for c in df.columns if c in added])
    clicks = with_chunks(_prepare(df, user, ts, chunk_seconds), user, "_sec", chunk_seconds)
    return _sessions_and_states(clicks, df.columns, user, ts, order_by, rule, session_col, active_col, start_col)[0]


def _sessions_and_states(clicks: DataFrame, columns: Sequence[str], user: str, ts: str, order_by: Sequence[str],
                         rule: SessionRule, session_col: str, active_col: str | None,
                         start_col: str | None) -> tuple[DataFrame, DataFrame]:
    states = _chain(_summaries(clicks.select(user, "_chunk", "_sec"), user, rule), user, rule)
    return _assign(clicks, states, columns, user, ts, order_by, rule, session_col, active_col, start_col), states


def sessionize_with_states(
    df: DataFrame,
    user: str = "user_id",
    ts: str = "click_ts",
    order_by: Sequence[str] = (),
    rule: SessionRule = SessionRule(),
    session_col: str = "session_id",
    active_col: str | None = "active_minutes",
    start_col: str | None = None,
    chunk_seconds: int = DAY_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """``sessionize``, plus each (user, chunk)'s end state: ``exit_total`` (the session total at
    the chunk's last click), ``last_sec`` and ``sessions_so_far``. Stored with the sessions, the
    states let ``resessionize`` replay only the chunks that new clicks touch."""
    added = {session_col, active_col, start_col} - {None}
    df = df.drop(*[c for c in df.columns if c in added])
    clicks = _prepare(df, user, ts, chunk_seconds)
    sessions, states = _sessions_and_states(clicks, df.columns, user, ts, order_by, rule, session_col, active_col,
                                            start_col)
    return sessions, _public_states(states, user)


def _seed_summaries(seeds: DataFrame, user: str) -> DataFrame:
    """A stored end state as a one-chunk summary: a chunk that opens session 1, adds
    ``sessions_so_far - 1`` more, and ends at ``last_sec`` with ``exit_total``."""
    empty = F.array().cast("array<bigint>")
    return seeds.select(
        user, "_chunk", F.col("last_sec").alias("first_sec"), F.col("last_sec").alias("last_sec"),
        F.lit(0).cast("long").alias("head_span"), F.lit(True).alias("has_tail"),
        F.col("exit_total").alias("tail_exit"),
        (F.col("sessions_so_far") - 1).cast("long").alias("tail_opens"),
        empty.alias("head_p"), empty.alias("head_sec"), empty.alias("tail_resets"))


def resessionize(
    earlier: DataFrame,
    states: DataFrame,
    arrivals: DataFrame,
    user: str = "user_id",
    ts: str = "click_ts",
    order_by: Sequence[str] = (),
    rule: SessionRule = SessionRule(),
    session_col: str = "session_id",
    active_col: str | None = "active_minutes",
    start_col: str | None = None,
    chunk_seconds: int = DAY_SECONDS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sessions after new clicks arrive, recomputing only what they change.

    ``earlier`` holds the clicks seen so far (same columns as ``arrivals``) and ``states`` their
    stored chunk end states. For every user with arrivals, everything from the chunk of its
    earliest new click on is replayed: the chain starts from the stored state of the chunk
    before, so earlier chunks and other users are not read again beyond that state.

    Returns the replayed clicks' sessions, their chunk states, and per user the first replayed
    chunk (``_from``); every stored row of that user from that chunk on is to be replaced.
    """
    new = _prepare(arrivals, user, ts, chunk_seconds)
    replay_from = new.groupBy(user).agg(F.min("_chunk").alias("_from"))
    old = (_prepare(earlier, user, ts, chunk_seconds).join(replay_from, [user])
           .where(F.col("_chunk") >= F.col("_from")).drop("_from"))
    clicks = old.unionByName(new)
    seeds = (states.join(replay_from, [user]).where(F.col("_chunk") < F.col("_from"))
             .groupBy(user).agg(F.max_by(F.struct(*STATE_COLUMNS), F.col("_chunk")).alias("_s"))
             .select(user, *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS]))
    summaries = _summaries(clicks.select(user, "_chunk", "_sec"), user, rule) \
        .unionByName(_seed_summaries(seeds, user).withColumn("_seed", F.lit(True)),
                     allowMissingColumns=True)
    chained = _chain(summaries.drop("_seed"), user, rule)
    # The seed chunks only carry the stored state in; they hold no clicks and are not replaced.
    replayed = chained.join(replay_from, [user]).where(F.col("_chunk") >= F.col("_from")) \
        .drop("_from")
    sessions = _assign(clicks, replayed, arrivals.columns, user, ts, order_by, rule, session_col,
                       active_col, start_col)
    return sessions, _public_states(replayed, user), replay_from


__all__ = ["SessionRule", "sessionize", "sessionize_with_states", "resessionize",
           "summarize_chunks", "ChunkChain"]
