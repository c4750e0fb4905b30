"""Record recovery for long runs of short lines, in bounded chunks.

A *run* is a sequence of consecutive short lines (fewer fields than a
record) between two stand-alone lines. Ordinary runs are a few lines and are
folded whole (see :mod:`ratewise.sources.records`). A damaged export can,
however, hold very long runs; folding such a run in one group would put an
unbounded amount of text into one task.

Here a long run is cut into chunks of at most ``chunk`` lines. The fold's
state between lines is small: whether a fragment is pending and, if so, its
separator count (capped at ``n`` -- any more and the next non-separator
text overflows anyway), its field count, and whether it consists of
separators only. So each chunk is simulated from *every* possible incoming
state (stage 1), the per-chunk transition tables are composed in line order
per run to find each chunk's real incoming state (stage 2, one small row per
chunk), and each chunk is replayed from that state, labelling every line
with the first line of the unit it belongs to (stage 3). Units are then
assembled by grouping lines on their unit's first line.

Only one-character separators are handled here (the text exports use '^').
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _states(n: int) -> list:
    """All fold states: None (no fragment) and (seps capped at n, fields, seps only)."""
    out: list = [None]
    for a in range(n + 1):
        for c in range(n):
            out.append((a, c, False))
        out.append((a, 0, True))
    return out


def _features(line: str, sep: str) -> tuple[int, int, bool]:
    """(separators, trailing separators, separators only) of one line."""
    stripped = line.rstrip(sep)
    return line.count(sep), len(line) - len(stripped), stripped == ""


def _step(state, feat, n: int):
    """Append one short line. Returns (new state, closing status or None)."""
    s, t, only_seps = feat
    a, c, z = (0, 0, True) if state is None else state
    if only_seps:
        a2, z2, count = a + s, z, (0 if z else c)
    else:
        a2, z2, count = a + s, False, a + s + 1 - t
    if count == n:
        return None, "record"
    if count > n:
        return None, "too_many_fields"
    return (min(a2, n), count, z2), None


def _simulate(feats: list, line_nos: list[int], start_state, start_line, n: int):
    """Replay a chunk from a state. Returns (end state, end fragment start,
    unit start per line, closing status per line)."""
    state, frag_start = start_state, start_line
    starts, closes = [], []
    for feat, no in zip(feats, line_nos):
        if state is None:
            frag_start = no
        state, closed = _step(state, feat, n)
        starts.append(frag_start)
        closes.append(closed)
    return state, frag_start, starts, closes


def fold_long_runs(short: DataFrame, n: int, sep: str, chunk: int) -> DataFrame:
    """Units (file, line_no, text, status) of the given runs of short lines.

    ``short`` holds (file, line_no, line, run). A fragment still open
    at the end of its run is ``too_few_fields``.
    """
    if len(sep) != 1:
        raise ValueError("chunked recovery needs a one-character separator")
    states = _states(n)
    index = {s: i for i, s in enumerate(states)}
    keyed = short.withColumn("chunk", F.floor(F.col("line_no") / F.lit(int(chunk))))

    # stage 1: end state (and where its fragment began) from every start state
    def transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("line_no")
        nos = pdf["line_no"].tolist()
        feats = [_features(line, sep) for line in pdf["line"]]
        ends, end_starts = [], []
        for s in states:
            end, start, _, _ = _simulate(feats, nos, s, -1, n)
            ends.append(index[end])
            end_starts.append(int(start) if end is not None else -1)
        first = pdf.iloc[0]
        return pd.DataFrame({"file": [first["file"]], "run": [first["run"]],
                             "chunk": [first["chunk"]], "ends": [ends],
                             "end_starts": [end_starts]})

    table = keyed.groupBy("file", "run", "chunk").applyInPandas(
        transitions, "file string, run long, chunk long, ends array<int>, "
                     "end_starts array<long>")

    # stage 2: compose the chunk tables in order, per run (one row per chunk)
    def incoming(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        state, start = 0, -1
        ins, in_starts = [], []
        for ends, end_starts in zip(pdf["ends"], pdf["end_starts"]):
            ins.append(state)
            in_starts.append(start)
            nxt = int(ends[state])
            nxt_start = int(end_starts[state])
            start = start if nxt_start == -1 and nxt != 0 else nxt_start
            state = nxt
        last = [False] * (len(pdf) - 1) + [True]
        return pd.DataFrame({"file": pdf["file"].to_numpy(), "run": pdf["run"].to_numpy(),
                             "chunk": pdf["chunk"].to_numpy(), "in_state": np.array(ins, dtype=np.int32),
                             "in_start": np.array(in_starts, dtype=np.int64), "is_last": last})

    starts = table.groupBy("file", "run").applyInPandas(
        incoming, "file string, run long, chunk long, in_state int, in_start long, "
                  "is_last boolean")

    # stage 3: replay each chunk from its real incoming state, labelling lines
    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("line_no")
        lines, nos = pdf["line"].tolist(), pdf["line_no"].tolist()
        feats = [_features(line, sep) for line in lines]
        first = pdf.iloc[0]
        end, _, unit_starts, closes = _simulate(
            feats, nos, states[int(first["in_state"])], int(first["in_start"]), n)
        if bool(first["is_last"]) and end is not None:
            closes[-1] = "too_few_fields"
        return pd.DataFrame({"file": pdf["file"].to_numpy(), "line_no": np.array(nos, dtype=np.int64),
                             "line": lines, "unit_start": np.array(unit_starts, dtype=np.int64),
                             "closes": closes})

    labelled = keyed.join(starts, ["file", "run", "chunk"]).groupBy(
        "file", "run", "chunk").applyInPandas(
        label, "file string, line_no long, line string, unit_start long, closes string")

    # units: lines grouped on their unit's first line, text in line order
    return labelled.groupBy("file", "unit_start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda x: x["line"]), "").alias("text"),
        F.max("closes").alias("status")).select(
        "file", F.col("unit_start").alias("line_no"), "text", "status")
