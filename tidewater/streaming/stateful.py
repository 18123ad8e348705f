"""Keyed state for streams: running totals, order-version retractions and latest versions.

State is held per *bucket* of keys (a hash of the key modulo a fixed count)
with ``applyInPandasWithState``: one call advances every key of the bucket
that appears in the micro-batch with vectorized pandas, and the bucket's
state is a set of parallel arrays (one entry per key).  This keeps the Python
work per micro-batch proportional to its rows rather than to the number of
distinct keys, which matters for feeds keyed by word or order id.  A key
always maps to the same bucket, so per-key semantics are unchanged.

Rows of a key within a micro-batch arrive unordered and possibly in several
chunks, so they are gathered and sorted by arrival order before the state is
advanced; micro-batches themselves follow the landing order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_BUCKETS = 1024
PANDAS_TYPES = {"bigint": "int64", "int": "int32", "double": "float64", "string": "object"}

Step = Callable[[pd.DataFrame, pd.DataFrame], tuple[pd.DataFrame, pd.DataFrame]]


def bucketed_state(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    state_fields: dict[str, str],
    step: Step,
    output_schema: str,
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Run ``step(rows, state) -> (output, new_state)`` per key bucket and micro-batch (append mode).

    ``rows`` holds the bucket's new rows sorted by ``order``; ``state`` is a
    DataFrame indexed by key with ``state_fields`` columns, holding the keys
    seen before.  ``new_state`` returns the rows of keys that changed.
    """
    key_type = dict(df.dtypes)[key]
    fields = list(state_fields)
    state_schema = ", ".join([f"keys array<{key_type}>"] + [f"{f} array<{t}>" for f, t in state_fields.items()])
    order = list(order)
    dtypes = {f: PANDAS_TYPES.get(t, "object") for f, t in state_fields.items()}

    def advance(_bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable", ignore_index=True)
        rows = rows.drop(columns="_state_bucket")
        if state.exists:
            saved = state.get
            current = pd.DataFrame({f: list(saved[i + 1]) for i, f in enumerate(fields)}, index=list(saved[0]))
        else:
            current = pd.DataFrame({f: pd.Series([], dtype=d) for f, d in dtypes.items()})
        out, changed = step(rows, current)
        merged = pd.concat([current.drop(index=changed.index, errors="ignore"), changed[fields]]).astype(dtypes)
        state.update((merged.index.tolist(), *[merged[f].tolist() for f in fields]))
        if len(out):
            yield out

    return (
        df.withColumn("_state_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
        .groupBy("_state_bucket")
        .applyInPandasWithState(advance, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    )


def running_total_stream(
    df: DataFrame, key: str, order: Sequence[str], ids: Sequence[str], value: str | None, stamp: str,
    out_stamp: str = "ts_ms", out_total: str = "vc_sum",
) -> DataFrame:
    """Per key, a running total of ``value`` (nulls add nothing; ``None`` counts rows) and the
    first row's ``stamp``; one output row per input row."""
    types = dict(df.dtypes)
    ids = list(ids)
    schema = ", ".join([f"{c} {types[c]}" for c in ids] + [f"{key} {types[key]}", f"{out_stamp} bigint", f"{out_total} bigint"])

    def step(rows: pd.DataFrame, current: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        values = rows[value].fillna(0).astype("int64") if value else pd.Series(1, index=rows.index, dtype="int64")
        k = rows[key]
        before = k.map(current["total"]).fillna(0).astype("int64") if len(current) else pd.Series(0, index=rows.index)
        totals = values.groupby(k, sort=False).cumsum().astype("int64") + before
        first_here = rows[stamp].groupby(k, sort=False).transform("first")
        known_first = k.map(current["first_stamp"]) if len(current) else pd.Series(float("nan"), index=rows.index)
        firsts = known_first.fillna(first_here).astype("int64")
        out = pd.DataFrame({**{c: rows[c] for c in ids}, key: k, out_stamp: firsts, out_total: totals})
        last = out.groupby(key, sort=False).tail(1).set_index(key)
        changed = pd.DataFrame({"total": last[out_total], "first_stamp": last[out_stamp]})
        return out, changed

    return bucketed_state(
        df.select(*dict.fromkeys([*ids, key, *order, stamp] + ([value] if value else []))),
        key, order, {"total": "bigint", "first_stamp": "bigint"}, step, schema,
    )


def order_change_stream(versions: DataFrame) -> DataFrame:
    """Signed per-type count changes from a stream of typed order versions.

    Per order the state is the current version's ``(utime, type)``.  A line
    replaces it when the order has none or its utime is at least the current
    one; a new order emits ``(type, +1)``, a type change emits ``(old, -1)``
    and ``(new, +1)``, anything else emits nothing.
    """

    def step(rows: pd.DataFrame, current: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        cur = {k: (int(u), int(t)) for k, u, t in zip(current.index, current["utime"], current["type"])}
        changed: dict[str, tuple[int, int]] = {}
        out: list[tuple[int, int, int]] = []
        for order_id, line_id, utime, typ in zip(rows["orderId"], rows["line_id"], rows["utime"], rows["type"]):
            utime, typ, line_id = int(utime), int(typ), int(line_id)
            now = changed.get(order_id, cur.get(order_id))
            if now is not None and utime < now[0]:
                continue
            if now is None:
                out.append((line_id, typ, 1))
            elif now[1] != typ:
                out.append((line_id, now[1], -1))
                out.append((line_id, typ, 1))
            changed[order_id] = (utime, typ)
        new_state = pd.DataFrame(
            {
                "utime": pd.Series([v[0] for v in changed.values()], dtype="int64"),
                "type": pd.Series([v[1] for v in changed.values()], dtype="int64"),
            }
        ).set_axis(list(changed))
        return pd.DataFrame(out, columns=["line_id", "type", "delta"]), new_state

    return bucketed_state(
        versions.select("orderId", "line_id", "arrived_at", "utime", "type"),
        "orderId", ["arrived_at", "line_id"], {"utime": "bigint", "type": "bigint"}, step,
        "line_id bigint, type bigint, delta int",
    )


def latest_version_stream(versions: DataFrame) -> DataFrame:
    """Per order, the newest version (greatest utime, ties to the later arrival).

    Emits an order's version once per micro-batch in which it changed, so an
    update table keyed by ``orderId`` can upsert it.
    """
    fields = ["utime", "arrived", "line_id", "price", "type"]

    def step(rows: pd.DataFrame, current: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        rows = rows.assign(arrived=rows["arrived_at"].astype("int64"))
        cur = {k: tuple(int(x) for x in vals) for k, *vals in zip(current.index, *[current[f] for f in fields])}
        changed: dict[str, tuple[int, ...]] = {}
        for order_id, *vals in zip(rows["orderId"], *[rows[f] for f in fields]):
            candidate = tuple(int(x) for x in vals)
            now = changed.get(order_id, cur.get(order_id))
            if now is None or candidate[:3] >= now[:3]:
                changed[order_id] = candidate
        new_state = pd.DataFrame(
            {f: pd.Series([v[i] for v in changed.values()], dtype="int64") for i, f in enumerate(fields)}
        ).set_axis(list(changed))
        out = pd.DataFrame(
            {
                "orderId": list(changed),
                "price": new_state["price"].to_numpy(),
                "type": new_state["type"].to_numpy(),
                "utime": new_state["utime"].to_numpy(),
                "line_id": new_state["line_id"].to_numpy(),
            }
        )
        return out, new_state

    return bucketed_state(
        versions.select("orderId", "line_id", "arrived_at", "utime", "price", "type"),
        "orderId", ["arrived_at", "line_id"], {f: "bigint" for f in fields}, step,
        "orderId string, price bigint, type bigint, utime bigint, line_id bigint",
    )
