"""Running aggregates along an explicit order, computed without one-task windows.

A plain ``sum(v).over(Window.partitionBy(k).orderBy(seq))`` puts every row of
a key into one task, and an unkeyed running value puts the whole table into
one task.  Here the order is first cut into balanced ranges with
``repartitionByRange`` (its sampling splits even a hot key or a burst of
arrivals, because the order columns are unique).  Each range is scanned on its
own (``partitionBy(keys, range)``), every range's totals are rolled up into a
small carry table (at most ``keys x ranges`` rows, usually far fewer), and the
carry of all earlier ranges is joined back.  The ranged rows are pinned with a
reliable checkpoint first: range bounds come from sampling, and both branches
must see the same bounds.  Sums, counts, extrema and
first/last values combine associatively, so the result equals the one-task
window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import pinned, scan_buckets

KINDS = ("sum", "count", "max", "min", "first", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` over rows up to the current one.

    ``inclusive=False`` covers strictly earlier rows only.  ``first`` and
    ``last`` return the first/last non-null value; ``sum`` is null until a
    non-null value has been seen, ``count`` counts non-null values.
    """

    name: str
    kind: str
    value: Column | str
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _window_agg(kind: str, v: Column, w) -> Column:
    if kind == "sum":
        return F.sum(v).over(w)
    if kind == "count":
        return F.count(v).over(w)
    if kind == "max":
        return F.max(v).over(w)
    if kind == "min":
        return F.min(v).over(w)
    if kind == "first":
        return F.first(v, ignorenulls=True).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _total_agg(kind: str, v: Column, order_key: Column) -> Column:
    if kind == "sum":
        return F.sum(v)
    if kind == "count":
        return F.count(v)
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    ranked = F.when(v.isNotNull(), order_key)
    if kind == "first":
        return F.min_by(v, ranked)
    return F.max_by(v, ranked)


def _carry_agg(kind: str, t: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(t).over(w)
    if kind == "max":
        return F.max(t).over(w)
    if kind == "min":
        return F.min(t).over(w)
    if kind == "first":
        return F.first(t, ignorenulls=True).over(w)
    return F.last(t, ignorenulls=True).over(w)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        )
    if kind == "count":
        return local + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    if kind == "first":
        return F.coalesce(carry, local)
    return F.coalesce(local, carry)


def running(
    df: DataFrame,
    order: Sequence[Column | str],
    aggs: Sequence[Running],
    keys: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add one column per ``Running`` aggregate, computed along ``order`` within ``keys``.

    ``order`` must be unique per row (end it with a row id) so results are
    deterministic.  ``first``/``last`` need ascending order columns; the other
    kinds accept any sort direction.
    """
    if not aggs:
        return df
    order_key = F.struct(*order) if all(isinstance(c, str) for c in order) else None
    if order_key is None and any(a.kind in ("first", "last") for a in aggs):
        raise ValueError("first/last running values need ascending column-name order")
    nb = buckets or scan_buckets(df.sparkSession)
    keys = list(keys)
    order_cols = [_col(c) for c in order]
    values = {f"_tw_v{i}": _col(a.value) for i, a in enumerate(aggs)}
    ranged = pinned(
        df.withColumns(values)
        .repartitionByRange(nb, *order_cols)
        .withColumn("_tw_b", F.spark_partition_id())
    )

    part = [*keys, "_tw_b"]
    w_incl = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_excl = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns(
        {
            f"_tw_l{i}": _window_agg(a.kind, F.col(f"_tw_v{i}"), w_incl if a.inclusive else w_excl)
            for i, a in enumerate(aggs)
        }
    )

    totals = ranged.groupBy(*part).agg(
        *[
            _total_agg(a.kind, F.col(f"_tw_v{i}"), order_key).alias(f"_tw_t{i}")
            for i, a in enumerate(aggs)
        ]
    )
    w_carry = (Window.partitionBy(*keys) if keys else Window).orderBy("_tw_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *[F.col(k).alias(f"_tw_k{j}") for j, k in enumerate(keys)],
        F.col("_tw_b").alias("_tw_cb"),
        *[_carry_agg(a.kind, F.col(f"_tw_t{i}"), w_carry).alias(f"_tw_c{i}") for i, a in enumerate(aggs)],
    )
    # A key's first range has nothing before it; keys that live in a single
    # range (most rare keys) therefore contribute no carry row at all.
    has_carry = F.lit(False)
    for i in range(len(aggs)):
        has_carry = has_carry | F.col(f"_tw_c{i}").isNotNull()
    carry = carry.where(has_carry)
    cond = [local["_tw_b"] == carry["_tw_cb"]] + [
        local[k].eqNullSafe(carry[f"_tw_k{j}"]) for j, k in enumerate(keys)
    ]
    joined = local.join(carry, on=cond, how="left")
    out = joined.withColumns(
        {a.name: _combine(a.kind, F.col(f"_tw_l{i}"), F.col(f"_tw_c{i}")) for i, a in enumerate(aggs)}
    )
    helper = [c for c in out.columns if c.startswith("_tw_")]
    return out.drop(*helper)


def consecutive_runs(
    df: DataFrame, order: Sequence[str], keys: Sequence[str], belongs: Column, aggs: dict[str, Column],
) -> DataFrame:
    """Fold each longest stretch of adjacent rows of a key for which ``belongs`` holds into one row.

    ``aggs`` are the aggregates of a stretch. Its number is that of the rows before it that
    don't belong, a running count; rows then meet in a partial aggregate, so that neither a
    hot key nor an endless stretch needs a task of its own.
    """
    marked = df.withColumn("_run_member", F.coalesce(belongs, F.lit(False)))
    numbered = running(marked, order, [Running("_run_no", "count", F.when(~F.col("_run_member"), 1))], keys=keys)
    folded = numbered.where("_run_member").groupBy(*keys, "_run_no").agg(*(agg.alias(name) for name, agg in aggs.items()))
    return folded.drop("_run_no")


def smallest_covering(df: DataFrame, key: str, value: str, percent: int, out: str) -> DataFrame:
    """For each ``key``, the smallest ``value`` that at least ``percent`` percent of its rows don't exceed.

    An exact rank selection: rows are counted per distinct value, the counts are summed up
    along the values in ranges, and the first sum that is large enough marks the value. Null
    values don't count. No group of rows is ever held as a list.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    summed = running(counts, [value, key], [Running("_upto", "sum", "_n")], keys=[key])
    totals = summed.groupBy(key).agg(F.max("_upto").alias("_all"))
    enough = summed.join(totals, key).where(F.col("_upto") * 100 >= F.col("_all") * percent)
    return enough.groupBy(key).agg(F.min(value).alias(out))


def smallest_at_or_above(
    probes: DataFrame,
    probe_value: str,
    refs: DataFrame,
    ref_value: str,
    out: str,
    buckets: int | None = None,
) -> DataFrame:
    """For each probe row, the smallest lookup value that is >= the probe's value.

    An as-of lookup done as one descending scan over probes and lookup values
    together; null when no lookup value is large enough.  Probe rows keep all
    their columns; rows with a null probe value get a null answer.
    """
    ref_side = refs.select(
        F.col(ref_value).alias("_sa_x"), F.lit(0).alias("_sa_kind"), F.col(ref_value).alias("_sa_r")
    ).where(F.col("_sa_x").isNotNull())
    probe_side = probes.withColumns(
        {"_sa_x": F.col(probe_value), "_sa_kind": F.lit(1), "_sa_r": F.lit(None).cast("long")}
    )
    both = probe_side.unionByName(ref_side, allowMissingColumns=True)
    scanned = running(
        both,
        order=[F.col("_sa_x").desc_nulls_last(), F.col("_sa_kind").asc()],
        aggs=[Running(out, "min", "_sa_r")],
        buckets=buckets,
    )
    result = scanned.where(F.col("_sa_kind") == 1).withColumn(
        out, F.when(F.col("_sa_x").isNotNull(), F.col(out))
    )
    return result.drop("_sa_x", "_sa_kind", "_sa_r")
