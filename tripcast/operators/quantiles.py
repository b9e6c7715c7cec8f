"""Order statistics of columns, exact or approximate, without gathering a column.

Spark's exact percentile aggregates keep a map of every distinct value in one
buffer, which has no size bound on a large table. :func:`ranked_values` finds
the values at chosen ranks by repeated passes, the same for every table size.
Each pass is one aggregate that

1. counts the values below, at and above two proposed bounds of each rank, which
   proves whether the rank's value is a bound, lies between them or outside; and
2. sketches the values strictly between the bounds (Spark's
   ``percentile_approx``, merged from per-task sketches) on a fixed grid of
   probabilities, whose points around the rank are the next pass's bounds.

A pass cuts the rows in question some five thousandfold and always rules out at
least one value, so the search ends. A sketch of few values holds them all: once a
floating-point column has less than ``GRID / 2`` values between the bounds, the grid
names the rank's value and no pass has to prove it, so two or three passes are usual.
Other types are always proved, as sketches round large whole numbers. The
driver receives counts and grids of fixed length, never the column's rows.
NaN counts as a value and sorts above every number, as Spark orders doubles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions.numbers import number_array

DEFAULT_ACCURACY = 10_000
#: Steps of the grid, as fine as the sketch is accurate.
GRID = DEFAULT_ACCURACY


@dataclass
class _Range:
    """Numbers strictly between two values; None leaves a side open."""

    lo: object = None
    hi: object = None


@dataclass
class _Target:
    column: str
    floating: bool
    rank: int  # 1-based rank among the column's numbers (NaN excluded)
    known: _Range  # proven to hold the rank's value
    proposed: _Range  # to be counted and sketched by the next pass
    value: object = None
    done: bool = False

    @property
    def key(self) -> tuple:
        return self.column, self.proposed.lo, self.proposed.hi


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def number(df: DataFrame, column: str) -> Column:
    """The column's numbers; null in place of NaN."""
    c = F.col(column)
    return F.when(~F.isnan(c), c) if _is_floating(df, column) else c


def _range_aggregates(value: Column, bounds: _Range, grid: Column) -> Column:
    """Counts around both bounds and the sketch between them."""
    between, parts = F.lit(True), []
    if bounds.lo is not None:
        between = between & (value > F.lit(bounds.lo))
        parts += [F.count_if(value < F.lit(bounds.lo)).alias("below_lo"),
                  F.count_if(value <= F.lit(bounds.lo)).alias("to_lo")]
    if bounds.hi is not None:
        between = between & (value < F.lit(bounds.hi))
        parts += [F.count_if(value < F.lit(bounds.hi)).alias("below_hi"),
                  F.count_if(value <= F.lit(bounds.hi)).alias("to_hi")]
    parts.append(F.percentile_approx(F.when(between, value), grid, F.lit(DEFAULT_ACCURACY)).alias("grid"))
    return F.struct(*parts)


def _advance(t: _Target, found: dict, numbers: int) -> None:
    """Settle a target's value, or set the bounds that its next pass tries."""
    lo, hi = t.proposed.lo, t.proposed.hi
    if lo is not None and t.rank <= found["below_lo"]:
        t.proposed = t.known = _Range(t.known.lo, lo)
    elif lo is not None and t.rank <= found["to_lo"]:
        t.value, t.done = lo, True
    elif hi is not None and t.rank > found["to_hi"]:
        t.proposed = t.known = _Range(hi, t.known.hi)
    elif hi is not None and t.rank > found["below_hi"]:
        t.value, t.done = hi, True
    else:
        below = found.get("to_lo", 0)
        inside = found.get("below_hi", numbers) - below
        if t.floating and inside < GRID / 2:
            t.value, t.done = found["grid"][round((t.rank - below - 0.5) / inside * GRID)], True
            return
        share, margin = (t.rank - below) / inside, 1 / DEFAULT_ACCURACY
        first, last = math.floor((share - margin) * GRID), math.ceil((share + margin) * GRID)
        t.known = t.proposed
        t.proposed = _Range(found["grid"][first] if first >= 0 else lo, found["grid"][last] if last <= GRID else hi)


def ranked_values_many(
    df: DataFrame, requests: Sequence[tuple[str, Callable[[int, int], Sequence[int]]]]
) -> tuple[int, list[tuple[int, int, list]]]:
    """:func:`ranked_values` for several columns at once, sharing every pass over ``df``.

    ``requests`` pairs a column with its ``ranks_of``. Returns the row count of
    ``df`` and one ``(n, m, values)`` per request.
    """
    grid = number_array((j / GRID for j in range(GRID + 1)), "double")
    numbers = {name: number(df, name) for name, _ in requests}
    whole = df.agg(
        F.count(F.lit(1)),
        *[F.struct(F.count(name).alias("n"), F.count(c).alias("m"), _range_aggregates(c, _Range(), grid).alias("found"))
          for name, c in numbers.items()],
    ).first()
    totals = dict(zip(numbers, whole[1:]))
    results, targets = [], []
    for name, ranks_of in requests:
        n, m = totals[name]["n"], totals[name]["m"]
        wanted = [_Target(name, _is_floating(df, name), int(r), _Range(), _Range()) for r in ranks_of(n, m)]
        for t in wanted:
            if 1 <= t.rank <= m:
                _advance(t, totals[name]["found"].asDict(), m)
                if not t.done:
                    targets.append(t)
            elif m < t.rank <= n:
                t.value = float("nan")
        results.append((n, m, wanted))
    while targets:
        ranges = {t.key: t for t in targets}
        row = df.agg(*[_range_aggregates(numbers[t.column], t.proposed, grid) for t in ranges.values()]).first()
        found = {key: r.asDict() for key, r in zip(ranges, row)}
        for t in targets:
            _advance(t, found[t.key], totals[t.column]["m"])
        targets = [t for t in targets if not t.done]
    return whole[0], [(n, m, [t.value for t in wanted]) for n, m, wanted in results]


def ranked_values(
    df: DataFrame, column: str, ranks_of: Callable[[int, int], Sequence[int]], *, row_count: list | None = None
) -> tuple[int, int, list]:
    """Values at chosen ranks of ``column`` in ascending order, nulls left out.

    ``ranks_of(n, m)`` receives the count of non-null values ``n`` and of numbers
    (non-null, non-NaN) ``m`` and returns 1-based ranks over the ascending order in
    which NaN comes last. Returns ``(n, m, values)`` with ``None`` for a rank
    outside 1..n and NaN for a rank above m. When ``row_count`` is a list, the
    number of rows of ``df`` (nulls included) is appended to it, from the same pass.
    """
    rows, [(n, m, values)] = ranked_values_many(df, [(column, ranks_of)])
    if row_count is not None:
        row_count.append(rows)
    return n, m, values


def _discrete_ranks(probs):
    return lambda n, m: [max(1, math.ceil(p * n)) if n else 0 for p in probs]


def discrete_quantiles_many(df: DataFrame, columns: Sequence[str], probs: Sequence[float], **kw) -> dict:
    """Exact lower quantiles of several columns, sharing passes: ``{column: values}``.

    The p-quantile is the value at rank ceil(p * n) of the column's n non-null values.
    """
    _, results = ranked_values_many(df, [(c, _discrete_ranks(probs)) for c in columns], **kw)
    return {c: values for c, (_, _, values) in zip(columns, results)}


def discrete_quantiles(df: DataFrame, column: str, probs: Sequence[float], **kw) -> list:
    """Exact lower quantiles: the value at rank ceil(p * n) of the n non-null values (rank 1 for p = 0)."""
    _, _, values = ranked_values(df, column, _discrete_ranks(probs), **kw)
    return values


def _neighbour_ranks(probs):
    def ranks_of(n, m):
        out = []
        for p in probs:
            h = p * (m - 1)
            out += [math.floor(h) + 1, min(math.floor(h) + 2, m)]
        return out if m else []

    return ranks_of


def _interpolate(m, values, probs):
    if not m:
        return [None] * len(probs)
    result = []
    for j, p in enumerate(probs):
        h = p * (m - 1)
        a, b = values[2 * j], values[2 * j + 1]
        result.append(a + (h - math.floor(h)) * (b - a))
    return result


def interpolated_quantiles_many(df: DataFrame, columns: Sequence[str], probs: Sequence[float], **kw) -> dict:
    """Linear-interpolation quantiles of several columns over their numbers: ``{column: (m, values)}``.

    The p-quantile sits at position p(m - 1) (from 0) of the m numbers, linearly
    between neighbours; null and NaN are left out.
    """
    _, results = ranked_values_many(df, [(c, _neighbour_ranks(probs)) for c in columns], **kw)
    return {c: (m, _interpolate(m, values, probs)) for c, (_, m, values) in zip(columns, results)}


def interpolated_quantiles(df: DataFrame, column: str, probs: Sequence[float], **kw) -> tuple[int, list]:
    """Linear-interpolation quantiles over the numbers (null and NaN left out): position p(m - 1) from 0.

    Returns ``(m, values)``; values are None when the column has no numbers.
    """
    return interpolated_quantiles_many(df, [column], probs, **kw)[column]


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], relative_error: float = 0.01) -> dict:
    """Sketch quantiles of several columns in one pass, each within ``relative_error`` in rank.

    Returns ``{column: [values]}``; a column without values maps to None.
    """
    accuracy = max(1, int(round(1.0 / relative_error))) if relative_error > 0 else DEFAULT_ACCURACY
    row = df.agg(*[F.percentile_approx(col, list(probs), accuracy).alias(col) for col in columns]).first()
    return {col: row[col] for col in columns}


def approx_quantiles_with_rows(df: DataFrame, column: str, probs: Sequence[float], relative_error: float = 0.01):
    """Sketch quantiles of one column and the row count of ``df``, in one pass."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(
        F.percentile_approx(column, list(probs), accuracy).alias("q"), F.count(F.lit(1)).alias("rows")
    ).first()
    return row["q"], int(row["rows"])
