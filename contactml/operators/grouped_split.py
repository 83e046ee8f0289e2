"""Random splits that keep rows with equal features together.

A model tested on rows whose features it has seen in training looks better than it is.
Here every group of equal feature values goes to one role as a whole. Each group draws a
number from its values; groups below a cut take the first role, and so on. The cuts are
placed where the groups' sizes add up to the wanted shares, so that large groups don't
shift them: a role's size is off by half a group at most.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactml.functions.draws import TWO_POW_32, uniform_draw
from contactml.operators.projection import col

_LOW_BITS = 16


def group_draw(names: Sequence[str], seed: int = 31) -> Column:
    """A whole number from 0 to 2**32 - 1 that rows with equal values in ``names`` share."""
    key = F.concat_ws(":", *[F.coalesce(col(n).cast("string"), F.lit("null")) for n in names])
    return (uniform_draw("twins", key, seed) * F.lit(TWO_POW_32)).cast("bigint")


def _crossing(sizes: list[tuple[int, int]], before: float, target: float) -> tuple[int, int, int]:
    """Where running sizes reach ``target``: the key, and the sums before and after it."""
    ends = list(accumulate((n for _, n in sizes), initial=before))
    for (key, _), start, end in zip(sizes, ends, ends[1:], strict=False):
        if end >= target:
            return key, start, end
    return sizes[-1][0], ends[-2], ends[-1]


def _cuts(draws: DataFrame, shares: Sequence[float]) -> list[int]:
    """Draws below which about ``shares`` of all rows lie.

    Rows are counted by the upper half of their draw, then by the whole draw where a
    share is reached. Either way at most 65,536 counts for each cut reach the driver.
    """
    high = F.shiftright("draw", _LOW_BITS)
    coarse = sorted((r["high"], r["n"]) for r in draws.groupBy(high.alias("high")).agg(F.count("*").alias("n")).collect())
    if not coarse:
        return [0] * len(shares)
    total = sum(n for _, n in coarse)
    found = [_crossing(coarse, 0, share * total) for share in shares]
    inside = draws.where(high.isin([key for key, _, _ in found])).groupBy("draw").agg(F.count("*").alias("n"))
    fine = sorted((r["draw"], r["n"]) for r in inside.collect())
    cuts = []
    for share, (key, start, _) in zip(shares, found, strict=True):
        draw, below, upto = _crossing([x for x in fine if x[0] >> _LOW_BITS == key], start, share * total)
        cuts.append(draw + int(upto - share * total < share * total - below))
    return cuts


def split_groups(df: DataFrame, names: Sequence[str], shares: Mapping[str, float], seed: int = 31, role: str = "role") -> DataFrame:
    """Add ``role``: rows with equal values in ``names`` get the same one.

    ``shares`` maps each role to its part of all rows. The roles depend only on the rows,
    not on their order or partitioning.
    """
    roles, total = list(shares), sum(shares.values())
    upto = [x / total for x in accumulate(shares.values())][:-1]
    draw = group_draw(names, seed)
    cuts = _cuts(df.select(draw.alias("draw")), upto) if upto else []
    value = F.lit(roles[-1])
    for name, cut in reversed(list(zip(roles, cuts, strict=False))):
        value = F.when(draw < cut, name).otherwise(value)
    return df.withColumn(role, value)
