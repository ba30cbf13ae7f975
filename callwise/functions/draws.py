"""Reproducible keyed random draws.

A draw is a pure function of a seed, a tag and the row's key, so the same row
gets the same value on any cluster, partitioning or retry:
``u = N / 2^32`` where ``N`` is the unsigned integer written by the first
eight hexadecimal digits of ``md5('<seed>:<tag>:<key>')``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: str, tag: str, *keys: str | Column) -> Column:
    """Uniform draw in [0, 1) keyed by ``seed``, ``tag`` and the key columns."""
    parts = [F.lit(str(seed)), F.lit(tag)]
    parts += [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return n.cast("double") / F.lit(float(2 ** 32))


def pick_by_weight(u: Column, choices: Sequence[tuple[object, Decimal | float | str]]) -> Column:
    """Category whose cumulative-weight interval holds ``u``.

    ``choices`` is ``[(value, weight), ...]`` in order; the bounds are the
    exact decimal running sums of the weights, and the last value takes the
    rest of the interval.
    """
    bound = Decimal(0)
    expr = None
    for value, weight in choices[:-1]:
        bound += Decimal(str(weight))
        cond = u < F.lit(float(bound))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)
