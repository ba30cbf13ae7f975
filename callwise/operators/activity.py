"""When a customer's activity changed, and how likely they are to come back at all."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.functions import utc_date
from callwise.operators.features import distinct_ledger

#: Days before the date in question that tell how often a customer is active.
WATCHED_DAYS = 180
#: Chances of leaving on any one day among which the likeliest is chosen.
LEAVING_RATES = tuple(float(r) for r in np.geomspace(1e-5, 1e-2, 31))
#: Gains that differ by less than this count as equal.
SAME_GAIN = 1e-6
#: Customers whose days are searched at a time.
SEARCHED_ROWS = 2000


def _watched(customers: DataFrame, txns: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """For each date and customer who had joined: active days, silent days since the last one, and the rate of active days.

    Only rows posted by the end of the date are known. Counting days, not rows, makes replays harmless.
    """
    days = txns.where("customer_id IS NOT NULL").groupBy("customer_id", "txn_date").agg(F.min(utc_date("posted_at")).alias("_known"))

    def seen(date: dt.date) -> Column:
        return (F.col("_known") <= F.lit(date)) & (F.col("txn_date") <= F.lit(date))

    sums = days.groupBy("customer_id").agg(*[a for i, date in enumerate(dates) for a in (
        F.count_if(seen(date) & (F.col("txn_date") > F.lit(date - dt.timedelta(WATCHED_DAYS)))).alias(f"_active{i}"),
        F.max(F.when(seen(date), F.col("txn_date"))).alias(f"_last{i}"))])
    each = F.inline(F.array(*[F.struct(F.lit(date).alias("as_of_date"), F.coalesce(f"_active{i}", F.lit(0)).alias("active_days"),
                                       F.col(f"_last{i}").alias("last_day")) for i, date in enumerate(dates)]))
    rows = customers.select("customer_id", "joined_date").join(sums, "customer_id", "left").select("customer_id", "joined_date", each)
    length = F.least(F.datediff("as_of_date", "joined_date") + 1, F.lit(WATCHED_DAYS))
    silent = F.least(F.coalesce(F.datediff("as_of_date", "last_day"), length), length)
    rows = rows.where("joined_date <= as_of_date").withColumns({"silent_days": silent, "present_days": length - silent})
    # Half an active day in five days stands for what is known of a customer without history.
    return rows.withColumn("rate", (F.col("active_days") + 0.5) / (F.greatest("present_days", F.lit(1)) + 5))


def _silence(leaving: Column) -> tuple[Column, Column]:
    """The likelihood of the silent days for a customer who is still there, and for any customer."""
    stayed = F.exp(-(F.col("rate") + leaving) * F.col("silent_days"))
    return stayed, stayed + leaving / (leaving + F.col("rate")) * (1 - stayed)


def active_chance(customers: DataFrame, txns: DataFrame, dates: Sequence[dt.date], ahead: int = 90) -> DataFrame:
    """(as_of_date, customer_id, known, chance): the chance that a customer is active in the ``ahead`` days after each date.

    A customer is taken to be active at a steady rate until one day they leave for good. A silence that is long
    for the customer's own rate makes it likely that they have left, long before a fixed
    number of days has passed. How often customers leave is fitted for each date by
    likelihood, from sums that Spark adds up: one row for each date. ``known`` tells whether there was any ledger row.
    """
    rows = _watched(customers, txns, dates)
    fits = [F.struct(F.sum(F.log(_silence(F.lit(r))[1]) - r * F.col("present_days")).alias("likelihood"), F.lit(r).alias("leaving"))
            for r in LEAVING_RATES]
    fitted = rows.where("active_days > 0").groupBy("as_of_date").agg(F.array_max(F.array(*fits))["leaving"].alias("leaving"))
    rows = rows.join(F.broadcast(fitted), "as_of_date", "left").withColumn("leaving", F.coalesce("leaving", F.lit(LEAVING_RATES[0])))
    leaving, rate = F.col("leaving"), F.col("rate")
    stayed, any_way = _silence(leaving)
    chance = stayed / any_way * rate / (rate + leaving) * (1 - F.exp(-(rate + leaving) * ahead))
    return rows.select("as_of_date", "customer_id", F.col("last_day").isNotNull().alias("known"), chance.alias("chance"))


def chance_quality(chances: DataFrame, txns: DataFrame, date: dt.date, ahead: int = 90) -> tuple[int, float | None, float | None]:
    """How well the chances for ``date`` fit what followed, over customers with known ledger rows.

    Returns their number, the mean squared difference between chance and outcome, and the share of pairs of an
    active and an inactive customer in which the active one had the higher chance (ties count half).
    The last two are None if there is nothing to compare.
    """
    after = txns.where(F.col("txn_date").between(F.lit(date + dt.timedelta(1)), F.lit(date + dt.timedelta(ahead))))
    judged = (chances.where((F.col("as_of_date") == F.lit(date)) & F.col("known"))
              .join(after.select("customer_id").distinct().withColumn("_active", F.lit(1.0)), "customer_id", "left")
              .select("chance", F.coalesce("_active", F.lit(0.0)).alias("active")))
    count, error, share = judged.agg(F.count(F.lit(1)), F.avg((F.col("chance") - F.col("active")) ** 2), F.avg("active")).first()
    ranked = BinaryClassificationEvaluator(rawPredictionCol="chance", labelCol="active", numBins=0)
    return count, error, ranked.evaluate(judged) if share and share < 1 else None


def activity_change(customers: DataFrame, txns: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The day on which each customer's number of ledger rows a day changed most.

    Every day but the first splits a customer's time from ``first`` or their joining until ``last``.
    ``gain`` is how much likelier the rows are with a rate of their own before and from that day on than with
    one rate throughout; of equal gains the earliest day counts. Customers without rows in that time, or with a single day, are left out.

    A customer has at most one count for each calendar day, however many rows they own, so the
    counts of one customer fit in a row.
    """
    days = (last - first).days + 1
    ledger = distinct_ledger(txns.select("txn_id", "customer_id", "txn_date"))
    counts = ledger.groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("rows"))
    start = F.greatest(F.datediff("joined_date", F.lit(first)), F.lit(0))
    inside = (counts.join(customers.select("customer_id", start.alias("start")), "customer_id")
              .withColumn("day", F.datediff("txn_date", F.lit(first))).where((F.col("day") >= F.col("start")) & (F.col("day") < days)))
    series = inside.groupBy("customer_id").agg(F.first("start").alias("start"), F.collect_list("day").alias("day"), F.collect_list("rows").alias("rows"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SEARCHED_ROWS):
                batch = whole.slice(at, SEARCHED_ROWS)
                starts, day, rows = (batch.column(c) for c in (1, 2, 3))
                daily = np.zeros((len(batch), days))
                owner = np.repeat(np.arange(len(batch)), day.value_lengths().to_numpy())
                daily[owner, day.flatten().to_numpy()] = rows.flatten().to_numpy()
                change, before, after, gain = largest_change(daily, starts.to_numpy().astype(np.int64))
                found = change > 0
                yield pa.RecordBatch.from_arrays(
                    [c.filter(pa.array(found)) for c in (batch.column(0), *map(pa.array, (change, before, after, gain)))],
                    names=["customer_id", "change", "rate_before", "rate_after", "gain"])

    found = series.mapInArrow(searched, "customer_id long, change long, rate_before double, rate_after double, gain double")
    return found.select("customer_id", F.date_add(F.lit(first), F.col("change").cast("int")).alias("change_date"),
                        "rate_before", "rate_after", F.round("gain", 6).alias("gain"))


def largest_change(daily: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each row of daily counts, zero before day ``start``: the best day to split at, the rates before and from it, and the gain.

    Day 0 if the row has a single day.
    """
    last = daily.shape[1]
    before = np.cumsum(daily, axis=1) - daily
    total = daily.sum(axis=1, keepdims=True)
    day = np.arange(last)[None, :]
    length, rest = np.maximum(day - start[:, None], 1), last - day

    def fit(rows: np.ndarray, days: np.ndarray) -> np.ndarray:
        return rows * np.log(np.where(rows > 0, rows, 1) / days)

    gain = fit(before, length) + fit(total - before, rest) - fit(total, last - start[:, None])
    gain[day <= start[:, None]] = -np.inf
    most = gain.max(axis=1)
    at = np.where(np.isfinite(most), (gain >= most[:, None] - SAME_GAIN).argmax(axis=1), 0)
    row = np.arange(len(daily))
    return at, before[row, at] / length[row, at], (total[:, 0] - before[row, at]) / rest[0, at], gain[row, at]
