"""Sharing the target list out to branches that can make only so many calls.

A customer with a home branch can be called by that branch alone, anyone else by any branch.
The best plan takes targets in order of priority and keeps each that still fits. A set of
targets fits if no branch has more customers of its own than calls, and if all targets together are
no more than all calls. So the plan is found with two rankings, by branch and overall, instead
of going through the targets one by one. Both are distributed sorts, as most targets may belong
to one branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.functions.text import branch_key
from callwise.operators.synth import ordered_ids


def calls_each_can_make(customers: DataFrame, contacts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(branch_key, calls): the calls that each branch's customers got from ``first`` to ``last``."""
    homes = customers.select("customer_id", branch_key().alias("branch_key")).where("branch_key IS NOT NULL")
    made = contacts.where(F.col("called") & F.col("call_date").between(F.lit(first), F.lit(last))).select("customer_id")
    counted = made.join(homes, "customer_id").groupBy("branch_key").agg(F.count(F.lit(1)).alias("calls"))
    return homes.select("branch_key").distinct().join(counted, "branch_key", "left").select(
        "branch_key", F.coalesce("calls", F.lit(0)).alias("calls"))


def _turns(*first: Column) -> list[Column]:
    return [*first, F.col("priority_score").desc(), F.col("customer_id").asc()]


def call_plan(targets: DataFrame, capacity: DataFrame) -> DataFrame:
    """The targets to call, each with its ``calling_branch``, at the highest total priority that fits.

    ``targets`` has a row per customer with branch and priority_score; ``capacity`` has branch_key and calls. Equal
    scores go to the smaller customer_id. Customers without a branch fill the calls left over,
    branch by branch. Only tables with one row for each branch are broadcast.
    """
    rows = targets.withColumn("branch_key", branch_key())
    ranked = ordered_ids(rows, _turns(F.col("branch_key").asc_nulls_first()), "_in_branch")
    starts = ranked.groupBy("branch_key").agg(F.min("_in_branch").alias("_first"))
    limits = starts.join(capacity, "branch_key").select("branch_key", (F.col("_first") + F.col("calls")).alias("_end"))
    fitting = ranked.join(F.broadcast(limits), "branch_key", "left").where("branch_key IS NULL OR _in_branch < _end")
    placed = ordered_ids(fitting.drop("_in_branch", "_end"), _turns(), "_overall")
    kept = placed.join(F.broadcast(capacity.agg(F.sum("calls").alias("_calls"))), F.col("_overall") <= F.col("_calls")).drop("_overall", "_calls")

    # Customers without a branch are numbered, and each branch takes as many numbers as it has calls left.
    at_home = kept.where("branch_key IS NOT NULL")
    used = at_home.groupBy("branch_key").agg(F.count(F.lit(1)).alias("used"))
    left = F.col("calls") - F.coalesce("used", F.lit(0))
    to_here = Window.orderBy("branch_key")  # one row for each branch
    spare = capacity.join(used, "branch_key", "left").where(left > 0).select(
        F.col("branch_key").alias("_taker"), F.sum(left).over(to_here).alias("_last"), (F.sum(left).over(to_here) - left).alias("_before"))
    anywhere = ordered_ids(kept.where("branch_key IS NULL"), _turns(), "_number").join(
        F.broadcast(spare), (F.col("_number") > F.col("_before")) & (F.col("_number") <= F.col("_last")))
    return at_home.withColumn("calling_branch", F.col("branch_key")).unionByName(
        anywhere.withColumn("calling_branch", F.col("_taker")).drop("_number", "_taker", "_last", "_before")).drop("branch_key")
