"""Eligibility, reason codes, priority scores and the call list.

A reason rule is data (code, urgency, rationale, predicate), so the rule set
can be changed at run time. All rules are evaluated in one projection over the
contactable rows: the matches of a customer form a small array (at most one
entry per rule), the audit trail explodes it, and the target list keeps its
most urgent entry with ``array_max``. Because ``customer_id`` is unique in the
customer master, that equals ranking candidates per customer, but needs no
join back and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callwise.config import Eligibility, ReasonRule, ScoreWeights
from callwise.functions import div_half_up
from callwise.sources.schemas import RATIO_LIMIT

TOP = "_top"


def contactable_expr(e: Eligibility) -> Column:
    return (F.col("tenure_months") >= e.min_tenure_months) & (F.col("deposit_balance") >= F.lit(e.min_deposit))


def contactable(segments: DataFrame, e: Eligibility) -> DataFrame:
    """Customers past onboarding with at least the minimum on deposit."""
    return segments.where(contactable_expr(e))


def _rule_struct(rule: ReasonRule, index: int) -> Column:
    return F.struct(
        F.lit(rule.urgency).cast(RATIO_LIMIT).alias("urgency"),
        F.lit(-index).alias("neg_order"),  # equal urgencies resolve by declaration order
        F.lit(rule.code).alias("reason"),
        F.lit(rule.rationale).alias("rationale"),
    )


def rule_matches(rules: Sequence[ReasonRule]) -> Column:
    """Array of the matching rules' structs, in declaration order."""
    arr = F.array(*[F.when(F.expr(r.predicate), _rule_struct(r, i)) for i, r in enumerate(rules)])
    return F.filter(arr, lambda m: m.isNotNull())


def top_reason(rules: Sequence[ReasonRule]) -> Column:
    """The most urgent matching rule's struct, NULL when none matches."""
    return F.array_max(rule_matches(rules))


def priority_score_expr(deposit: Column, urgency: Column, w: ScoreWeights) -> Column:
    """100 * (vw * min(deposit, cap) / cap + uw * urgency), exact, then 1 dp
    halves away from zero, as a double."""
    cap = F.lit(w.value_cap)
    numerator = (F.lit(100 * w.value_weight) * F.least(deposit, cap)
                 + F.lit(100 * w.urgency_weight) * urgency * cap)
    return div_half_up(numerator, cap, 1, unit_scale=6).cast("double")


def reason_rows(contactable_rows: DataFrame, rule: ReasonRule) -> DataFrame:
    """Customers matching one rule, with the rule's fixed values."""
    return contactable_rows.where(F.expr(rule.predicate)).select(
        "customer_id", F.lit(rule.code).alias("reason"),
        F.lit(rule.urgency).cast(RATIO_LIMIT).alias("urgency"), F.lit(rule.rationale).alias("rationale"))


def candidate_reasons(contactable_rows: DataFrame, rules: Sequence[ReasonRule]) -> DataFrame:
    """Every (customer, matching reason): the audit trail."""
    return (contactable_rows.select("customer_id", F.inline(rule_matches(rules)))
            .select("customer_id", "reason", "urgency", "rationale"))


def priority_scores(contactable_rows: DataFrame, rules: Sequence[ReasonRule], w: ScoreWeights) -> DataFrame:
    """Every candidate reason with its priority score."""
    return (contactable_rows.select("customer_id", "deposit_balance", F.inline(rule_matches(rules)))
            .select("customer_id", "reason", "urgency", "deposit_balance",
                    priority_score_expr(F.col("deposit_balance"), F.col("urgency"), w).alias("priority_score")))


TARGET_COLUMNS = ["customer_id", "branch", "segment", "deposit_balance", "product_count",
                  "days_since_last_txn", "activity_ratio", "reason", "rationale", "priority_score",
                  "true_profile"]


def with_top_reason(segments: DataFrame, e: Eligibility, rules: Sequence[ReasonRule]) -> DataFrame:
    """Segments plus ``_top``: the kept reason struct, NULL when the customer is
    not contactable or matches no rule."""
    return segments.withColumn(TOP, F.when(contactable_expr(e), top_reason(rules)))


def kept_reason_rows(segments: DataFrame, e: Eligibility, rules: Sequence[ReasonRule],
                     columns: Sequence[str]) -> DataFrame:
    """``columns`` plus the kept rule's fields, one row per targeted customer.

    The kept reason is unfolded with a generator rather than filtered on, so
    the optimizer cannot copy the rule and segment expressions into a pushed
    filter: each is evaluated once per customer.
    """
    kept = F.filter(F.array(F.when(contactable_expr(e), top_reason(rules))), lambda m: m.isNotNull())
    return segments.select(*columns, F.inline(kept))


def target_list(segments: DataFrame, e: Eligibility, rules: Sequence[ReasonRule], w: ScoreWeights) -> DataFrame:
    """One row per contactable customer matching a rule, under the most urgent one."""
    cols = ["customer_id", "branch", "segment", "deposit_balance", "product_count", "days_since_last_txn",
            "activity_ratio", "true_profile"]
    return kept_reason_rows(segments, e, rules, cols).select(
        "customer_id", "branch", "segment", "deposit_balance", "product_count", "days_since_last_txn",
        "activity_ratio", "reason", "rationale",
        priority_score_expr(F.col("deposit_balance"), F.col("urgency"), w).alias("priority_score"),
        "true_profile")


def ranked_top(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a bounded top-k (each task keeps n rows),
    and the rank is numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


CALL_LIST_COLUMNS = ["rank", "customer_id", "branch", "segment", "reason", "priority_score",
                     "deposit_balance", "days_since_last_txn", "rationale"]


def call_list(targets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-priority targets, ties broken by smaller customer_id."""
    order = [F.col("priority_score").desc(), F.col("customer_id").asc()]
    return ranked_top(targets, n, order).select(*CALL_LIST_COLUMNS).orderBy("rank")
