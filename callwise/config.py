"""Run parameters, thresholds, score weights and reason rules.

The defaults are the values of the outreach programme: the as-of date, the
90-day windows, the segment thresholds and the five reason rules. Every
operator takes them as arguments so a run can change any of them without
touching code; the jobs read the as-of date and thresholds from their one-row
parameter tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

AS_OF_DATE = dt.date(2026, 9, 30)


@dataclass(frozen=True)
class Windows:
    """Look-back windows measured back from the as-of date, in days."""

    as_of: dt.date = AS_OF_DATE
    window_days: int = 90  # recent: age < 90; prior: 90 <= age < 180
    year_days: int = 365
    digital_channels: tuple[str, ...] = ("mobile", "online")
    salary_category: str = "salary"
    no_history_days: int = 9999  # days_since_last_txn for a customer with no ledger rows

    def with_as_of(self, as_of: dt.date) -> "Windows":
        return replace(self, as_of=as_of)


@dataclass(frozen=True)
class SegmentThresholds:
    """Ordered segment rules; the first rule that holds wins."""

    new_customer_months: int = 6
    dormant_days: int = 90
    cooling_activity_ratio: Decimal = Decimal("0.75")
    min_prior_txns_for_trend: int = 5
    growing_activity_ratio: Decimal = Decimal("1.15")
    growing_inflow_ratio: Decimal = Decimal("1.25")


@dataclass(frozen=True)
class Eligibility:
    """Limits a customer must reach to be called."""

    min_tenure_months: int = 6
    min_deposit: Decimal = Decimal("500.00")


@dataclass(frozen=True)
class ScoreWeights:
    """priority = 100 * (value_weight * min(deposits, value_cap) / value_cap + urgency_weight * urgency)."""

    value_cap: Decimal = Decimal("75000")
    value_weight: Decimal = Decimal("0.60")
    urgency_weight: Decimal = Decimal("0.40")


@dataclass(frozen=True)
class ReasonRule:
    """A reason code: fixed code, urgency and rationale, and a predicate.

    ``predicate`` is a Spark SQL boolean expression over the columns of a
    segmented customer-feature row (for example ``segment = 'Dormant'``). A
    NULL predicate counts as no match.
    """

    code: str
    urgency: Decimal
    rationale: str
    predicate: str


# The five reason rules of the outreach programme, most urgent first:
# code, urgency, rationale (the fixed text callers read) and trigger.
DEFAULT_RULES: tuple[ReasonRule, ...] = (
    ReasonRule("ATTRITION_RISK", Decimal("1.00"),
               "Activity down vs prior quarter on an active relationship",
               "segment = 'Cooling' AND deposit_balance >= 5000"),
    ReasonRule("SALARY_LOST", Decimal("0.95"),
               "Recurring salary credits stopped this quarter",
               "salary_credits_prior >= 2 AND salary_credits_recent = 0 AND deposit_balance >= 1000"),
    ReasonRule("REACTIVATE", Decimal("0.70"),
               "No transactions in 90+ days with balance still held",
               "segment = 'Dormant'"),
    ReasonRule("IDLE_CASH", Decimal("0.55"),
               "High checking balance, no savings product",
               "checking_balance >= 15000 AND NOT has_savings AND days_since_last_txn < 60"),
    ReasonRule("CROSS_SELL", Decimal("0.45"),
               "Rising activity or inflows on a single-product relationship",
               "segment = 'Growing' AND product_count = 1"),
)

# Planted behaviour labels, used only by validation reports and learned jobs.
PROFILE_LABELS: tuple[str, ...] = ("attriting", "dormant", "growing", "stable")

# Segment names in rule order.
SEGMENTS: tuple[str, ...] = ("New", "Dormant", "Cooling", "Growing", "Stable")

# Valid ledger categories and account vocabularies.
LEDGER_CATEGORIES: tuple[str, ...] = (
    "salary", "transfer_in", "card_purchase", "bill_pay", "atm_withdrawal", "fee")
ACCOUNT_TYPES: tuple[str, ...] = ("checking", "savings", "credit_card", "loan")
ACCOUNT_STATUSES: tuple[str, ...] = ("open", "closed", "frozen")


@dataclass(frozen=True)
class OutreachConfig:
    """Everything one outreach run needs besides its input tables."""

    windows: Windows = field(default_factory=Windows)
    thresholds: SegmentThresholds = field(default_factory=SegmentThresholds)
    eligibility: Eligibility = field(default_factory=Eligibility)
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    rules: tuple[ReasonRule, ...] = DEFAULT_RULES
    call_list_size: int = 20
