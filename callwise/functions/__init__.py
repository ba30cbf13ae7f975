"""Column builders shared by the operators: exact rounding, calendar
arithmetic, keyed random draws and text keys. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from callwise.functions.rounding import div_half_up, ratio_half_up, round_half_up
from callwise.functions.dates import age_days, month_diff, utc_date, utc_midnight_micros
from callwise.functions.draws import keyed_uniform, pick_by_weight
from callwise.functions.text import branch_key

__all__ = [
    "div_half_up", "ratio_half_up", "round_half_up", "age_days", "month_diff",
    "keyed_uniform", "pick_by_weight", "branch_key", "utc_date", "utc_midnight_micros",
]
