"""Column expressions with the numeric, text and calendar rules of the feeds.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and run on the executors.
"""

from epiframe.functions.calendar import (
    day_week,
    split_week_key,
    week_key_text,
)
from epiframe.functions.numeric import (
    ieee_divide,
    round_half_even,
    strict_sum,
)
from epiframe.functions.text import (
    concat_strict,
    label_two_ways,
    pad_left,
    paste,
    trim_to_null,
)

__all__ = [
    "concat_strict",
    "day_week",
    "ieee_divide",
    "label_two_ways",
    "pad_left",
    "paste",
    "round_half_even",
    "split_week_key",
    "strict_sum",
    "trim_to_null",
    "week_key_text",
]
