"""Column expressions shared by the operators."""

from tablekit.functions.text import (
    concat_strict,
    contains_ci,
    equals_ci,
    fold,
    fold_text,
    like_ci,
    locate_ci,
)
from tablekit.functions.dates import month_text, parse_mdy
from tablekit.functions.numeric import percent_of, scale_round

__all__ = [
    "concat_strict",
    "contains_ci",
    "equals_ci",
    "fold",
    "fold_text",
    "like_ci",
    "locate_ci",
    "month_text",
    "parse_mdy",
    "percent_of",
    "scale_round",
]
