"""Column helpers for what Spark has no built-in function for."""

from wagerlake.functions.hashing import md5_mod
from wagerlake.functions.numeric import (erfc, money, money_value, pct_change, round_money,
                                         safe_ratio)
from wagerlake.functions.series import ewma_fold
from wagerlake.functions.text import content_terms

__all__ = ["erfc", "pct_change", "safe_ratio", "money", "money_value", "round_money", "md5_mod",
           "ewma_fold", "content_terms"]
