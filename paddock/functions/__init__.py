"""Column expressions: lenient parsing, stored labels and exact rounding."""
from paddock.functions.numeric import (
    completed_years, round_half_even, round_percent, round_ratio,
)
from paddock.functions.parsing import (
    NULL_TOKENS, clean_text, coerce, parse_as, parse_date, parse_double, parse_integer,
    parse_truncated,
)

__all__ = [
    
    "NULL_TOKENS",
    "clean_text", "coerce", "completed_years", "parse_as", "parse_date",
    "parse_double", "parse_integer", "parse_truncated", "round_half_even", "round_percent",
    "round_ratio",
]
