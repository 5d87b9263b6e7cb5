"""Column expressions shared by the operators: tokenizing, field splitting, lenient parsing."""

from linecraft.functions.dates import lenient_date, lenient_date_match, strict_int
from linecraft.functions.text import (
    TOKEN_SEPARATORS,
    fields,
    is_hidden_path,
    space_fields,
    tab_fields,
    tokens,
)

__all__ = [
    "TOKEN_SEPARATORS",
    "fields",
    "is_hidden_path",
    "lenient_date",
    "lenient_date_match",
    "space_fields",
    "strict_int",
    "tab_fields",
    "tokens",
]
