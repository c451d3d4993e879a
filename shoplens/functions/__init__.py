"""Column expressions shared by the analyses."""
from shoplens.functions.numbers import exact_mean, parse_decimal, rounded_ratio
from shoplens.functions.text import (
    EVENT_NAMES,
    clean_name,
    email_domain,
    is_customer_address,
    is_suffix_customer_address,
    normalized_email,
)

__all__ = [
    "EVENT_NAMES",
    "clean_name",
    "email_domain",
    "exact_mean",
    "is_customer_address",
    "is_suffix_customer_address",
    "normalized_email",
    "parse_decimal",
    "rounded_ratio",
]
