"""Text normalisation for event names and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six event names the shop's tracker emits, in their canonical lower-case form.
EVENT_NAMES = (
    "view_item",
    "item_view",
    "add_to_cart",
    "checkout_start",
    "login_start",
    "login_success",
)

# The shop's own e-mail domain; accounts using it are staff, not customers.
STAFF_DOMAIN = "shopstaff.example"


def clean_name(col: str | Column = "event_name") -> Column:
    """Event name trimmed of surrounding spaces and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(" \t\n\r\f\v")))


def normalized_email(col: str | Column = "email_address") -> Column:
    """Address trimmed and lower-cased, so case and padding never split an account."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.btrim(c, F.lit(" \t\n\r\f\v")))


def email_domain(col: str | Column = "email_address") -> Column:
    """Text after the last '@' of the normalised address (whole address if none)."""
    return F.substring_index(normalized_email(col), "@", -1)


def is_customer_address(col: str | Column = "email_address",
                        staff: str = STAFF_DOMAIN) -> Column:
    """True when the address is present and does not contain the staff domain anywhere.

    This is the broad rule: sub-domains and look-alike domains that merely
    contain the staff domain are excluded too.
    """
    e = normalized_email(col)
    return e.isNotNull() & ~e.contains(staff.lower())


def is_suffix_customer_address(col: str | Column = "email_address",
                               staff: str = STAFF_DOMAIN) -> Column:
    """True when the address is present and does not end with '@' + staff domain.

    This is the narrow rule: sub-domains of the staff domain and domains that
    merely contain it count as customers.
    """
    e = normalized_email(col)
    return e.isNotNull() & ~e.endswith("@" + staff.lower())
