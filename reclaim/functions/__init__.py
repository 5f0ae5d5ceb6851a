"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from reclaim.functions.codes import (
    client_owned,
    contact_description,
    electronic_delivery,
    email_bounce,
    is_digits,
    normalize_status,
    strip,
    tax_form_description,
    transaction_description,
)
from reclaim.functions.time import OPEN_END, active_at, covers, instant, day_start_minus

__all__ = [
    "OPEN_END",
    "active_at",
    "client_owned",
    "contact_description",
    "covers",
    "day_start_minus",
    "electronic_delivery",
    "email_bounce",
    "instant",
    "is_digits",
    "normalize_status",
    "strip",
    "tax_form_description",
    "transaction_description",
]
