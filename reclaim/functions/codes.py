"""Code normalisation, flags and audit descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, inner spaces and case stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def is_digits(c: Column, max_len: int | None = None) -> Column:
    """True when the whole text is one or more ASCII digits (optionally at most ``max_len``)."""
    quant = "+" if max_len is None else "{1,%d}" % max_len
    return c.rlike(r"\A[0-9]" + quant + r"\z")


def normalize_status(c) -> Column:
    """Status text as an integer when, after trimming spaces, it is 1 to 9 ASCII digits; else null."""
    t = strip(c)
    return F.when(is_digits(t, 9), t.cast("int"))


def email_bounce(status, invalid_count) -> Column:
    """Y when the trimmed delivery status is R, U or X and at least 4 sends failed; else N."""
    s = strip(status)
    n = F.col(invalid_count) if isinstance(invalid_count, str) else invalid_count
    return F.when(s.isin("R", "U", "X") & (n >= 4), F.lit("Y")).otherwise(F.lit("N"))


def electronic_delivery(mode, feature) -> Column:
    """A feature history row chooses electronic delivery: mode YE, or AN for statements (208)."""
    m = strip(mode)
    f = F.col(feature) if isinstance(feature, str) else feature
    return F.coalesce((m == "YE") | ((m == "AN") & (f == 208)), F.lit(False))


def client_owned(account_type, brokerage_no) -> Column:
    """Y for fund accounts; otherwise Y when the brokerage number is digits within 10,000,000..89,999,999."""
    t = F.col(account_type) if isinstance(account_type, str) else account_type
    b = F.col(brokerage_no) if isinstance(brokerage_no, str) else brokerage_no
    in_range = is_digits(b, 18) & b.cast("decimal(20,0)").between(10_000_000, 89_999_999)
    return F.when(t == "TA", "Y").when(F.coalesce(in_range, F.lit(False)), "Y").otherwise("N")


def contact_description(channel, code, sub_code) -> Column:
    """Audit text of a client contact record; values trimmed, null printed as ``null``."""
    return F.format_string(
        "communication_channel=%s, contact_type=%s, contact_sub_type=%s",
        strip(channel), strip(code), strip(sub_code),
    )


def tax_form_description(label, code) -> Column:
    """Audit text of a tax-form contact: ``1042s`` for the 1042-S label, ``1099`` otherwise."""
    l = F.col(label) if isinstance(label, str) else label
    form = F.when(l == "TAX_FORM_1042S", "1042s").otherwise("1099")
    return F.format_string("communication_channel=MAIL, tax_form=%s, type_code=%s", form, strip(code))


def transaction_description(code) -> Column:
    """Audit text of a transaction contact."""
    return F.format_string("transaction_code=%s", strip(code))
