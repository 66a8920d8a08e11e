"""String expressions used across the jobs: contact clean-up, phone numbers, search,
money text and display labels.  All are built-in Column expressions (no Python UDFs), so
they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mobile_digits(raw) -> Column:
    return F.regexp_replace(_col(raw), r"[^0-9]", "")


def normalize_mobile(raw, customer: bool = True) -> Column:
    """Canonical ``+91`` form of a typed Indian mobile number.

    Digits only; 10 digits get ``+91``; 12 digits starting with ``91`` get ``+``.  Any
    other shape becomes ``+digits`` in the customer form, and stays the raw text in the
    agent form (the two login paths treat odd input differently)."""
    raw = _col(raw)
    d = mobile_digits(raw)
    other = F.concat(F.lit("+"), d) if customer else raw
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(F.length(d) == 10, F.concat(F.lit("+91"), d))
        .when((F.length(d) == 12) & d.startswith("91"), F.concat(F.lit("+"), d))
        .otherwise(other)
    )


def is_valid_mobile(customer_form) -> Column:
    """A customer-form number is usable from 13 characters (``+91`` and ten digits)."""
    return F.length(_col(customer_form)) >= 13


def normalize_email(col) -> Column:
    return F.lower(F.trim(_col(col)))


def clean_email(col) -> Column:
    """Trim surrounding white space (any Unicode space) and lower-case."""
    return F.lower(F.regexp_replace(_col(col), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))


def first_name(col) -> Column:
    return F.substring_index(_col(col), " ", 1)


def local_mobile(col) -> Column:
    return F.regexp_replace(_col(col), r"^\+91", "")


def matches(col, text: str | None) -> Column:
    """``LIKE '%text%'`` ignoring case; ``%`` and ``_`` in the text stay wildcards."""
    if text is None:
        return F.lit(True)
    return F.lower(_col(col)).like(f"%{text.lower()}%")


def or_default(col, default) -> Column:
    """Falsy-default: null, empty text and zero all take ``default``."""
    c = _col(col)
    d = F.lit(default) if not isinstance(default, Column) else default
    return F.when(c.isNull(), d).when(c.cast("string").isin("", "0", "0.0", "0.00"), d).otherwise(c)


def or_default_text(col, default: str) -> Column:
    """A text field, or ``default`` when it is null or empty."""
    c = _col(col)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def parse_quantity(text) -> Column:
    """Pack count from typed text, as a decimal: the leading integer (sign kept); none or 0
    gives 1, and more than 25 digits, too many for any amount, give null."""
    lead = F.regexp_extract(_col(text), r"^\s*([+-]?\d+)", 1)
    n = F.nullif(lead, F.lit("")).try_cast("decimal(25,0)")
    return F.when(F.coalesce(lead, F.lit("")) == "", F.lit(1)).when(n == 0, F.lit(1)).otherwise(n)


def format_inr(amount) -> Column:
    """Rupee text with Indian digit grouping and no trailing zeros.

    ``1234567`` gives ``12,34,567``; ``1234.50`` gives ``1,234.5``.  The integer part keeps
    its last three digits and groups the rest in twos."""
    a = _col(amount)
    absval = F.abs(a)
    whole = F.floor(absval).cast("decimal(38,0)").cast("string")
    frac2 = F.lpad(((absval - F.floor(absval)) * 100).cast("int").cast("string"), 2, "0")
    frac = F.regexp_replace(frac2, "0+$", "")
    head = F.regexp_extract(whole, r"^(\d*?)(\d{1,3})$", 1)
    tail = F.regexp_extract(whole, r"^(\d*?)(\d{1,3})$", 2)
    grouped_head = F.regexp_replace(head, r"(\d)(?=(\d\d)+$)", "$1,")
    int_text = F.when(head == "", tail).otherwise(F.concat(grouped_head, F.lit(","), tail))
    sign = F.when(a < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, int_text, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    )


# Order status -> report label, as the order pages print them.  Unknown statuses show
# the label of a freshly placed order.
STATUS_LABELS: dict[str, str] = {
    "placed": "Order Placed",
    "confirmed": "Confirmed",
    "processing": "Processing",
    "out_for_delivery": "Out for Delivery",
    "delivered": "Delivered ✓",
    "cancelled": "Cancelled",
}


def status_label(status) -> Column:
    pairs = []
    for k, v in STATUS_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(status)), F.lit(STATUS_LABELS["placed"]))


def first_keyword(col, keywords: list[tuple[str, str]], default: str) -> Column:
    """The tag of the first ``(keyword, tag)`` whose keyword occurs in the lower-cased text."""
    lowered = F.lower(_col(col))
    expr = F.lit(default)
    for keyword, tag in reversed(keywords):
        expr = F.when(lowered.contains(keyword), F.lit(tag)).otherwise(expr)
    return expr
