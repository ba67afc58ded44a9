"""Business rules of the retail data, as Spark Column expressions.

All functions take and return Columns, so they run inside whole-stage
codegen and compose with any DataFrame operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.sources.schemas import MONEY

# Source system tag written on every silver row.
SOURCE_SYSTEM = "Kafka"

# A stock code's head (first five characters) is numeric when it matches this
# pattern; it accepts what a lenient numeric cast accepts (spaces, a sign, a
# decimal point) without the cast's errors under ANSI mode.
NUMERIC_HEAD_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*) *$"

# Non-numeric codes with these prefixes are ordinary products, not specials.
ORDINARY_PREFIXES = ("DCGS", "GIFT")

# Text that stands for a missing value in exported data.
MISSING_TEXT = "nan"
UNKNOWN_CUSTOMER = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_adjustment(invoice_no: Column | str = "InvoiceNo") -> Column:
    """Manual accounting adjustment: invoice number starts with 'A'."""
    return _col(invoice_no).startswith("A")


def is_cancellation(invoice_no: Column | str = "InvoiceNo") -> Column:
    """Cancellation (returned goods): invoice number starts with 'C'."""
    return _col(invoice_no).startswith("C")


def is_order(invoice_no: Column | str = "InvoiceNo") -> Column:
    """Anything that is neither an adjustment nor a cancellation."""
    return ~is_adjustment(invoice_no) & ~is_cancellation(invoice_no)


def order_type(invoice_no: Column | str = "InvoiceNo") -> Column:
    return F.when(is_cancellation(invoice_no), F.lit("Cancellation")).otherwise(F.lit("Order"))


def missing_as_null(text: Column | str) -> Column:
    """The text 'nan' in any case stands for NULL."""
    c = _col(text)
    return F.when(F.lower(c) == MISSING_TEXT, F.lit(None).cast("string")).otherwise(c)


def normalize_customer(customer: Column | str = "CustomerID") -> Column:
    """NULL, blank or 'nan' (any case, surrounding white space ignored) is 'Unknown'."""
    c = _col(customer)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    unknown = c.isNull() | (stripped == "") | (F.lower(stripped) == MISSING_TEXT)
    return F.when(unknown, F.lit(UNKNOWN_CUSTOMER)).otherwise(c)


def stock_code_head(code_upper: Column) -> Column:
    return F.substring(code_upper, 1, 5)


def is_numeric_head(code_upper: Column) -> Column:
    return stock_code_head(code_upper).rlike(NUMERIC_HEAD_PATTERN)


def product_model(code_upper: Column) -> Column:
    return F.when(is_numeric_head(code_upper), stock_code_head(code_upper)).otherwise(code_upper)


def product_version(code_upper: Column) -> Column:
    rest = F.substring(code_upper, 6, 1 << 30)
    return F.when(is_numeric_head(code_upper) & (F.length(rest) > 0), rest)


def is_special(code_upper: Column) -> Column:
    ordinary = F.lit(False)
    for prefix in ORDINARY_PREFIXES:
        ordinary = ordinary | code_upper.startswith(prefix)
    return ~is_numeric_head(code_upper) & ~ordinary


def stock_code_columns(code: Column | str = "StockCode") -> dict[str, Column]:
    """StockCode (upper-cased, not trimmed), ProductModel, ProductVersion, IsSpecial."""
    upper = F.upper(_col(code))
    return {
        "StockCode": upper,
        "ProductModel": product_model(upper),
        "ProductVersion": product_version(upper),
        "IsSpecial": is_special(upper),
    }


# Surrogate keys. Natural keys made of up to twelve characters from 0-9 and
# A-Z (invoice numbers, customer numbers, product codes) are numbered
# exactly in base 37, which is injective and always non-negative. Any other
# natural key falls back to a 64-bit hash of the namespace and key with the
# sign bit set, so the two families can never meet.
_KEY_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_EXACT_KEY_PATTERN = r"^[0-9A-Z]{1,12}\z"
_SIGN_BIT = -(1 << 63)


def surrogate_key(namespace: str, natural: Column | str) -> Column:
    """64-bit key of (namespace, natural key); equal inputs give equal keys."""
    n = _col(natural)
    digits = F.transform(F.split(n, ""), lambda ch: F.instr(F.lit(_KEY_ALPHABET), ch).cast("long"))
    exact = F.aggregate(digits, F.lit(0).cast("long"), lambda acc, d: acc * 37 + d)
    hashed = F.xxhash64(F.lit(namespace), n).bitwiseOR(F.lit(_SIGN_BIT))
    return F.when(n.rlike(_EXACT_KEY_PATTERN), exact).otherwise(hashed)


def hash32_key(namespace: str, *natural: Column | str) -> Column:
    """32-bit hash key, as a 32-bit warehouse would compute it (collides at scale)."""
    return F.hash(F.lit(namespace), *[_col(c) for c in natural]).cast("long")


def float_to_money(price: Column | str) -> Column:
    """A float price read as its shortest decimal text (2.55, not 2.5499999)."""
    return _col(price).cast("string").cast(MONEY)
