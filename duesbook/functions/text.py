"""Normalization of manually entered text, so that variants of the same value compare equal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    isnotnull,
    java_method,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, and collapse repeated spaces. Blank text becomes null."""
    lowercased = lower(nullif(trim(text), lit("")))
    # Repeated spaces are rare, and a substring check is much cheaper than the regex.
    has_repeated_spaces = contains(text, lit("  "))
    return when(has_repeated_spaces, regexp_replace(lowercased, " +", " ")).otherwise(
        lowercased
    )


def normalize_zip(text: Column | str) -> Column:
    """Lowercase a postcode and remove all spaces. A blank postcode becomes null."""
    return replace(lower(nullif(trim(text), lit(""))), lit(" "))


def normalize_email(text: Column | str) -> Column:
    """Normalize an email address. Values without ``@`` (e.g. the common ``none``) become null."""
    return when(contains(text, lit("@")), normalize_text(text))


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC.

    Spark has no built-in function for this, but bundles the ICU library for collation support.
    Calling ICU directly keeps the data in the JVM.
    """
    composed = java_method(lit(_NORMALIZER), lit("compose"), text, lit(False))
    return when(isnotnull(text), composed)
