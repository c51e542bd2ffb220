"""Normalizing, validating and masking phone numbers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from quilate.functions.text import strip_to_null

# E.164: a plus sign and 7 to 15 digits, with no leading zero.
E164 = r"^\+[1-9]\d{6,14}\z"


@dataclass(frozen=True)
class NumberingPlan:
    """The format of domestic numbers, which may be entered without a plus sign. Colombia by default."""

    calling_code: int = 57
    national_digits: int = 10


def normalize_phone(
    phone: Column | str, plan: NumberingPlan = NumberingPlan()
) -> Column:
    """Remove whitespace, parentheses and hyphens, and convert domestic numbers to E.164.

    Blank text becomes null. Unrecognized values are kept for :func:`is_e164` to validate.
    """
    cleaned = regexp_replace(strip_to_null(phone), r"[()\-\p{IsWhite_Space}]", "")
    domestic_pattern = rf"^(?:{plan.calling_code})?(\d{{{plan.national_digits}}})\z"
    return regexp_replace(cleaned, domestic_pattern, f"+{plan.calling_code}$1")


def is_e164(phone: Column) -> Column:
    """Check whether the entire string is an E.164 number."""
    return phone.rlike(E164)


def mask_digits(value: Column) -> Column:
    """Mask all but the last four digits, or every digit if there are four or fewer."""
    mask_pattern = r"\d(?=(?:\D*+\d){4})"
    return when(
        value.rlike(mask_pattern), regexp_replace(value, mask_pattern, "*")
    ).otherwise(regexp_replace(value, r"\d", "*"))


def mask_phones_in_text(text: Column | str) -> Column:
    """Mask all but the last four digits wherever seven or more follow a plus sign."""
    first_digit = r"(?<=\+)(?=\d{7})"
    next_digit = r"\G(?<=\d)"
    return regexp_replace(text, rf"(?:{first_digit}|{next_digit})\d(?=\d{{4}})", "*")


def mask_long_numbers(text: Column | str) -> Column:
    """Mask every sequence of seven or more digits, which may be a phone number in any format."""
    return regexp_replace(text, r"\d(?:[ ().-]{0,3}+\d){6,}+", "*******")
