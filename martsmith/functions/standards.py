"""Normalization rules for marketplace IDs, addresses, phone numbers, product types and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsmith.functions.text import (
    map_or_null,
    first_number,
    fold_accents,
    recode,
    repair_mojibake,
    replace_in_order,
    replace_original_substrings,
    strip_parentheses,
    zero_pad,
)

# Default campaign key for orders without a campaign.
NO_CAMPAIGN_ID = "CAMPAIGN00000"

# Official country names mapped to the display names used in the mart.
COUNTRY_NAMES = {
    "Moldova, Republic of": "Republic of Moldova",
    "Tanzania, United Republic of": "United Republic of Tanzania",
    "Taiwan, Province of China": "Taiwan",
    "Palestine, State of": "State of Palestine",
    "Korea, Republic of": "Korea",
    "Congo, Democratic Republic of the": "Congo",
}

# The merchant dimension keeps Moldova's official name.
MERCHANT_COUNTRY_NAMES = {
    name: display_name
    for name, display_name in COUNTRY_NAMES.items()
    if name != "Moldova, Republic of"
}

# Compound city names in the source feeds mapped to their canonical names.
CITY_NAMES = {"Louisville/Jefferson": "Louisville"}

# Product type variants in the catalogue mapped to their canonical names.
PRODUCT_TYPES = {
    "cosmetic": "cosmetics",
    "technology": "electronics and technology",
    "toolss": "tools",
    "school supplies": "stationary and school supplies",
    "stationary": "stationary and school supplies",
}
DEFAULT_PRODUCT_TYPE = "others"

# Spelling variants of the discount and quantity units, in replacement order.
DISCOUNT_UNITS = ("pct", "%%", "percent")
QUANTITY_UNITS = ("px", "pieces", "piece", "pcs", "PCs", "PC")

# Substring replacements for merchant names.
MERCHANT_NAME_PARTS = {".com": "", ", Inc": " Inc"}

# Labels for the flag that records whether a campaign offer was redeemed.
AVAILED_LABELS = {1: "Yes", 0: "No"}


def street(text: Column) -> Column:
    """Collapse whitespace, capitalize words and pad numbers to five digits: '00012 Elm Way'."""
    collapsed = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    zero_prefixed = F.regexp_replace(collapsed, r"(?<![^ ])[0-9]++(?![^ ])", "0000$0")
    return F.initcap(
        F.regexp_replace(zero_prefixed, r"(?<![^ ])0+(?=[0-9]{5,}+(?![^ ]))", "")
    )


def city(text: Column) -> Column:
    """Map known compound city names to their canonical names."""
    return recode(text, CITY_NAMES)


def user_country(text: Column) -> Column:
    """Map a user's country to its display name after removing accents and parenthesized text."""
    return recode(strip_parentheses(fold_accents(text)), COUNTRY_NAMES)


def merchant_country(text: Column) -> Column:
    """Repair mojibake, drop parenthesized text and map a merchant's country to its display name."""
    return recode(strip_parentheses(repair_mojibake(text)), MERCHANT_COUNTRY_NAMES)


def staff_country(text: Column) -> Column:
    """Normalize a staff member's country like ``merchant_country``, but also map Moldova."""
    return recode(strip_parentheses(repair_mojibake(text)), COUNTRY_NAMES)


def phone(text: Column) -> Column:
    """Format a phone number as '+' and its Unicode digits, minus one leading trunk prefix '1'."""
    return F.concat(F.lit("+"), F.regexp_replace(text, r"\A\P{Nd}*+1|\P{Nd}+", ""))


def merchant_id(text: Column) -> Column:
    """Zero-pad a four-digit merchant ID to five digits, leaving other IDs unchanged."""
    needs_padding = (F.length(text) == 12) & text.rlike(r"\AMERCHANT[0-9]{4}\z")
    return F.when(
        needs_padding, F.concat(F.lit("MERCHANT0"), F.substring(text, 9, 4))
    ).otherwise(text)


def merchant_name(text: Column) -> Column:
    """Remove '.com' and the comma before 'Inc' from a merchant name."""
    return replace_in_order(text, MERCHANT_NAME_PARTS)


def next_product_id(text: Column) -> Column:
    """Increment an ID's five-digit suffix, leaving IDs without one unchanged."""
    prefix = F.left(text, F.length(text) - 5)
    next_suffix = zero_pad(F.right(text, F.lit(5)).try_cast("int") + 1, 5)
    return F.when(text.rlike(r"[0-9]{5}\z"), F.concat(prefix, next_suffix)).otherwise(
        text
    )


def product_type(text: Column) -> Column:
    """Normalize a product type. Underscores become spaces after recoding, so aren't remapped."""
    return F.coalesce(
        F.translate(recode(text, PRODUCT_TYPES), "_", " "), F.lit(DEFAULT_PRODUCT_TYPE)
    )


def discount(text: Column) -> Column:
    """Normalize the discount unit to '%'."""
    return replace_original_substrings(text, dict.fromkeys(DISCOUNT_UNITS, "%"))


def discount_percent(text: Column) -> Column:
    """Extract the first number with at most three digits from a discount string."""
    return F.regexp_substr(text, F.lit("(?<![0-9])[0-9]{1,3}(?![0-9])")).cast("int")


def quantity(text: Column) -> Column:
    """Normalize the quantity unit to 'Pieces'."""
    return replace_in_order(text, dict.fromkeys(QUANTITY_UNITS, "Pieces"))


def units(text: Column) -> Column:
    """Parse the unit count from a quantity string."""
    return first_number(text, max_digits=9).cast("int")


def card_number(number: Column) -> Column:
    """Restore the leading zeros lost when a card number was stored as an integer."""
    return zero_pad(number, 10)


def fill_job_level(title: Column, level: Column) -> Column:
    """Fill a null job level with 'Student' when the job title is 'Student'."""
    return F.coalesce(level, F.when(title == "Student", "Student"))


def campaign_id(text: Column) -> Column:
    """Fill a null campaign key with the key of the 'No Campaign' dimension member."""
    return F.coalesce(text, F.lit(NO_CAMPAIGN_ID))


def availed_label(flag: Column) -> Column:
    """Return 'Yes' for 1, 'No' for 0 or null, and null for any other value."""
    return map_or_null(F.coalesce(flag, F.lit(0)), AVAILED_LABELS)
