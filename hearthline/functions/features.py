"""Extract normalised features from free-text listing fields. Unrecognised values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import ascii_lower, ascii_trim, ascii_upper, first_match

# In order of precedence: 'semi-detached' contains 'detached', and a studio is also a flat.
PROPERTY_TYPES = (
    "semi-detached",
    "detached",
    "terraced",
    "bungalow",
    "maisonette",
    "studio",
    "flat",
    "land",
)
TENURES = ("freehold", "leasehold", "share of freehold")


def _last_word(address: Column) -> Column:
    return F.substring_index(F.substring_index(ascii_trim(address), " ", -1), ",", -1)


def district(address: Column) -> Column:
    """Extract the trailing postal district, such as QG12. The pattern allows 77,220 distinct values."""
    return ascii_upper(first_match(_last_word(address), r"\A([A-Za-z]{1,2}\d{1,2})\z"))


def area(address: Column) -> Column:
    """Extract the postal area, the letter prefix of the district."""
    return ascii_upper(first_match(_last_word(address), r"\A([A-Za-z]{1,2})\d{1,2}\z"))


def strip_district(address: Column) -> Column:
    """Trim an address and remove its postal district. Assumes the address ends in one."""
    return F.regexp_replace(ascii_trim(address), r"[A-Za-z]{1,2}\d{1,2}\z", "")


def house_numbers(street: Column) -> Column:
    """Extract the digit sequences from a street address, in order and separated by spaces."""
    return F.trim(F.regexp_replace(street, r"\D+", " "))


def normalise_street(street: Column) -> Column:
    """Lowercase a street address and remove whitespace and punctuation. Only ASCII characters are affected."""
    return ascii_lower(F.regexp_replace(street, r"[\p{ASCII}&&[^A-Za-z0-9]]+", ""))


def property_type(title: Column) -> Column:
    return F.coalesce(
        *[F.when(title.rlike(f"(?i){kind}"), kind) for kind in PROPERTY_TYPES]
    )


def room_count(rooms: Column) -> Column:
    return first_match(rooms, r"\A\s*(\d{1,2})(?!\d)").cast("int")


def bedroom_count(bedrooms: Column) -> Column:
    """Parse the count like ``room_count``, treating a studio as zero bedrooms."""
    return F.coalesce(
        room_count(bedrooms), F.when(bedrooms.rlike(r"(?i)\A\s*studio\s*\z"), 0)
    )


def tenure_type(tenure: Column) -> Column:
    return F.coalesce(
        *[F.when(tenure.rlike(rf"(?i)\A\s*{kind}"), kind) for kind in TENURES]
    )


def energy_grade(epc_rating: Column) -> Column:
    return ascii_upper(first_match(epc_rating, r"(?i)\A\s*([a-g])\s*\z"))


def tax_band(council_tax_band: Column) -> Column:
    return ascii_upper(
        first_match(council_tax_band, r"(?i)\A\s*(?:band )?([a-h])\s*\z")
    )
