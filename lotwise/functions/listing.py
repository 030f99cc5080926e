"""Column expressions that clean raw car listings.

All of them are built-in Spark expressions, so a silver projection stays inside
one whole-stage-codegen span with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour names kept as they are in silver; every other value becomes OTHER_COLOUR.
# The list keeps the marketplace's spelling "Burgandy".
ALLOWED_COLOURS = [
    "White", "Black", "Silver", "Pearl", "Red", "Blue", "Gray", "Burgandy",
    "Gold", "Purple", "Brown", "Green", "Orange", "Yellow", "Beige", "Pink",
]
OTHER_COLOUR = "Other"

# Placeholder the marketplace writes when the odometer reading is unknown; it is
# read as a mileage of zero (exact case, also inside longer text).
MILEAGE_SENTINEL = "Unavailable"
MILEAGE_SENTINEL_VALUE = "0"

# Optional spaces, optional sign, digits, optional fraction, optional spaces.
# Group 1 is the whole part that becomes the integer mileage.
WHOLE_NUMBER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

RAW_COLUMNS = ["Model", "Make", "YOM", "Color", "Used", "Transmission", "Mileage", "Price", "Location"]
SILVER_COLUMNS = [
    "Model", "Make", "YOM", "Color", "Used", "Transmission", "Mileage", "Price", "Area", "City", "uid",
]
GOLD_COLUMNS = SILVER_COLUMNS[:-1]
# Order of the hashed fields that make a listing's key.
UID_FIELDS = ["Model", "Make", "YOM", "Color", "Used", "Transmission", "Mileage", "Price", "Area", "City"]
FEATURE_COLUMNS = ["Model", "Make", "YOM", "Color", "Used", "Transmission", "Mileage", "Area", "City"]
NUMERIC_FEATURES = ["Mileage", "YOM"]
CATEGORICAL_FEATURES = ["Make", "Used", "City", "Color", "Transmission", "Model", "Area"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "Price"
KEY = "uid"


def city_of(location: Column) -> Column:
    """Text before the first comma (the whole text when there is none); no trimming."""
    return F.substring_index(location, ",", 1)


def area_of(location: Column) -> Column:
    """Text between the first and second comma; null when there is no comma."""
    return F.when(
        F.instr(location, ",") > 0,
        F.substring_index(F.substring_index(location, ",", 2), ",", -1),
    )


def parse_mileage(mileage: Column, sentinel: str = MILEAGE_SENTINEL,
                  sentinel_value: str = MILEAGE_SENTINEL_VALUE) -> Column:
    """Odometer text to INT: sentinel to zero, whole part of a plain decimal, else null.

    Values outside the 32-bit range become null rather than wrapping.
    """
    replaced = F.regexp_replace(mileage, sentinel, sentinel_value)
    whole = F.regexp_extract(replaced, WHOLE_NUMBER_TEXT, 1)
    return whole.try_cast("int")


def row_uid(cols: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of the fields joined with no separator; null if any is null."""
    return F.sha2(F.concat(*[c.cast("string") for c in cols]), 256)


def bucket_colour(colour: Column, allowed: Sequence[str] = ALLOWED_COLOURS,
                  other: str = OTHER_COLOUR) -> Column:
    """Keep colours on the allow-list exactly; everything else, null included, is ``other``."""
    return F.when(colour.isin(list(allowed)), colour).otherwise(F.lit(other))
