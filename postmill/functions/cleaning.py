"""Column expressions that clean four raw fields. Each returns null for null input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    replace,
    rpad,
    split_part,
    substring_index,
    when,
)

# Placeholders and other fixed strings found in client records.
UNKNOWN_FOLLOWERS = "User Info Error"
STORY_VIDEO = "multi-video(story page format)"
SAVE_LOCATION_PREFIX = "Local save in "
NO_TAGS = "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"

_COUNT_PATTERN = r"^ *[0-9]+(\.[0-9]+)? *+[kM]? *\z"


def follower_count(raw: Column) -> Column:
    """Parse a count such as '731', '1.5k' or '2M' as a bigint, truncating any remaining fraction.

    Returns 0 for the unknown-count placeholder, and null for other text or on bigint overflow.
    The decimal point is shifted in the string to avoid floating-point precision loss.
    """
    exponent = when(raw.contains("k"), 3).when(raw.contains("M"), 6).otherwise(0)
    number = btrim(raw, lit(" kM"))
    integer_part = substring_index(number, ".", 1)
    fractional_part = split_part(number, lit("."), lit(2))
    digits = concat(integer_part, rpad(fractional_part, exponent, "0"))
    return when(raw == UNKNOWN_FOLLOWERS, 0).when(
        raw.rlike(_COUNT_PATTERN), digits.try_cast("bigint")
    )


def media_type(raw: Column) -> Column:
    """Normalize the story video media type to 'video'."""
    return replace(raw, lit(STORY_VIDEO), lit("video"))


def is_video(raw: Column) -> Column:
    """Return whether the cleaned media type is exactly 'video'."""
    return media_type(raw) == "video"


def save_path(raw: Column) -> Column:
    """Extract the path from a save location."""
    return replace(raw, lit(SAVE_LOCATION_PREFIX), lit(""))


def tag_list(raw: Column) -> Column:
    """Replace the 'no tags' placeholder with an empty string."""
    return replace(raw, lit(NO_TAGS), lit(""))


CLEANING_RULES = {
    "follower_count": follower_count,
    "tag_list": tag_list,
    "is_image_or_video": media_type,
    "save_location": save_path,
}
