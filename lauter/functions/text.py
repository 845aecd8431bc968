"""Text cleaning. Only U+0020 counts as a space, and no Unicode normalization is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.functions.names import column

ELLIPSIS = "..."


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.when(column(text) != "", column(text))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_as_null(F.trim(text))


def folded(text: Column | str) -> Column:
    """Normalize text for comparison by trimming and lowercasing it. Blank text becomes null."""
    return F.lower(trim_to_null(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null input returns an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def truncate_text(text: Column | str, width: int) -> Column:
    """Limit text to `width` code points for display, ending with an ellipsis if truncated."""
    truncated = F.concat(F.substring(text, 1, width - len(ELLIPSIS)), F.lit(ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(column(text))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
