"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters up to U+0020 (spaces, tabs, line breaks and
# other control characters), the set a JVM string trim removes.  ``\z`` anchors
# at the very end, so a final line terminator is not treated specially.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_control(col: Column) -> Column:
    """Trim characters up to U+0020 from both ends; inner text is unchanged."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def replace_commas(col: Column, sep: str = " ") -> Column:
    """Replace every comma by ``sep`` literally; no trimming or collapsing."""
    return F.replace(col, F.lit(","), F.lit(sep))


def tag_text(col: Column) -> Column:
    """Normalised tag text: commas become spaces, then the ends are trimmed."""
    return trim_control(replace_commas(col, " "))
