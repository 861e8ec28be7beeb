"""String normalization for codes and names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, length, lit, lpad, when

from parcelmill.functions import ColumnOrName, as_column

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The billing system's placeholder for a missing code.
BLANK_CODE = " "


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def zero_pad(code: ColumnOrName, width: int) -> Column:
    """Left-pad a code with zeros after any sign. Longer codes are not truncated."""
    text = as_column(code).cast("string")
    head = text.substr(1, 1)
    tail = text.substr(2, width)
    return (
        when(length(text) >= width, text)
        .when(head.isin("+", "-"), concat(head, lpad(tail, width - 1, "0")))
        .otherwise(lpad(text, width, "0"))
    )


def normalize_code(code: ColumnOrName, width: int) -> Column:
    """Restore a code's leading zeros, or return ``BLANK_CODE`` if it is blank or all zeros."""
    text = as_column(code).cast("string")
    padded = zero_pad(text, width)
    return when((strip(text) == "") | (padded == "0" * width), BLANK_CODE).otherwise(
        padded
    )


def blank_if_unlisted(code: ColumnOrName, allowed_codes: tuple[str, ...]) -> Column:
    """Return the code if it is in ``allowed_codes``, otherwise an empty string."""
    code = as_column(code)
    return when(code.isin(*allowed_codes), code).otherwise("")
