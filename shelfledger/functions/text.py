"""Column expressions for normalising manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, replace, translate


def without_spaces(text: Column | str) -> Column:
    """Remove all U+0020 spaces, preserving tabs and non-breaking spaces."""
    return replace(text, lit(" "), lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so that the length of ``text`` never changes."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
