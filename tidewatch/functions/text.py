"""String tokenization and formatting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.columns import ColumnOrName, as_column


def tokens(text: ColumnOrName, separator: str = "_") -> Column:
    """Split ``text`` on the single-character ``separator`` and drop trailing empty tokens.

    Leading and interior empty tokens are preserved. A string containing only separators yields
    no tokens, while an empty string yields one empty token.
    """
    trimmed = F.rtrim(text, F.lit(separator))
    only_separators = (trimmed == "") & (as_column(text) != "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, re.escape(separator))
    )


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Fill the ``{}`` placeholders in ``template`` with ``values``, in order."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [as_column(value).cast("string"), F.lit(literal)]
    return F.concat(*parts)


def format_array(array: ColumnOrName) -> Column:
    """Format an array as a string, such as ``[1, 7, 2]``."""
    return format_template(
        "[{}]", F.array_join(as_column(array).cast("array<string>"), ", ", "null")
    )
