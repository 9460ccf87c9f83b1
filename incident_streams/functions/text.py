"""Line tokenizer: lower-case the whole line, split on single spaces.

The bytes are decoded as UTF-8 (invalid sequences become U+FFFD) and the
whole line is lower-cased with the locale-independent Unicode full case
mapping (a word-final sigma becomes final sigma; dotted capital I becomes
``i`` plus a combining dot).  The line is split on U+0020 only: tabs,
newlines and punctuation stay inside tokens, leading and repeated spaces give
empty tokens, trailing empty tokens are dropped.  An empty line is one empty
token; a line of spaces or a null line gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_line(value: Column) -> Column:
    """Binary (or string) line decoded as valid UTF-8."""
    return F.make_valid_utf8(value.cast("string"))


def tokens(line: Column) -> Column:
    """The token array of a decoded line (empty for null)."""
    lowered = F.lower(line)
    trimmed = F.rtrim(lowered, F.lit(" "))
    return (F.when(line.isNull(), F.array().cast("array<string>"))
            .when(F.length(line) == 0, F.array(F.lit("")))
            .when(F.length(trimmed) == 0, F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
