"""Token rows and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_streams.functions.text import tokens


def token_rows(df: DataFrame, line: Column, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    return df.select(*keep, F.posexplode(tokens(line)).alias("pos", "token"))


def count_words(token_df: DataFrame, token_col: str = "token") -> DataFrame:
    """``word, n``: occurrences of each distinct token (exact text).

    The partial aggregate combines a frequent word inside each task before
    the shuffle, so the most common word sends one row per task.
    """
    return token_df.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("n"))
