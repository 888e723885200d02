"""Text functions for which Spark has no built-in one; they run on Arrow batches."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: All characters that Unicode counts as white space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def caseless(text: str) -> str:
    """``text`` without regard to case and composition: case folded, in Unicode form NFC."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", text).casefold())


def caseless_line(text: str) -> str:
    """``caseless`` text with each run of white space as one space, and none at the ends."""
    return WHITE_SPACE.sub(" ", caseless(text)).strip(" ")


@F.pandas_udf(T.StringType())
def caseless_column(texts: pd.Series) -> pd.Series:
    return texts.map(caseless, na_action="ignore")


@F.pandas_udf(T.StringType())
def caseless_line_column(texts: pd.Series) -> pd.Series:
    return texts.map(caseless_line, na_action="ignore")
