"""Word tokenization. A word is a run of characters other than ASCII whitespace."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_lowercase_matches(text: Column, pattern: str) -> Column:
    """Lowercase the ASCII letters in `text` and return all matches of `pattern`."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(pattern), 0)
