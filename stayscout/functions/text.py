"""Clean review text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    left,
    length,
    regexp_replace,
    split,
    substring_index,
    trim,
    when,
)

# Patterns replaced with a space during cleaning. (?U) enables Unicode whitespace matching.
_TAG_PATTERN = r"<[^>]+>"
_URL_PATTERN = r"(?U)(?:http|www\.)\S+"
_IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"


def occurrences(text: Column, char: str) -> Column:
    """Count the occurrences of ``char`` in ``text``."""
    return array_size(split(text, re.escape(char))) - 1


def strip_markup(text: Column) -> Column:
    """Replace each HTML tag, then each URL, with a space.

    Most texts contain neither, so cheap substring checks guard the regexes. Text after the last
    ``>`` is excluded from tag matching, as every ``<`` there would trigger a scan that can't match.
    """
    tail = substring_index(text, ">", -1)
    head = regexp_replace(left(text, length(text) - length(tail)), _TAG_PATTERN, " ")
    without_tags = when(text.contains(">"), concat(head, tail)).otherwise(text)
    may_contain_url = text.contains("http") | text.contains("www.")
    return when(
        may_contain_url, regexp_replace(without_tags, _URL_PATTERN, " ")
    ).otherwise(without_tags)


def clean_text(text: Column) -> Column:
    """Remove HTML tags and URLs, then collapse and trim whitespace."""
    return trim(regexp_replace(strip_markup(text), _IRREGULAR_WHITESPACE_PATTERN, " "))
