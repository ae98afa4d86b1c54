"""Extract headings, tables and links from HTML pages."""

import html
import re
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_REMAINDER_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+>"
_NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"
)
_NON_HREF_ATTRIBUTE_PATTERN = (
    rf"(?!href\s*=)[^\s=>]++(?:\s*=\s*+{_ATTRIBUTE_VALUE_PATTERN})?\s*+"
)
_HREF_PREFIX_PATTERN = rf"a\s++(?:{_NON_HREF_ATTRIBUTE_PATTERN})*+href\s*=\s*+"
_HEADING_PATTERN = (
    rf"h3(?=[\s>]){_TAG_REMAINDER_PATTERN}(?:[^<]++|<(?!/?h3[\s>]))*+(?=</)"
)

# Captures the text after the "<" of a heading, a link, or an opening or closing table tag. Only
# the "<" is consumed, so links nested inside a heading also match.
_ELEMENT_PATTERN = rf"(?is)<(?=({_HEADING_PATTERN}|{_HREF_PREFIX_PATTERN}{_ATTRIBUTE_VALUE_PATTERN}|/?table(?=[\s>])))"
_ENTITY_PATTERN = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)")


def extract_tables_with_headings(page: Column) -> Column:
    """Return the ``headings`` and ``links`` of each table that is the first to follow an ``h3``.

    A table's links include those of nested tables, and an unclosed table extends to the end of the
    page. Spark extracts the relevant tags; the Python UDF only tracks their nesting.
    """

    @arrow_udf("array<struct<headings array<string>, links array<string>>>")
    def group_by_table(pages: pa.Array) -> pa.Array:
        string_list = pa.list_(pa.string())
        result_type = pa.list_(
            pa.struct({"headings": string_list, "links": string_list})
        )
        return pa.array(
            [
                _group_elements_by_table(elements or [])
                for elements in pages.to_pylist()
            ],
            result_type,
        )

    return group_by_table(
        regexp_extract_all(
            regexp_replace(page, _NON_CONTENT_PATTERN, ""), lit(_ELEMENT_PATTERN)
        )
    )


def extract_heading_text(heading: Column) -> Column:
    """Strip tags, decode entities and trim a heading from :func:`extract_tables_with_headings`."""
    escaped = regexp_replace(
        heading, rf"(?:\A|</?)[A-Za-z]{_TAG_REMAINDER_PATTERN}", ""
    )
    return regexp_replace(
        _decode_entities(escaped, html.unescape), r"(?U)\A\s+|(?<!\s)\s+\z", ""
    )


def extract_href(link: Column) -> Column:
    """Return the unquoted, unescaped ``href`` of a link from :func:`extract_tables_with_headings`."""
    value = regexp_replace(link, rf"(?i)\A{_HREF_PREFIX_PATTERN}", "")
    is_quoted = value.startswith('"') | value.startswith("'")
    unquoted = when(is_quoted, value.substr(lit(2), length(value) - 2)).otherwise(value)
    return _decode_entities(unquoted, _unescape_attribute)


def _group_elements_by_table(elements: list[str]) -> list[tuple[list[str], list[str]]]:
    headings = []
    links = []
    tables = []
    open_tables = []
    for element in elements:
        match element[0].lower():
            case "h":
                headings.append(element)
            case "a":
                links.append(element)
            case "t":
                open_tables.append(
                    {"headings": headings, "start": len(links), "stop": None}
                )
                tables.append(open_tables[-1])
                headings = []
            case "/" if open_tables:
                open_tables.pop()["stop"] = len(links)
    with_headings = (table for table in tables if table["headings"])
    return [
        (table["headings"], links[table["start"] : table["stop"]])
        for table in with_headings
    ]


def _unescape_attribute(value: str) -> str:
    """Decode entities as browsers do, preserving query parameters like ``&copy=1`` or ``&region=2``."""
    return _ENTITY_PATTERN.sub(
        lambda match: (
            html.unescape(match[0])
            if match[1] in html5 or match[1][0] == "#"
            else match[0]
        ),
        value,
    )


def _decode_entities(escaped: Column, unescape) -> Column:
    """Decode HTML entities in strings containing ``&``, using a UDF as Spark has no built-in for it."""

    @arrow_udf(StringType())
    def decode_entities(texts: pa.Array) -> pa.Array:
        has_entity = pc.match_substring(texts, "&").fill_null(False)
        decoded = [unescape(text) for text in texts.filter(has_entity).to_pylist()]
        return pc.replace_with_mask(texts, has_entity, pa.array(decoded, texts.type))

    # Marked nondeterministic so that filtering on the result doesn't evaluate the UDF twice.
    return decode_entities.asNondeterministic()(escaped)
