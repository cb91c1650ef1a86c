"""Column expressions for line-oriented XML dumps.

A dump file holds one XML element per line: a declaration, a root open tag,
one self-closing ``<row name="value" ... />`` per record and a root close tag.
These helpers read such lines without an XML parser, so that one bad line
never affects another and attribute values can be kept escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\r\x0b\x0c"

# Line shapes.
ROW_LINE = r"^\s*<row\s"  # a row line, well-formed or not
PAIR = r"\w+=\"[^\"]*\""  # one complete name="value" pair
WELL_FORMED_ROW = r"^<row(?:\s+\w+=\"[^\"]*\")*+\s*/>$"  # on trimmed text
DECLARATION = r"^<\?xml.*\?>$"  # on trimmed text
ROOT_OPEN = r"^<([A-Za-z_][\w.:-]*)>$"
ROOT_CLOSE = r"^</([A-Za-z_][\w.:-]*)>$"

# Entities decoded by ``unescape_xml``; numeric references are decoded too.
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
ENTITY_HEAD = r"^(#[xX]0*[0-9a-fA-F]{1,6}|#0*[0-9]{1,7}|amp|lt|gt|quot|apos);"


def line_text(value: Column) -> Column:
    """The line without one leading byte-order mark and without trailing CRs."""
    return F.regexp_replace(F.regexp_replace(value, "^\ufeff", ""), r"\r+\z", "")


def trim_ws(c: Column) -> Column:
    """Trim every kind of ASCII whitespace, not only spaces."""
    return F.trim(c, F.lit(WHITESPACE))


def is_row_line(text: Column) -> Column:
    """True for a line that opens a ``<row`` element (complete or cut off)."""
    return text.rlike(ROW_LINE)


def is_declaration(trimmed: Column) -> Column:
    return trimmed.rlike(DECLARATION)


def root_tag_name(trimmed: Column, closing: bool = False) -> Column:
    """The element name of a line that is exactly ``<name>`` (or ``</name>``), else null."""
    name = F.regexp_extract(trimmed, ROOT_CLOSE if closing else ROOT_OPEN, 1)
    return F.when(name != "", name)


def attribute_pairs(text: Column) -> Column:
    """Every complete ``name="value"`` pair of a line, in line order.

    Returns ``array<struct<name string, value string>>`` with raw (untrimmed,
    still escaped) values.  A value whose closing quote is missing is absent.
    """
    pieces = F.regexp_extract_all(text, F.lit(PAIR), 0)
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.substring_index(p, '="', 1).alias("name"),
            F.substring(
                p,
                F.length(F.substring_index(p, '="', 1)) + 3,
                F.length(p) - F.length(F.substring_index(p, '="', 1)) - 3,
            ).alias("value"),
        ),
    )


def attribute_names(pairs: Column) -> Column:
    return F.transform(pairs, lambda p: p["name"])


def attribute(pairs: Column, name: str) -> Column:
    """The trimmed value of attribute ``name``; the later one wins if repeated."""
    hits = F.filter(pairs, lambda p: p["name"] == F.lit(name))
    return trim_ws(F.try_element_at(hits, F.lit(-1))["value"])


def attribute_map(pairs: Column) -> Column:
    """``map<string,string>`` of trimmed values; a repeated name keeps its last value."""
    names = attribute_names(pairs)
    last = F.filter(
        pairs,
        lambda p, i: (F.size(names) - F.array_position(F.reverse(names), p["name"])) == i,
    )
    return F.map_from_entries(
        F.transform(last, lambda p: F.struct(p["name"], trim_ws(p["value"])))
    )


def well_formed_row(text: Column) -> Column:
    """True when the trimmed line is ``<row``, pairs, ``/>`` with no name twice."""
    names = attribute_names(attribute_pairs(text))
    return trim_ws(text).rlike(WELL_FORMED_ROW) & (
        F.size(names) == F.size(F.array_distinct(names))
    )


def _decode_piece(piece: Column) -> Column:
    """Decode the entity that opens ``piece`` (the text after an ``&``)."""
    ent = F.regexp_extract(piece, ENTITY_HEAD, 1)
    digits = F.regexp_extract(ent, "^#[xX]?0*([0-9a-fA-F]+)$", 1)
    hex_digits = F.when(ent.startswith("#x") | ent.startswith("#X"), digits).otherwise(F.conv(digits, 10, 16))
    point = F.conv(hex_digits, 16, 10).cast("bigint")
    is_character = point.between(1, 0xD7FF) | point.between(0xE000, 0x10FFFF)
    # A reference to no character stays as it was written.
    safe = F.when(is_character, F.lpad(hex_digits, 8, "0"))
    char = F.coalesce(F.decode(F.unhex(safe), "utf-32"), F.concat(F.lit("&"), ent, F.lit(";")))
    for name, value in NAMED_ENTITIES.items():
        char = F.when(ent == name, F.lit(value)).otherwise(char)
    rest = F.substring(piece, F.length(ent) + 2, F.lit(2147483647))
    return F.when(ent == "", F.concat(F.lit("&"), piece)).otherwise(F.concat(char, rest))


def unescape_xml(c: Column) -> Column:
    """Decode XML escapes: the five named entities and numeric references.

    Done in one left-to-right pass over the pieces between ``&`` signs, so an
    escaped ampersand (``&amp;lt;``) decodes to the literal text ``&lt;``.
    """
    parts = F.split(c, "&", -1)
    decoded = F.concat(
        F.element_at(parts, 1),
        F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), _decode_piece), ""),
    )
    return F.when(F.instr(c, "&") == 0, c).otherwise(decoded)
