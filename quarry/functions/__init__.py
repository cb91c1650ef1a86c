"""Column expressions shared by every job: dump-line handling and the analyzer."""

from quarry.functions.text import (
    analyze,
    markup_strip,
    run_ends,
    run_entries,
    term_count_entries,
    tokens_from_clean,
)
from quarry.functions.xml import (
    attribute_map,
    attribute_names,
    is_declaration,
    is_row_line,
    line_text,
    root_tag_name,
    unescape_xml,
    well_formed_row,
)

__all__ = [
    "analyze",
    "attribute_map",
    "attribute_names",
    "is_declaration",
    "is_row_line",
    "line_text",
    "markup_strip",
    "root_tag_name",
    "run_ends",
    "run_entries",
    "term_count_entries",
    "tokens_from_clean",
    "unescape_xml",
    "well_formed_row",
]
