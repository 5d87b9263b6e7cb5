"""Readers for line tables and text files, the station lookup, and text and table writers."""

from linecraft.sources.lines import (
    LINE_COLUMNS,
    read_line_table,
    read_lines,
    read_table,
    read_text_files,
    visible_lines,
)
from linecraft.sources.lookup import (
    lookup_conflicts,
    parse_lookup_lines,
    read_lookup,
    read_lookup_lines,
    station_lookup,
)

__all__ = [
    "LINE_COLUMNS",
    "lookup_conflicts",
    "parse_lookup_lines",
    "read_line_table",
    "read_lookup",
    "read_lookup_lines",
    "read_lines",
    "read_table",
    "read_text_files",
    "station_lookup",
    "visible_lines",
]
