"""Reading the post tables and their text formats, and writing results."""

from postpulse.sources.files import read_archives, read_numbered_lines
from postpulse.sources.sinks import delimited_line, write_delimited, write_parquet, write_text_lines
from postpulse.sources.tables import load_table
from postpulse.sources.text import (
    read_clean_text, read_features, read_fields, read_lexicon, read_lines, read_posts_json, read_regions,
    read_report, read_scored_text, read_valences, read_zone_map,
)

__all__ = [
    "read_archives", "read_numbered_lines",
    "load_table", "delimited_line", "write_delimited", "write_parquet", "write_text_lines", "read_clean_text",
    "read_features", "read_fields", "read_lexicon", "read_lines", "read_posts_json", "read_regions",
    "read_report", "read_scored_text", "read_valences", "read_zone_map",
]
