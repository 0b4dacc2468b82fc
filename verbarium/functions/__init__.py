"""Column-level building blocks: regexes and text expressions."""

from verbarium.functions.text import (
    body_text,
    normalize_for_search,
    physical_lines,
    python_number_literal,
    python_str_literal,
    query_line,
    search_tokens,
    strip_punctuation,
    strip_symbols,
    whitespace_terms,
    word_pieces,
    word_runs,
)

__all__ = [
    "body_text",
    "normalize_for_search",
    "physical_lines",
    "python_number_literal",
    "python_str_literal",
    "query_line",
    "search_tokens",
    "strip_punctuation",
    "strip_symbols",
    "whitespace_terms",
    "word_pieces",
    "word_runs",
]
