"""Tokenizers for text lines.

Each tokenizer is a regular expression for one token; tokens are its maximal matches.
They differ on purpose and must stay separate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than space, TAB, LF, CR and form feed.
WHITESPACE = "[^ \t\n\r\f]+"
# As WHITESPACE, and also breaking on the punctuation , . : ; ? ! [ ] '
PUNCTUATION = "[^ \t\n\r\f,.:;?!\\[\\]']+"
# Runs of characters other than space, double quote, comma, parentheses and asterisk (TAB kept).
QUOTES_PARENS = '[^ ",()*]+'

TOKENIZERS = {
    "whitespace": WHITESPACE,
    "punctuation": PUNCTUATION,
    "quotes_parens": QUOTES_PARENS,
}

# The same tokenizers as runs of separators: splitting on them and dropping empty pieces gives
# the same tokens, and is cheaper than extracting every match.
SEPARATORS = {
    "whitespace": "[ \t\n\r\f]+",
    "punctuation": "[ \t\n\r\f,.:;?!\\[\\]']+",
    "quotes_parens": '[ ",()*]+',
}


def pattern_for(tokenizer: str) -> str:
    try:
        return TOKENIZERS[tokenizer]
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; choose from {sorted(TOKENIZERS)}") from None


def tokens(line: Column, tokenizer: str = "whitespace") -> Column:
    """Array of the tokens of ``line``; never holds an empty token."""
    return F.regexp_extract_all(line, F.lit(pattern_for(tokenizer)), 0)


def pieces(line: Column, tokenizer: str = "whitespace") -> Column:
    """``line`` split on runs of the tokenizer's separators; may hold empty pieces at the ends,
    which callers drop after exploding."""
    pattern_for(tokenizer)
    return F.split(line, SEPARATORS[tokenizer], -1)


def single_space_tokens(line: Column) -> Column:
    """Split on single spaces the way Java's ``split(" ")`` does.

    Trailing empty tokens are dropped, leading and inner ones kept; an empty line gives one
    empty token and a line of only spaces gives none. TAB does not split.
    """
    trimmed = F.rtrim(line)
    return F.when((line != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")
