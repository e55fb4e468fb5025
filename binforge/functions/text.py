"""Text helpers as JVM-side column expressions (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around ledger lines: space, tab, carriage return and line feed.
# Spark's one-argument trim only removes spaces, so the set is passed explicitly.
LINE_WHITESPACE = " \t\r\n"

REPLACEMENT_CHAR = "�"


def strip_ws(text: Column) -> Column:
    """``text`` without leading and trailing space, tab, CR and LF."""
    return F.btrim(text, F.lit(LINE_WHITESPACE))


def occurrences(text: Column, needle: str) -> Column:
    """How many times ``needle`` occurs in ``text`` (non-overlapping)."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)).cast(
        "int"
    )


def has_bad_escape(text: Column) -> Column:
    """True when ``text`` holds a ``%`` not followed by two hex digits."""
    return text.rlike("%(?![0-9A-Fa-f]{2})")


def decode_form_component(text: Column) -> Column:
    """Decode one form-encoded key or value, tolerating damage.

    ``+`` becomes a space and ``%XX`` the byte XX; any other ``%`` stays literal. Bytes
    that do not form UTF-8 become U+FFFD, one per maximal invalid subsequence, as in
    standard lossy decoding.

    Most components hold no ``%``; they skip the regular expressions and the decoder,
    which only need to run on the rest.
    """
    # A lone '%' is escaped so the decoder keeps it literally.
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # A lead byte 0xED before 0xA0-0xBF would start an encoded surrogate. Standard lossy
    # decoding replaces the lead byte and each following byte separately; the JVM decoder
    # folds them into one replacement. Swapping the lead for 0xFF (never valid) gives the
    # standard result.
    escaped = F.regexp_replace(escaped, "%(?i:ED)(?=%[ABab][0-9A-Fa-f])", "%FF")
    plus_only = F.when(F.instr(text, "+") > 0, F.translate(text, "+", " ")).otherwise(text)
    return F.when(F.instr(text, "%") > 0, F.try_url_decode(escaped)).otherwise(plus_only)


def decoded_is_lossy(raw: Column, decoded: Column) -> Column:
    """True when decoding ``raw`` produced replacement characters not encoded in it."""
    expected = occurrences(raw, REPLACEMENT_CHAR) + occurrences(F.upper(raw), "%EF%BF%BD")
    return occurrences(decoded, REPLACEMENT_CHAR) > expected


def parse_array_literal(text: Column) -> Column:
    """Parse a brace-delimited array literal such as ``{a,"b c",d}`` into ``array<string>``.

    Elements in double quotes may hold commas and spaces, with a backslash escaping a
    quote or backslash; unquoted elements are taken as written. ``{}`` gives an empty
    array and NULL stays NULL.
    """
    inner = F.regexp_replace(F.regexp_replace(text, r"^\{", ""), r"\}$", "")
    tokens = F.regexp_extract_all(inner, F.lit(r'"(?:[^"\\]|\\.)*"|[^,"]+'), 0)
    return F.transform(
        tokens,
        lambda tok: F.when(
            tok.startswith('"'),
            F.regexp_replace(F.regexp_extract(tok, r'^"(.*)"$', 1), r"\\(.)", "$1"),
        ).otherwise(tok),
    )


def parse_document(text: Column) -> Column:
    """``text`` as a variant when all of it is one JSON value, else NULL.

    The JSON parser stops after the first value, whatever follows. Inside a list that
    ends with a mark, anything after the value hides or moves the mark.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of document"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == "end of document"
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))
