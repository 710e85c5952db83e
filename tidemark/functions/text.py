"""Text cleaning, byte repair and CSV field handling as Spark column expressions.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing white space: space, tab, line feed, carriage return, form feed and
# vertical tab (Java's \s), anchored at the very end of the text.
TRAILING_WHITESPACE = r"\s+\z"
WHITESPACE = " \t\n\r\f\v"

# Text that the profiling reader treats as missing, in addition to the empty
# field (the default missing-value tokens of the pandas CSV reader).
MISSING_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# One CSV field: a quoted field (doubled quotes stand for one quote; commas and
# line breaks may appear inside) or an unquoted run without commas, after the
# comma before it. No match is empty, and possessive loops neither backtrack nor
# recurse, however many quotes a field holds.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

REPLACEMENT_CHAR = "�"

# A run of well-formed UTF-8 sequences (one character stands for one byte), then a byte that belongs to none.
STRAY_BYTE = (r"\G((?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
              r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
              r"|\xF4[\x80-\x8F][\x80-\xBF]{2})*+)[\x80-\xFF]")


def clean_text(c: Column | str) -> Column:
    """Remove trailing white space; text that is then empty becomes NULL.

    Leading blanks, inner blanks, case and Unicode form are kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    # most text ends otherwise, which its last byte tells faster than a pattern
    blank_end = reduce(lambda a, b: a | b, [c.endswith(blank) for blank in WHITESPACE])
    return F.nullif(F.when(blank_end, F.regexp_replace(c, TRAILING_WHITESPACE, "")).otherwise(c), F.lit(""))


def null_missing_tokens(c: Column | str) -> Column:
    """NULL for an empty field or one of the missing-value tokens, else the text as is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8; every invalid byte becomes U+FFFD."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def repair_utf8(raw: Column | str, replacement: str = "?") -> Column:
    """Decode bytes as UTF-8, turning each invalid byte (and any U+FFFD already present) into ``replacement``."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    marked = F.regexp_replace(F.decode(raw, "ISO-8859-1"), STRAY_BYTE, "$1" + replacement.replace("$", r"\$"))
    whole = F.decode(F.encode(marked, "ISO-8859-1"), "UTF-8")
    return F.replace(F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string")).otherwise(whole),
                     F.lit(REPLACEMENT_CHAR), F.lit(replacement))


def strip_final_cr(text: Column) -> Column:
    """Drop one carriage return that ends a record (it belongs to a CRLF line break)."""
    return F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", "")).otherwise(text)


def csv_fields(text: Column) -> Column:
    """Split one CSV record into its fields, removing enclosing quotes and undoubling inner ones.

    Only records that hold quotes need the pattern.
    """
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1)
    quoted = F.transform(
        parts,
        lambda p: F.when(
            p.startswith('"') & p.endswith('"') & (F.length(p) >= 2),
            F.replace(p.substr(F.lit(2), F.length(p) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(p),
    )
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ","))


def csv_quote(c: Column) -> Column:
    """Render one value as a CSV field: NULL as empty, quoting fields with a comma, quote or line break."""
    s = c.cast("string")
    needs = s.rlike(r'[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(s), F.lit(""))


def csv_line(*cols: Column) -> Column:
    """Join values into one CSV line, each rendered by :func:`csv_quote`."""
    return F.concat_ws(",", *[csv_quote(c) for c in cols])
