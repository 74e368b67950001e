"""Lists and dictionaries kept as text in Python's notation.

Catalogue exports hold values such as ``[{'id': 18, 'name': 'Drama'}]``: one
dictionary or a list of them, strings in single or double quotes with backslash
escapes, ``None`` for a missing value.  The text is cut into tokens, each token
is rewritten as JSON, and Spark's JSON reader does the rest, so that nothing
runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a string in either quotes, a bracket, colon or comma, or a bare word or number.
_TOKEN = (r"""(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{}:,]|[^\s'"\[\]{}:,]++""")
# One piece inside a string: an escape, or text without any.
_PIECE = (r"(?s)\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\[0-7]{1,3}|\\.|[^\\]++")
# Escaped characters and what they stand for in JSON; a backslash before a line break joins the lines.
_PLAIN_ESCAPES = {"\\'": "'", '\\"': '\\"', "\\\\": "\\\\", "\\n": "\\n", "\\r": "\\r", "\\t": "\\t",
                  "\\b": "\\b", "\\f": "\\f", "\\a": "\\u0007", "\\v": "\\u000b", "\\\n": ""}


def _unit(code: Column) -> Column:
    """A UTF-16 unit as a JSON escape."""
    return F.concat(F.lit("\\u"), F.lpad(F.hex(code), 4, "0"))


def _piece_as_json(piece: Column) -> Column:
    code = F.conv(F.substring(piece, 3, 8), 16, 10).cast("long")
    beyond = code - 0x10000
    plain = F.create_map(*[F.lit(t) for pair in _PLAIN_ESCAPES.items() for t in pair])
    return (F.when(~piece.startswith("\\"), F.replace(piece, F.lit('"'), F.lit('\\"')))
            .when(piece.rlike(r"^\\[xu][0-9A-Fa-f]{2}"), _unit(code))
            .when(piece.rlike(r"^\\U[0-9A-Fa-f]{8}"), F.when(beyond < 0, _unit(code)).otherwise(F.concat(
                _unit(F.lit(0xD800) + F.floor(beyond / 1024)), _unit(F.lit(0xDC00) + beyond % 1024))))
            .when(piece.rlike(r"^\\[0-7]"), _unit(F.conv(F.substring(piece, 2, 3), 8, 10).cast("long")))
            .otherwise(F.coalesce(F.try_element_at(plain, piece), F.concat(F.lit("\\"), piece))))


def _token_as_json(token: Column) -> Column:
    """Strings in JSON quotes; ``None`` as null; every other word or number as its text."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    pieces = F.regexp_extract_all(inner, F.lit(_PIECE), 0)
    written = F.when(inner.contains("\\"), F.array_join(F.transform(pieces, _piece_as_json), "")).otherwise(
        F.replace(inner, F.lit('"'), F.lit('\\"')))
    quoted = token.startswith("'") | token.startswith('"')
    return (F.when(quoted, F.concat(F.lit('"'), written, F.lit('"')))
            .when(token.rlike(r"^[\[\]{}:,]$"), token)
            .when(token == "None", F.lit("null"))
            .otherwise(F.concat(F.lit('"'), token, F.lit('"'))))


def dictionary_entries(text: Column, keys: Sequence[str]) -> Column:
    """The dictionaries in ``text`` as an array of structs of strings, one field for each of ``keys``.

    A single dictionary gives an array of one.  Numbers keep their text, an
    absent key or ``None`` is null, other keys are ignored.  Null or blank
    text and anything that is no such list give null; an empty list gives an
    empty array.
    """
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    # What no token covers may only be white space; else a quote is left open.
    covered = F.length(F.regexp_replace(F.array_join(tokens, ""), r"\s", "")) == F.length(F.regexp_replace(text, r"\s", ""))
    ends = F.lit(["]", "}"])
    kept = F.filter(tokens, lambda t, i: (t != ",") | ~F.coalesce(F.array_contains(ends, F.get(tokens, i + 1)), F.lit(False)))
    json = F.array_join(F.transform(kept, _token_as_json), "")
    json = F.when(F.get(tokens, F.lit(0)) == "{", F.concat(F.lit("[["), json, F.lit("]]"))).otherwise(
        F.concat(F.lit("["), json, F.lit("]")))
    fields = ",".join(f"`{k}`:string" for k in keys)
    read = F.from_json(F.when(covered, json), f"array<array<struct<{fields}>>>", {"allowUnquotedControlChars": "true"})
    return F.when(F.size(read) == 1, F.get(read, F.lit(0)))
