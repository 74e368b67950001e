"""Free-text normalisation: money, dates, durations and identifiers.

Each parser comes in two steps, ``*_match`` (find the figure) and
``*_from_match`` (convert it).  Jobs project the match into its own column
first: Catalyst does not inline an expensive column used several times, so
the generated code stays small and each regex runs once per value.

Scraped values mix many notations ("$21.5 million", "$1,234,567", ranges,
footnote markers, lists of fragments).  Each parser here is a pure column
expression built from Java regular expressions and native casts, so it runs
inside whole-stage code generation with no Python in the hot path.

Regex notes: ``(?U)`` makes ``\\s`` match the no-break space and other
Unicode white space, and ``(?d)`` makes ``.`` stop only at ``\\n``, which is
how the patterns are meant to read.  Java needs ``\\$`` in a replacement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money formats: "$<number> million|billion" and "$1,234,567".
MONEY_FORM_ONE = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_FORM_TWO = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
# A money range such as "$10-12 million": everything from the first "$" to the
# last dash that is not followed by a lower-case letter.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"
# Footnote markers such as "[3]" and the white space after them.
CITATION = r"\[\d+\]\s*"

# The stricter forms used to measure coverage of raw money text.
MONEY_COVERAGE_ONE = r"\$\d+\.?\d*\s*[mb]illion"
MONEY_COVERAGE_TWO = r"\$\d{1,3}(?:,\d{3})+"

# Full English month names, in calendar order.
MONTHS = ("January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December")
_MONTH = "(?:" + "|".join(MONTHS) + ")"
# Date formats, tried in this order at each position:
DATE_FORM_ONE = _MONTH + r"\s[123]\d,\s\d{4}"      # July 11, 1990
DATE_FORM_TWO = r"\d{4}.[01]\d.[123]\d"             # 1990-07-11, 1990/07/11
DATE_FORM_THREE = _MONTH + r"\s\d{4}"               # July 1990
DATE_FORM_FOUR = r"\d{4}"                           # 1990

# "1 hour 42 minutes", "1h 5m", "2 hours" or "102 minutes".
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# A film identifier: "tt" and seven digits.
IMDB_ID = r"tt\d{7}"

_U = "(?Ud)"
_IU = "(?iUd)"


def extract_first(col: Column, pattern: str, flags: str = _U) -> Column:
    """Leftmost match of ``pattern``; null when nothing matches."""
    return F.regexp_substr(col, F.lit(flags + pattern))


def extract_imdb_id(link: Column) -> Column:
    """Leftmost ``tt`` + seven digits; an eight-digit id keeps its first seven."""
    return F.regexp_substr(link, F.lit(IMDB_ID))


def collapse_ranges(text: Column) -> Column:
    """Reduce a money range to its upper bound by cutting up to the last dash."""
    return F.regexp_replace(text, F.lit(_U + MONEY_RANGE), F.lit(r"\$"))


def strip_citations(text: Column) -> Column:
    """Remove footnote markers such as ``[3]`` and the space after them."""
    return F.regexp_replace(text, F.lit(_U + CITATION), F.lit(""))


def money_match(text: Column) -> Column:
    """The leftmost money figure in ``text`` (either format, case-insensitive), or null."""
    return F.regexp_substr(text, F.lit(f"{_IU}{MONEY_FORM_ONE}|{MONEY_FORM_TWO}"))


def money_from_match(m: Column) -> Column:
    """Dollar amount of a figure found by ``money_match``.

    "$<n> million" multiplies by 10^6 and "$<n> billion" by 10^9 (matching is
    case-insensitive, and "millon" is tolerated).  "$1,234,567" drops the
    dollar sign and commas but keeps dots, so "$1.234" is 1.234 and
    "$1.234.567" is not a number.  No figure, or no valid number, gives null.
    """
    in_words = _IU + r"(\d+\.?\d*)\s*([mb])illi?on"
    unit = F.lower(F.regexp_extract(m, in_words, 2))
    digits = F.when(unit != "", F.regexp_extract(m, in_words, 1)).otherwise(F.regexp_replace(m, r"(?U)[$,\s]", ""))
    return digits.try_cast("double") * F.when(unit == "m", 1e6).when(unit == "b", 1e9).otherwise(1.0)


def money_value(text: Column) -> Column:
    """Dollar amount of the leftmost money figure in ``text`` as a double."""
    return money_from_match(money_match(text))


def box_office_match(text: Column) -> Column:
    """Box-office text: ranges collapsed, then the leftmost money figure."""
    return money_match(collapse_ranges(text))


def box_office_value(text: Column) -> Column:
    """Box-office text to dollars: ranges collapsed, then the money rule."""
    return money_from_match(box_office_match(text))


def budget_text(text: Column) -> Column:
    """Budget text cleaned for parsing: ranges collapsed, footnotes removed."""
    return strip_citations(collapse_ranges(text))


def budget_match(text: Column) -> Column:
    """Budget text: ranges collapsed, footnotes removed, then the leftmost money figure."""
    return money_match(budget_text(text))


def budget_value(text: Column) -> Column:
    """Budget text to dollars: ranges collapsed, footnotes removed, money rule."""
    return money_from_match(budget_match(text))


def release_date_match(text: Column) -> Column:
    """The leftmost date in one of the four formats (case-sensitive), or null.

    At each position the formats are tried in order: "July 11, 1990",
    "1990-07-11" (any separator), "July 1990", "1990".
    """
    return F.regexp_substr(text, F.lit(
        _U + "|".join([DATE_FORM_ONE, DATE_FORM_TWO, DATE_FORM_THREE, DATE_FORM_FOUR])))


def date_from_match(m: Column) -> Column:
    """Calendar date of a text found by ``release_date_match``.

    A missing day or month is 1; an impossible date gives null.
    """
    spaced = F.regexp_replace(m, F.lit(r"(?U)\s"), F.lit(" "))
    numeric = F.concat_ws("-", F.substring(m, 1, 4), F.substring(m, 6, 2), F.substring(m, 9, 2))
    return (F.when(m.rlike(_U + "^" + DATE_FORM_ONE + "$"), F.try_to_date(spaced, "MMMM d, yyyy"))
            .when(m.rlike(_U + "^" + DATE_FORM_TWO + "$"), F.try_to_date(numeric, "yyyy-MM-dd"))
            .when(m.rlike(_U + "^" + DATE_FORM_THREE + "$"), F.try_to_date(spaced, "MMMM yyyy"))
            .when(m.rlike(r"^\d{4}$"), F.try_to_date(m, "yyyy")))


def release_date_value(text: Column) -> Column:
    """First date in ``text`` in one of four case-sensitive formats (see ``release_date_match``)."""
    return date_from_match(release_date_match(text))


def duration_minutes(text: Column) -> Column:
    """Running-time text to minutes, from the leftmost case-sensitive match.

    "1 hour 42 minutes" gives 102 and "102 minutes" 102.  Absent groups count
    as 0, so text with no match gives 0, while a null input stays null.
    """
    def group(i: int) -> Column:
        g = F.regexp_extract(text, _U + DURATION, i)
        return F.coalesce(g.try_cast("double"), F.lit(0.0))

    hours, minutes, only_minutes = group(1), group(2), group(3)
    return F.when(text.isNotNull(),
                  F.when(only_minutes != 0, only_minutes).otherwise(hours * 60 + minutes))


def matches_any(text: Column, patterns: list[str] | tuple[str, ...], flags: str = _IU) -> Column:
    """True when any pattern matches somewhere in ``text``."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | text.rlike(flags + p)
    return cond
