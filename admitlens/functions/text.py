"""Column expressions that turn the board's free text into typed values.

Every function here returns a native Spark ``Column``: the parsing runs inside
whole-stage code generation on the executors, with no Python in the hot path.
A failed ``regexp_extract`` gives ``''``, so numbers are read with ``try_cast``.
Java's ``\\s`` only matches ASCII space unless ``(?U)`` is given, so patterns
that must see no-break spaces carry that flag.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space at either end of a text (no-break spaces included).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# A decision that starts, after white space, with one of these words.
ACCEPT_PATTERN = r"(?iU)^\s*accept"
REJECT_PATTERN = r"(?iU)^\s*reject"

# A GPA: one digit 2, 3 or 4, a dot and more digits, anywhere in the text.
GPA_PATTERN = r"([234]\.[0-9]+)"
GPA_CEILING = 4.0

# A GRE total: the first three digits after the first 'gre', any case.
GRE_PATTERN = r"(?i)gre.*?([0-9]{3})"

# A season's year: four digits, else F/S with two digits and a word boundary.
YEAR_FULL_PATTERN = r"([0-9]{4})"
YEAR_SHORT_PATTERN = r"[FSfs]([0-9]{2})\b"

# A count after removing thousands commas and surrounding white space.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip`` does."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def normalized_name(c) -> Column:
    """Lower-cased, stripped school text used to match alias rules."""
    return strip_unicode(F.lower(_col(c)))


def outcome(c) -> Column:
    """1 for an acceptance, 0 for a rejection, NULL otherwise."""
    c = _col(c)
    return (F.when(c.rlike(ACCEPT_PATTERN), F.lit(1))
            .when(c.rlike(REJECT_PATTERN), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def _first_number(c, pattern: str) -> Column:
    return F.regexp_extract(_col(c), pattern, 1).try_cast("double")


def bounded_gpa(c, ceiling: float = GPA_CEILING) -> Column:
    """First GPA-like decimal in the text, NULL when absent or above ``ceiling``."""
    v = _first_number(c, GPA_PATTERN)
    return F.when(v <= F.lit(ceiling), v).cast("double")


def gre_total(c) -> Column:
    """Three digits following 'gre' as a double, NULL when absent."""
    return _first_number(c, GRE_PATTERN)


def reported_flag(c) -> Column:
    """1 when the value is present, else 0."""
    return _col(c).isNotNull().cast("int")


def season_year(c) -> Column:
    """Admission year from a season text such as 'Fall 2026' or 'F16'."""
    c = _col(c)
    full = F.regexp_extract(c, YEAR_FULL_PATTERN, 1).try_cast("int")
    short = F.regexp_extract(c, YEAR_SHORT_PATTERN, 1).try_cast("int")
    return F.coalesce(full, F.lit(2000) + short).cast("int")


def grouped_number(c) -> Column:
    """A count written with thousands commas, or NULL when it is not a number."""
    t = strip_unicode(F.regexp_replace(_col(c), ",", ""))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).cast("double")


def percent_number(c) -> Column:
    """The number before a trailing '%', or NULL."""
    t = strip_unicode(_col(c))
    body = strip_unicode(F.regexp_extract(t, r"^(.*)%$", 1))
    return F.when(body.rlike(DECIMAL_PATTERN), body.try_cast("double")).cast("double")


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even, on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def fixed_decimals(c, digits: int) -> Column:
    """``c`` as text with exactly ``digits`` decimals and no grouping.

    The decimals are the double's exact value correctly rounded, ties to
    even (``format_number`` with a pattern).  ``format_string('%.2f')``
    rounds half up on the shortest decimal form instead, so 3.395, which is
    stored just below 3.395, would print as 3.40.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern))


def rate_pct(accepted, total) -> Column:
    """``100 * accepted / total`` in doubles, multiplying first; NULL for an empty group."""
    return F.try_divide(F.lit(100.0) * _col(accepted).cast("double"),
                        _col(total).cast("double"))


def like_pattern(text: str) -> str:
    """``%text%`` for a LIKE match; '%' and '_' inside stay wildcards, backslashes are literal."""
    return "%" + text.replace("\\", "\\\\") + "%"
