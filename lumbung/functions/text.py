"""Column expressions for cleaning names, labels and e-mail addresses.

All of them are built-in Spark expressions, so they run inside the JVM over whole tables and
pass NULL through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumbung.functions._cols import as_col

# Characters Python's str.strip() treats as whitespace: the Unicode White_Space set plus the
# four ASCII information separators (U+001C..U+001F).
WHITESPACE_CLASS = (
    "\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)
_EDGE_WHITESPACE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
_WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
# A maximal run of letters, or a maximal run of anything else.
_LETTER_RUNS = r"\p{L}+|\P{L}+"

# Degree spellings shortened in the advisor dimension, applied in this order.
DEGREE_COMPACTIONS = (("S.T", "ST"), ("M.T", "MT"), ("Ph.D", "PhD"))

# Degree punctuation added to the advisor name shown on a student, applied in this order.
DEGREE_PUNCTUATION = (
    (".", ". "),
    ("  ", " "),
    ("St ", "St. "),
    ("Dr ", "Dr. "),
    ("Phd", "Ph.D"),
    ("Ph.D.", "Ph.D"),
    ("Mkom", "M.Kom"),
    ("Skom", "S.Kom"),
    ("Spt", "S.Pt"),
)


def strip_text(col) -> Column:
    """Remove leading and trailing whitespace of any Unicode kind (``trim`` removes spaces only)."""
    return F.regexp_replace(as_col(col), _EDGE_WHITESPACE, "")


def collapse_whitespace(col) -> Column:
    """Replace every whitespace run, tabs and newlines included, by one space."""
    return F.regexp_replace(as_col(col), _WHITESPACE_RUN, " ")


def capitalize_first(col) -> Column:
    """First character upper case, the rest lower case."""
    c = as_col(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def title_case(col) -> Column:
    """Capitalise every maximal run of letters and lower-case the rest of it.

    A capital follows any non-letter, so ``o'NEIL s.t.`` becomes ``O'Neil S.T.``; ``initcap``
    would give ``O'neil S.t.``.
    """
    c = as_col(col)
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, capitalize_first), ""))


def clean_label(col) -> Column:
    """Strip, title-case, then collapse inner whitespace runs to one space."""
    return collapse_whitespace(title_case(strip_text(col)))


def replace_in_order(col, pairs) -> Column:
    """Apply literal, case-sensitive replacements one after another, each over the whole string."""
    c = as_col(col)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def compact_degrees(col) -> Column:
    """Advisor name as the advisor dimension stores it: strip, title case, shorten degrees.

    The rules ending in a dot never fire, so ``s.t.`` ends as ``ST.``.
    """
    return replace_in_order(title_case(strip_text(col)), DEGREE_COMPACTIONS)


def punctuate_degrees(col) -> Column:
    """Advisor name as shown on a student row: strip, title case, punctuate degrees, strip."""
    return strip_text(replace_in_order(title_case(strip_text(col)), DEGREE_PUNCTUATION))


def clean_email(col) -> Column:
    """Strip and lower-case an e-mail address."""
    return F.lower(strip_text(col))


def has_at_sign(col) -> Column:
    """True when the value contains '@'; NULL counts as false."""
    return F.coalesce(as_col(col).contains("@"), F.lit(False))


def flag_equals(col, token: str) -> Column:
    """1 when the upper-cased, untrimmed value equals ``token``, else 0 (NULL gives 0)."""
    return F.when(F.upper(as_col(col)) == F.lit(token), F.lit(1)).otherwise(F.lit(0))


def normalized_action(col) -> Column:
    """Action stripped of whitespace and upper-cased, as the class-change load compares it."""
    return F.upper(strip_text(col))
