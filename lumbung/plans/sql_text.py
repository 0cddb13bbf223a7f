"""Text-cleaning expressions written as DuckDB SQL, shared by the SQL statements of the jobs.

The statements in ``lumbung.plans.sql`` state what each job computes in plain SQL over the
source tables, so the Spark plans can be checked against an independent engine. These helpers
spell the cleaning rules once: DuckDB has no title case, and its regular-expression ``\\s`` does
not cover Unicode whitespace.
"""

from __future__ import annotations

# Same character set as lumbung.functions.text.WHITESPACE_CLASS, in RE2 syntax.
WS = (
    r"\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def capitalize(x: str) -> str:
    return f"(upper(({x})[1]) || lower(({x})[2:]))"


def title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


def label(x: str) -> str:
    return f"regexp_replace({title(strip(x))}, '[{WS}]+', ' ', 'g')"


def email(x: str) -> str:
    return f"lower({strip(x)})"


def compact(x: str) -> str:
    return f"replace(replace(replace({title(strip(x))}, 'S.T', 'ST'), 'M.T', 'MT'), 'Ph.D', 'PhD')"


def punctuate(x: str) -> str:
    out = title(strip(x))
    for old, new in (
        (".", ". "),
        ("  ", " "),
        ("St ", "St. "),
        ("Dr ", "Dr. "),
        ("Phd", "Ph.D"),
        ("Ph.D.", "Ph.D"),
        ("Mkom", "M.Kom"),
        ("Skom", "S.Kom"),
        ("Spt", "S.Pt"),
    ):
        out = f"replace({out}, '{old}', '{new}')"
    return strip(out)


def in_range(x: str, low: str = "1677-09-22", high: str = "2262-04-11") -> str:
    return f"(case when {x} between DATE '{low}' and DATE '{high}' then {x} end)"
