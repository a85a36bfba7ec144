"""Column expressions for names, labels, periods and descriptions.

All of them are native Spark expressions (no Python per row). "Strip" means the
Unicode strip of Python's ``str.strip``, which differs from Spark's ``trim``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curricula.functions import rules

# The characters Python's str.isspace() accepts, as a Java regex class.
_PY_SPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
             "\\u2028\\u2029\\u202F\\u205F\\u3000]")
_BIG = 1 << 30


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, f"\\A{_PY_SPACE}+|{_PY_SPACE}+\\z", "")


def py_rstrip(col: Column) -> Column:
    """Remove trailing white space as Python's ``str.rstrip()`` does."""
    return F.regexp_replace(col, f"{_PY_SPACE}+\\z", "")


def collapse_spaces(col: Column) -> Column:
    """Turn every white-space run into one space and trim the ends."""
    return F.trim(F.regexp_replace(col, f"{_PY_SPACE}+", " "))


def replace_all(col: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Apply literal, global replacements one after another."""
    for search, replacement in pairs:
        col = F.replace(col, F.lit(search), F.lit(replacement))
    return col


def delete_all(col: Column, needles: Sequence[str]) -> Column:
    return replace_all(col, [(n, "") for n in needles])


def tail(col: Column, start: int) -> Column:
    """Characters from 1-based position ``start`` on (Python ``s[start-1:]``)."""
    return F.substring(col, start, _BIG)


def normalize_label(col: Column, newline: str = "delete", strip: bool = True) -> Column:
    """Lower-case a menu or banner label.

    ``newline`` is ``'delete'`` (University 2), ``'space'`` (University 6) or
    ``'keep'``; ``strip`` applies the Python strip afterwards.
    """
    out = F.lower(col)
    if newline == "delete":
        out = F.replace(out, F.lit("\n"), F.lit(""))
    elif newline == "space":
        out = F.replace(out, F.lit("\n"), F.lit(" "))
    return py_strip(out) if strip else out


def canonical_course_name(col: Column) -> Column:
    """University 1 course name: symbol rules, lower-case, spelling rules, strip.

    Every ``7`` is deleted, also in ``7.5``: names are join keys, so the rule is kept.
    """
    out = replace_all(col, rules.ITU_COURSE_SYMBOL_RULES)
    return py_strip(replace_all(F.lower(out), rules.ITU_COURSE_WORD_RULES))


def strip_annotations(col: Column, tags: Sequence[str]) -> Column:
    """Lower-case, delete each listed tag in order, strip."""
    return py_strip(delete_all(F.lower(col), tags))


def au_program_name(col: Column) -> Column:
    return strip_annotations(col, rules.AU_PROGRAM_TAGS)


def cbs_course_name(col: Column) -> Column:
    return strip_annotations(col, rules.CBS_CREDIT_MARKS)


def program_from_url(col: Column) -> Column:
    """University 6 program name from its URL slug; not stripped."""
    out = delete_all(F.lower(col), rules.CBS_URL_DELETIONS)
    return replace_all(out, rules.CBS_URL_WORD_RULES)


def canonical_degree_name(col: Column) -> Column:
    """University 5 program name: abbreviate degree titles, default to an ``msc `` prefix."""
    out = replace_all(col, rules.SDU_DEGREE_RULES)
    head = F.substring(out, 1, 3)
    return F.when(head.isin(rules.SDU_DEGREE_PREFIXES), out).otherwise(F.concat(F.lit("msc "), out))


def grade_from_url(url: Column, markers: Sequence[tuple[str, str]] = tuple(rules.DTU_GRADE_MARKERS)) -> Column:
    """Grade of the first marker the URL contains, NULL if none does."""
    out = None
    for marker, grade in markers:
        cond = url.contains(marker)
        out = F.when(cond, F.lit(grade)) if out is None else out.when(cond, F.lit(grade))
    return out


def prefixed_program(grade: Column, name: Column) -> Column:
    """``grade + ' ' + name``, NULL when the grade is."""
    return F.concat(grade, F.lit(" "), name)


def grade_from_name(col: Column) -> Column:
    """University 5 grade from the first three characters of the canonical name."""
    head = F.substring(col, 1, 3)
    return (F.when(head.contains("bsc"), F.lit("bsc"))
            .when(head.contains("ma"), F.lit("ma"))
            .otherwise(F.lit("msc")))


def grade_prefix(col: Column) -> Column:
    """University 6 grade: the first three characters, right-stripped."""
    return py_rstrip(F.substring(col, 1, 3))


def card_program(label: Column) -> Column:
    """University 1 card programme label to a program name by fixed offsets.

    ``p = rstrip(label)[9:]``; the name is ``lower(p[:3]) + ' ' + lower(p[7:])`` with
    ``&`` as ``and``.
    """
    p = tail(py_rstrip(label), 10)
    out = F.concat(F.lower(F.substring(p, 1, 3)), F.lit(" "), F.lower(tail(p, 8)))
    return F.replace(out, F.lit("&"), F.lit("and"))


def card_title(title: Column) -> Column:
    """University 1 card title without its last 12 characters (credit suffix)."""
    return F.substring(title, 1, F.greatest(F.length(title) - 12, F.lit(0)))


def dtu_course_title(text: Column) -> Column:
    """University 2 course title: from the 8th character on, lower-cased, not stripped."""
    return F.lower(tail(text, 8))


def period_key(label: Column) -> Column:
    """Season label to a sortable key: autumn ``YYYY01``, spring ``YYYY02``, else NULL.

    Spring outranks autumn of the same year, as in the catalogue it comes from.
    """
    low = F.lower(label)
    year = F.right(low, F.lit(4))
    ok = year.rlike("^[0-9]{4}$")
    base = year.try_cast("int") * 100
    return (F.when(ok & low.contains("autumn"), base + 1)
            .when(ok & low.contains("spring"), base + 2)
            .cast("int"))


def period_sequence(year: Column, half: Column, use_all: Column) -> Column:
    """Semester codes ``YYYYH``, newest first, from ``(year, half)`` back to a lower bound.

    The bound is the previous year's first half (current half 1), the current year's
    first half (half 2) or 2019's first half (``use_all``).
    """
    low_year = F.when(use_all, F.lit(2019)).when(half == 1, year - 1).otherwise(year)
    years = F.when(year >= low_year, F.sequence(year, low_year, F.lit(-1))).otherwise(F.array().cast("array<int>"))
    codes = F.flatten(F.transform(years, lambda y: F.array(y * 10 + 2, y * 10 + 1)))
    return F.filter(codes, lambda c: (c <= year * 10 + half) & (c >= low_year * 10 + 1))


def mask_digits(col: Column) -> Column:
    """Replace each ASCII digit with ``X``; other characters, other digits included, stay."""
    return F.regexp_replace(col, "[0-9]", "X")


def structure_url(abs_href: Column) -> Column:
    """University 4 next hop: the program link plus ``programme-structure/``."""
    return F.concat(abs_href, F.lit("programme-structure/"))


def slug(col: Column) -> Column:
    """Each run of characters other than letters and digits made ``-``."""
    return F.regexp_replace(col, "(?U)[^\\p{Alnum}]+", "-")
