"""Record cleansing and validation rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every Unicode white-space character (Java's \s with Unicode character classes).
WHITESPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_space(text) -> Column:
    """Remove all white space, not only at the ends; null stays null."""
    return F.regexp_replace(_col(text), WHITESPACE, "")


def zero_pad(text, width: int) -> Column:
    """Left-pad an all-digit code with zeros to ``width``; other text and longer codes unchanged."""
    t = _col(text)
    return F.when(t.rlike("^[0-9]+$") & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(t)


def right_pad(text, width: int, fill: str = " ") -> Column:
    """Right-pad to ``width`` without cutting longer text (``rpad`` alone would cut)."""
    t = _col(text)
    return F.when(F.length(t) < width, F.rpad(t, width, fill)).otherwise(t)


def all_digits(text) -> Column:
    return _col(text).rlike("^[0-9]+$")


def is_ipv4(text) -> Column:
    """Anchored dotted-quad IPv4 check (each part 0-255)."""
    part = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    return _col(text).rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is not true (false or null), in the given order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in rules]))


def format_decimal(value, places: int = 2) -> Column:
    """A number as text with ``places`` decimals, half-up, no grouping separators."""
    v = _col(value)
    return F.round(v.cast("decimal(38,18)"), places).cast(f"decimal(38,{places})").cast("string")


def split_list(text, sep: str = ",") -> Column:
    """Delimited text -> array of trimmed items (empty items dropped); null stays null."""
    parts = F.transform(F.split(_col(text), _regex_quote(sep)), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def join_list(items, sep: str = ",") -> Column:
    """Array -> delimited text (nulls skipped)."""
    return F.array_join(_col(items), sep)


def contains_text(text, part: str, ignore_case: bool = False) -> Column:
    t = _col(text)
    return F.lower(t).contains(part.lower()) if ignore_case else t.contains(part)


def same_members(items, allowed: list[str]) -> Column:
    """True when the array holds exactly the members of ``allowed`` (order and repeats aside)."""
    a = F.array_distinct(_col(items))
    ref = F.array(*[F.lit(x) for x in sorted(set(allowed))])
    return (F.size(F.array_except(a, ref)) == 0) & (F.size(F.array_except(ref, a)) == 0)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in sep)
