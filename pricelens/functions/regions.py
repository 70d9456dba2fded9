"""Region-label standardization and grouping as native Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import trim_blanks, trim_whitespace


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map_literal(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def standardize_exact(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Map a label by exact match of its upper-cased, blank-trimmed text; others pass through trimmed.

    The alias table becomes a literal map inside the expression, so no join or
    shuffle is needed; NULL stays NULL.
    """
    trimmed = trim_blanks(c)
    return F.coalesce(F.try_element_at(_map_literal(aliases), F.upper(trimmed)), trimmed)


def _rule_condition(key: Column, any_of: Sequence[str], none_of: Sequence[str]) -> Column:
    hits = [key == F.lit(s[1:]) if s.startswith("=") else key.contains(s) for s in any_of]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    for s in none_of:
        cond = cond & ~key.contains(s)
    return cond


def standardize_patterns(c: Column | str, rules: Sequence[tuple], fallback: Column | None = None) -> Column:
    """Apply ordered substring rules ``(any_of, none_of, name)`` to the upper-cased trimmed label.

    First matching rule wins; unmatched labels fall back to ``fallback`` (the
    trimmed label by default).  An ``any_of`` entry starting with ``=`` is an
    exact match instead of a substring.
    """
    trimmed = trim_whitespace(c)
    key = F.upper(trimmed)
    expr = None
    for any_of, none_of, name in rules:
        cond = _rule_condition(key, any_of, none_of)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    other = trimmed if fallback is None else fallback
    return other if expr is None else expr.otherwise(other)


def standardize_numerals(c: Column | str, numeral_names: Mapping[str, str], leading_rules: Sequence[tuple],
                         nicknames: Sequence[tuple[str, str]]) -> Column:
    """Index-region rules that match ``REGION <numeral>`` only on a whole numeral word.

    Order: the leading rules, then the first ``REGION <word>`` whose word (ending
    at a space, a parenthesis or the end) is a known numeral, then nicknames,
    otherwise the trimmed label.
    """
    trimmed = trim_whitespace(c)
    key = F.upper(trimmed)
    numerals = "|".join(sorted(numeral_names, key=len, reverse=True))
    word = F.regexp_extract(key, rf"REGION ({numerals})(?=[ ()]|$)", 1)
    by_numeral = F.when(word != "", F.try_element_at(_map_literal(numeral_names), word))
    nick = None
    for text, name in nicknames:
        cond = key.contains(text)
        nick = F.when(cond, F.lit(name)) if nick is None else nick.when(cond, F.lit(name))
    rest = F.coalesce(by_numeral, nick, trimmed) if nick is not None else F.coalesce(by_numeral, trimmed)
    return standardize_patterns(c, leading_rules, fallback=rest)


def classify_groups(c: Column | str, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Group a value by list membership; values in no list, NULL included, get ``default``."""
    col = _col(c)
    expr = None
    for name, members in groups.items():
        cond = col.isin(list(members))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
