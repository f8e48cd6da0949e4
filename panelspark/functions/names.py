"""Normalize place names for use as join keys."""

import json
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    from_json,
    is_valid_utf8,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    try_reflect,
    when,
)

# Substring replacements as (old, new) pairs, applied in order.
Aliases = Sequence[tuple[str, str]]

_STRIP_WHITESPACE_PATTERN = r"(?s)\A\p{IsWhite_Space}*+(.*\P{IsWhite_Space})"
# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Maximum replacements to nest for codegen. Much deeper nesting would overflow the planner's stack.
_MAX_NESTED_RULES = 16
# Spark has no built-in Unicode normalization function, but it bundles this ICU class.
_ICU_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"
# Code point range that contains the combining marks (end exclusive).
_FIRST_MARK, _END_OF_MARKS = 0x300, 0x20000


def lower_strip(name: Column) -> Column:
    """Lowercase the name and strip leading and trailing Unicode whitespace."""
    has_leading_space, has_trailing_space = (
        F.ascii(substring(name, pos, 1)).isin(_WHITESPACE_CODE_POINTS)
        for pos in (1, -1)
    )
    # Most names have nothing to strip, so skip the expensive regex for them.
    fast_path = when(
        is_valid_utf8(name) & ~has_leading_space & ~has_trailing_space, lower(name)
    )
    return fast_path.otherwise(
        regexp_extract(lower(name), _STRIP_WHITESPACE_PATTERN, 1)
    )


def fold_accents(name: Column) -> Column:
    """Apply Unicode compatibility decomposition (NFKD) and remove combining marks."""
    decomposed = try_reflect(
        lit(_ICU_NORMALIZER_CLASS), lit("decompose"), name, lit(True)
    )
    return regexp_replace(decomposed, _build_combining_marks_pattern(), "")


def canonicalize_name(name: Column, aliases: Aliases) -> Column:
    """Return the canonical spelling of a name, or null if it is empty after normalization."""
    has_non_ascii = octet_length(name) > length(name)
    stripped = lower_strip(name)
    key = when(has_non_ascii, fold_accents(stripped)).otherwise(stripped)
    return nullif(_apply_aliases(key, aliases), lit(""))


def _apply_aliases(key: Column, aliases: Aliases) -> Column:
    if len(aliases) <= _MAX_NESTED_RULES:
        for old, new in aliases:
            key = replace(key, lit(old), lit(new))
        return key
    rules = from_json(lit(json.dumps(aliases)), "array<array<string>>")
    return aggregate(rules, key, lambda acc, rule: replace(acc, rule[0], rule[1]))


@cache
def _build_combining_marks_pattern() -> str:
    """Build a regex for characters of non-zero combining class that fails fast on Latin letters."""
    characters = map(chr, range(_FIRST_MARK, _END_OF_MARKS))
    runs = groupby(
        characters, key=lambda character: unicodedata.combining(character) > 0
    )
    mark_runs = [list(run) for is_combining, run in runs if is_combining]
    # Java scans all ranges of a character class, so the common accents get a separate class.
    accent_range, *other_ranges = (f"{run[0]}-{run[-1]}" for run in mark_runs)
    return f"[{mark_runs[0][0]}-{mark_runs[-1][-1]}&&[[{accent_range}][{''.join(other_ranges)}]]]"
