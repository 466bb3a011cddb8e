"""SQL expressions that parse typed values from exported text. Invalid input returns null instead of raising.

Spark's built-in casts are too lenient for this (``1e3``, ``2024-1`` and ``2024-01-05 junk`` are all
accepted), so each parser first matches the full string against a regex and casts the captured group.
"""

from __future__ import annotations

from hearthmart.functions.sql import comma_separated, text_literal

# The aliases that source systems use for each care level.
CARE_LEVEL_ALIASES = {
    "IL": ("il", "independent", "independent living"),
    "AL": ("al", "assisted", "assisted living"),
    "MC": ("mc", "memory", "memory care"),
}
CARE_LEVELS = tuple(CARE_LEVEL_ALIASES)

_SPACE = r"\p{IsWhite_Space}"
_INTEGER = "[+-]?[0-9]{1,9}"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]+)?"
_YEAR_1678_TO_2261 = (
    "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
)


def _full_match_pattern(pattern: str) -> str:
    return rf"r'\A{_SPACE}*{pattern}{_SPACE}*\z'"


def trim_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; SQL ``trim`` only removes ASCII spaces."""
    return rf"regexp_replace({text}, r'\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z', '')"


def read_date(text: str) -> str:
    """Parse a valid calendar date in ``YYYY-MM-DD`` or ``M/D/YYYY`` format."""
    iso_pattern = _full_match_pattern(f"({_YEAR_1678_TO_2261}-[0-9]{{2}}-[0-9]{{2}})")
    us_pattern = _full_match_pattern(
        f"([0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_1678_TO_2261})"
    )
    us_as_ymd = f"regexp_replace(regexp_extract({text}, {us_pattern}, 1), '(.+)/(.+)/(.+)', '$3-$1-$2')"
    return f"coalesce(try_cast(regexp_extract({text}, {iso_pattern}, 1) AS DATE), try_cast({us_as_ymd} AS DATE))"


def read_number(text: str) -> str:
    """Parse a plain decimal number with at most nine digits before the decimal point."""
    return f"try_cast(regexp_extract({text}, {_full_match_pattern(f'({_NUMBER})')}, 1) AS DOUBLE)"


def read_whole(text: str) -> str:
    """Parse an integer, allowing an all-zero fractional part."""
    pattern = _full_match_pattern(rf"({_INTEGER})(?:\.0+)?")
    return f"try_cast(regexp_extract({text}, {pattern}, 1) AS BIGINT)"


def read_level(text: str) -> str:
    """Normalize a care level alias to its code, ignoring case."""
    alias_cases = " ".join(
        f"WHEN {text} RLIKE {_full_match_pattern('(?i:' + '|'.join(aliases) + ')')} THEN '{level}'"
        for level, aliases in CARE_LEVEL_ALIASES.items()
    )
    return f"CASE WHEN {text} IN ({comma_separated(map(text_literal, CARE_LEVELS))}) THEN {text} {alias_cases} END"


def read_rate(text: str, role: str = "role") -> str:
    """Extract the pay rate for the row's role from a map such as ``{'RN': 41.5, 'LPN': 30}``.

    The role and the map are concatenated with an ASCII unit separator, so one regex pass both validates
    the map and extracts the rate: the role is captured first, once per quote style, and a
    backreference matches its entry. If a role is listed twice, the last rate is used.
    ``from_json`` would use the first, and would accept trailing characters after the map.
    """
    role_capture = r"(?=([^\x27\x1f]*)\x1f|)(?=([^\x22\x1f]*)\x1f|)[^\x1f]*\x1f"
    matching_entry = rf"(?:\x27\1\x27|\x22\2\x22)\s*:\s*({_NUMBER})"
    other_entry = rf"(?:\x27[^\x27]*\x27|\x22[^\x22]*\x22)\s*:\s*{_NUMBER}"
    entries = rf"(?:(?:{matching_entry}|{other_entry})\s*(?:,\s*|(?=\}})))*+"
    pattern = rf"r'\A{role_capture}{_SPACE}*\{{\s*{entries}\}}{_SPACE}*\z'"
    return f"try_cast(regexp_extract(concat({role}, chr(31), {text}), {pattern}, 3) AS DOUBLE)"


def file_month(file_name: str) -> str:
    """Return the first day of the month for a file name ending in ``YYYY_MM.csv``, or null otherwise."""
    month = rf"regexp_extract(substring({file_name}, -11), r'\A(?!0000)([0-9]{{4}}_[0-9]{{2}})\.csv\z', 1)"
    return f"try_cast(replace({month}, '_', '-') AS DATE)"
