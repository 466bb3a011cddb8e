"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements in ``sql/`` use naive approaches, such as enumerating every day and self-joining all
readings, and share no code with the Spark jobs; the tests compare the two. A statement may reference
another by name if it lists it in a ``-- uses:`` line, and may call the parser macros below.
"""

from __future__ import annotations

import re
from importlib.resources import files

from hearthmart.feeds import FEEDS

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"
_TRIM_SQL = (
    f"regexp_replace(TEXT, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_NUMBER_PATTERN = r"[+-]?[0-9]{1,9}(?:\.[0-9]+)?"
_MAP_ENTRY_PATTERN = rf"""(''[^'']*''|"[^"]*")\s*:\s*({_NUMBER_PATTERN})"""
_PARSE_DATE_SQL = (
    f"CASE WHEN regexp_full_match({_TRIM_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    f"AND regexp_extract(TEXT, '[0-9]{{4}}') BETWEEN '1678' AND '2261' "
    f"THEN try_strptime({_TRIM_SQL}, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END"
)
_PARSER_MACROS = {
    "trim_space": _TRIM_SQL,
    "read_date": _PARSE_DATE_SQL,
    "read_number": f"CASE WHEN regexp_full_match({_TRIM_SQL}, '{_NUMBER_PATTERN}') THEN {_TRIM_SQL}::DOUBLE END",
    "read_whole": (
        rf"CASE WHEN regexp_full_match({_TRIM_SQL}, '[+-]?[0-9]{{1,9}}(\.0+)?') THEN {_TRIM_SQL}::DOUBLE::BIGINT END"
    ),
    "read_level": (
        f"CASE WHEN lower({_TRIM_SQL}) IN ('il', 'independent', 'independent living') THEN 'IL' "
        f"WHEN lower({_TRIM_SQL}) IN ('al', 'assisted', 'assisted living') THEN 'AL' "
        f"WHEN lower({_TRIM_SQL}) IN ('mc', 'memory', 'memory care') THEN 'MC' END"
    ),
    "read_rate": (
        rf"CASE WHEN regexp_full_match({_TRIM_SQL}, '\{{\s*({_MAP_ENTRY_PATTERN}\s*,\s*)*({_MAP_ENTRY_PATTERN}\s*)?\}}') "
        f"THEN list_filter(list_zip(regexp_extract_all(TEXT, '{_MAP_ENTRY_PATTERN}', 1), regexp_extract_all(TEXT, '{_MAP_ENTRY_PATTERN}', 2)), "
        "lambda entry: entry[1][2:-2] = role)[-1][2]::DOUBLE END"
    ),
    "file_month": r"try_strptime(regexp_extract(TEXT, '([0-9]{4}_[0-9]{2})\.csv$', 1), '%Y_%m')::DATE",
}
_LATEST_FIRST_ORDER = {
    feed.name: ", ".join(
        f"raw.{column} DESC NULLS LAST"
        for column in ("ingested_at", "source_file", *feed.columns)
    )
    for feed in FEEDS
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_PARSER_MACROS)})\(([\w.]+)\)")


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Return a self-contained SQL statement for ``name``, with dependencies included as CTEs and macros expanded."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in (
            ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            if dependency not in ctes:
                add_cte(dependency)
        sql = _MACRO_CALL_PATTERN.sub(
            lambda match: f"({_PARSER_MACROS[match[1]].replace('TEXT', match[2])})", sql
        )
        ctes[cte_name] = re.sub(
            r"newest_first\((\w+)\)", lambda match: _LATEST_FIRST_ORDER[match[1]], sql
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
        )
        + f"\nFROM {name}"
    )
