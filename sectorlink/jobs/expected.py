"""Reference implementations of the jobs in DuckDB SQL, used by the tests as expected results.

Each ``sql/<name>.sql`` file contains a single query over the input tables. It may reference any
other file in that directory by name and call the text macros defined below.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_BREAK_SENTINEL = "chr(1114109)"

# Text macros by name, with @ as the argument placeholder. A macro may call those listed after it.
_SQL_MACROS = {
    "slug": "trim(regexp_replace(lower(plain(@)), '[^a-z0-9]+', '_', 'g'), '_')",
    "plain": (
        "translate(replace(replace(replace(replace(replace(replace(strip_accents(@), 'ß', 'ss'),"
        " 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'øØđĐłŁ', 'oOdDlL')"
    ),
    "sentences": (
        r"list_aggregate([lower(p.lead) || upper(p.head) || lower(p.rest) FOR p IN ["
        r"regexp_extract(s, '(?s)^([^\pL\p{Nd}]*)(.?)(.*)$', ['lead', 'head', 'rest']) FOR s IN "
        r"string_split(regexp_replace(@, '([.!?][\t-\r ])(\p{Lu})', "
        rf"'\1' || {_BREAK_SENTINEL} || '\2', 'g'), {_BREAK_SENTINEL})]], 'string_agg', '')"
    ),
    "field": "nullif(cell(@), 'NA')",
    "cell": "nullif(trimmed(@), '')",
    "trimmed": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "code": "nullif(digits(@), '')",
    "digits": "regexp_replace(@, '[^0-9]', '', 'g')",
}


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists. Workbooks, estimates and models have no SQL form."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def expected_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with dependencies as CTEs and macros expanded."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    cte_definitions = ",\n".join(
        f'"{cte_name}" AS MATERIALIZED (\n{sql})' for cte_name, sql in ctes.items()
    )
    query = f'WITH {cte_definitions}\nSELECT * FROM "{name}"'
    for macro_name, body in _SQL_MACROS.items():
        call_pattern = re.compile(rf"\b{macro_name}\(([\w.]+)\)")
        query = call_pattern.sub(
            lambda match, body=body: body.replace("@", match[1]), query
        )
    return query


def _add_cte(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if dependency not in ctes and has_expected_sql(dependency):
            _add_cte(dependency, ctes)
    ctes[name] = sql
