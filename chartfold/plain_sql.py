"""Reference implementations of the jobs in DuckDB SQL, as an independent check of the Spark plans.

Each `.sql` file in the package contains one SELECT and is named after its result. It may query
the input tables and the results of other files, and apply the macros below to a column.
"""

import re
from functools import cache
from pathlib import Path

_MACROS = {
    "folded": (
        "translate(upper(replace(spaced(@), 'ß', 'SS')), 'ÉÈÊËÀÂÄÙÛÜÎÏÔÖÇ', 'EEEEAAAUUUIIOOC')"
    ),
    "titled": (
        "array_to_string([upper(word[1]) || word[2:] FOR word IN string_split("
        "translate(lower(spaced(@)), 'éèêëàâäùûüîïôöç', 'eeeeaaauuuiiooc'), ' ')], ' ')"
    ),
    "given_list": (
        "CASE WHEN try(json_type(@)) = 'ARRAY' THEN ["
        "array_to_string([upper(word[1]) || word[2:] FOR word IN "
        "string_split(lower(trimmed(given)), ' ')], ' ') "
        "FOR given IN json_extract_string(@, '$[*]')] END"
    ),
    "gender_of": (
        "CASE WHEN folded(@) IN ('M', 'H', 'HOMME', 'MALE', '1') THEN 'male' "
        "WHEN folded(@) IN ('F', 'FEMME', 'FEMALE', '2') THEN 'female' ELSE 'unknown' END"
    ),
    "flag_of": (
        "CASE WHEN folded(@) IN ('O', 'OUI', 'TRUE', '1', 'OPPOSE', 'OPPOSEE') THEN true "
        "WHEN folded(@) IN ('N', 'NON', 'FALSE', '0') THEN false END"
    ),
    "parsed": (
        "CAST(CASE WHEN contains(@, '0000') THEN NULL "
        r"WHEN regexp_full_match(@, '\d{4}[-/]\d\d[-/]\d\d') "
        "THEN try_strptime(@, ['%Y-%m-%d', '%Y/%m/%d']) "
        r"WHEN regexp_full_match(@, '\d\d[-/]\d\d[-/]\d{4}') "
        "THEN try_strptime(@, ['%d/%m/%Y', '%d-%m-%Y']) END AS DATE)"
    ),
    "spaced": r"regexp_replace(trimmed(@), '[\s\v]+', ' ', 'g')",
    "trimmed": "nullif(trim(@, ' '), '')",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]+)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a `.sql` file defines the named result."""
    return name in _files()


def _gather(name: str, queries: dict[str, str]) -> None:
    """Add the named query to `queries` after recursively adding its dependencies."""
    query = _files()[name].read_text(encoding="utf-8")
    for dependency in _TABLE_REFERENCE.findall(query):
        if has_statement(dependency) and dependency not in queries:
            _gather(dependency, queries)
    queries[name] = query


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the input tables."""
    queries: dict[str, str] = {}
    _gather(name, queries)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in queries.items()
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    while _MACRO_CALL.search(sql):
        sql = _MACRO_CALL.sub(
            lambda match: _MACROS[match[1]].replace("@", match[2]), sql
        )
    return sql
