"""Reference SQL definitions for validating the library's results in DuckDB.

Each package keeps its definitions in `sql/<name>.sql`. They are written for clarity, not for scale. A definition reads
the raw datasets by name, and declares dependencies on other definitions in `-- uses:` comments. A parameterized one
has a `{records}` placeholder for its input; it is declared as `name(input)` and queried as `name_of_input`.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql(name: str) -> str:
    """Build a single SQL statement that computes the named result from the raw datasets."""
    cte_order = TopologicalSorter(_dependencies(name)).static_order()
    return "WITH " + ",\n".join(map(_build_cte, cte_order)) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_dependency(use: str) -> tuple[str, str]:
    name, _, input_name = use.removesuffix(")").partition("(")
    return name, input_name


def _dependencies(use: str) -> dict[str, list[str]]:
    name, input_name = _parse_dependency(use)
    declared = [
        dependency
        for line in _USES.findall(_load_sql_files()[name])
        for dependency in line.split(", ")
    ]
    graph = {use: declared + ([input_name] if input_name in _load_sql_files() else [])}
    for dependency in graph[use]:
        graph |= _dependencies(dependency)
    return graph


def _build_cte(use: str) -> str:
    name, input_name = _parse_dependency(use)
    sql = _load_sql_files()[name].replace("{records}", input_name)
    return (
        f"{name}_of_{input_name} AS (\n{sql})" if input_name else f"{name} AS (\n{sql})"
    )
