"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Definitions are stored in each package's ``sql`` directory. They favour clear correctness over
performance, and serve as documentation and as an independent check of the Spark jobs.

A first line ``-- uses: a, b`` includes other definitions as CTEs with those names. The macros
``as_number(column)`` and ``as_date(column)`` expand to the expressions in the matching SQL files.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.+)\n")
_MACRO_PATTERN = re.compile(r"\b(as_number|as_date)\((\w+)\)")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, for both jobs and their dependencies."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _expand_macros(name)
    ctes = ",\n".join(f"{dep} AS (\n{_expand_macros(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_expand_macros(name)})"


def _read_source(name: str) -> str:
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one SQL definition of {name}, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8")


def _expand_macros(name: str) -> str:
    def expand(match: re.Match) -> str:
        return f"({_read_source(match[1]).replace('$text', match[2])})"

    return _MACRO_PATTERN.sub(expand, _read_source(name))


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name``."""
    uses_match = _USES_PATTERN.match(_read_source(name))
    deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys([*(n for dep in deps for n in _resolve_dependencies(dep)), name])
    )
