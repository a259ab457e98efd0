"""Reference SQL definitions for jobs whose results can be specified exactly.

Each package stores its definitions in its ``sql`` folder, in the DuckDB dialect. They favor clarity
over performance, and the tests compare the Spark jobs against them. A definition references input
tables by name and declares dependencies on other definitions in a ``-- uses:`` line. To apply
another definition to its own intermediate tables, it inlines that definition with ``${name}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def render_definition(name: str) -> str:
    """Render the named definition as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {
        name: _INCLUDE_PATTERN.sub(lambda match: render_definition(match[1]), sql)
    }
