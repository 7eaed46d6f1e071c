"""Reference queries in DuckDB SQL, used to cross-check Spark results on a small extract.

Each file in `sql/` selects from the input tables and from the dependencies listed in its
`-- needs:` line. The statements favor clarity and correctness over performance.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Build a standalone query from `sql/<name>.sql`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = " ".join(
        re.findall(r"^-- needs: (.*)$", _read_sql(name), re.MULTILINE)
    ).split()
    return list(
        dict.fromkeys(
            [*(cte for dep in dependencies for cte in _resolve_dependencies(dep)), name]
        )
    )
