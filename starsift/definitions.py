"""Reference implementations of each data product in DuckDB SQL.

Each package's ``sql`` directory has one file per data product. The queries favour simplicity over
scalability, and the tests compare Spark results against them. To keep results exact, they round with
integer arithmetic: ``(2 * a + b) // (2 * b)`` is ``a / b`` rounded half up.
"""

from __future__ import annotations

import re
from pathlib import Path


class SqlDefinitions:
    """Registry of the SQL files under the given package roots, defaulting to this library's."""

    def __init__(self, *roots: Path):
        files = [
            file
            for root in roots or [Path(__file__).parent]
            for file in root.glob("*/sql/*.sql")
        ]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build one query over the source tables, with the named definition and its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{self._texts[cte]})" for cte in self._steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        dependencies = [
            table
            for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", self._texts[name])
            if table in self
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte
                        for table in dict.fromkeys(dependencies)
                        for cte in self._steps(table)
                    ),
                    name,
                ]
            )
        )
