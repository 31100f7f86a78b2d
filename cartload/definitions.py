"""Reference SQL implementations of the jobs, used to validate their results with DuckDB.

Each `.sql` file next to a job's code is a single SELECT over the feed tables, named after its
result. A `-- uses: a, b` directive makes other files available to it as CTEs. The statements
share no code with the jobs and are not optimised for scale, so they are an independent check.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in this package and in any additional directories."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for root in roots
            for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query for the named file, with its dependencies as CTEs."""
        dependencies: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            current = pending.pop()
            directives = _USES_DIRECTIVE_PATTERN.findall(self._texts[current])
            dependencies[current] = [
                dep for directive in directives for dep in directive.split(", ")
            ]
            pending += [dep for dep in dependencies[current] if dep not in dependencies]
        ctes = (
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in TopologicalSorter(dependencies).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
