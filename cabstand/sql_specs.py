"""DuckDB SQL reference implementations of the queries, used by the tests to verify results.

Each `<name>.sql` sits next to the code that computes `<name>`. It reads the input tables and any
specs declared as dependencies in its header, e.g. `-- uses: clean_trips, daily_summary`.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_specs(*extra_folders: Path) -> dict[str, str]:
    """Return a standalone query for each spec name, with its dependencies inlined as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    files = (file for folder in folders for file in sorted(folder.rglob("*.sql")))
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8").strip() for file in files
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = (
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        )
        return [
            *(
                upstream
                for dep in direct_deps
                for upstream in resolve_dependencies(dep)
            ),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = (
            f"{spec} AS (\n{sql_by_name[spec]}\n)"
            for spec in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
