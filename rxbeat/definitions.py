"""Reference SQL definitions of the reports, written for DuckDB against views of the raw tables.

Each definition is stored in the ``sql`` folder next to its Spark implementation. The queries specify
report semantics without regard to scalability; the tests validate the Spark results against them.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def has_definition(name: str) -> bool:
    return name in _load_sql_statements()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for a definition, including its dependencies as CTEs."""
    statements = _load_sql_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [source for source in sources if source in statements]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
