"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its `sql` directory. They favour clarity over scalability,
and the tests compare the Spark jobs' output against them. A `${name}` placeholder expands to
another definition as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def find_definition_files(*roots: Path) -> dict[str, Path]:
    """Map definition names to SQL files in this package and any extra `roots` with the same layout."""
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_definition(name: str, *roots: Path) -> str:
    """Load a definition as a self-contained SQL statement over views named after the source tables."""
    template = Template(find_definition_files(*roots)[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            ref: f"(\n{load_definition(ref, *roots)})"
            for ref in template.get_identifiers()
        }
    )
