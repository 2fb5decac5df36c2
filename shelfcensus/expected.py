"""Reference DuckDB SQL that the tests use to compute each query's expected result.

Each statement is stored next to its query in a ``.sql`` file of the same name. A ``{{name}}`` placeholder
expands to the text of another statement. Approximate queries and ML models have no reference SQL.
"""

import re
from pathlib import Path


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all statements by name, with placeholders expanded. They query views named after the input tables."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"\n{render_template(match[1])}",
            templates[name],
        )

    return {name: render_template(name) for name in templates}
