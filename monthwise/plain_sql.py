"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

The statements live in `sql` folders next to the code they describe, and the tests compare job output against them.
Inputs are exposed as views with the same names, and `{{name}}` inlines another statement as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("sources", "plans", "streaming")


def load_statements() -> dict[str, str]:
    """Return all SQL statements by name, with `{{name}}` references expanded recursively."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(__package__) / package / "sql").iterdir()
    }

    def expand_references(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_references(match[1])})",
            templates[name],
        )

    return {name: expand_references(name) for name in templates}
