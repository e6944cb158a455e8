"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

The statements are deliberately naive: they build every joined row and use whole-partition windows.
``{{name}}`` expands to the SQL file of that name, falling back to a table or column name.
``{{client_summary payments=csv_payments}}`` also overrides a placeholder in the included file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files

_PLACEHOLDER = re.compile(r"\{\{(\w+)((?: \w+=\w+)*)\}\}")


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def render_full_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a SQL template into one self-contained statement over the raw tables."""
    overrides = overrides or {}

    def resolve(reference: str, scope: Mapping[str, str]) -> str:
        if reference in overrides:
            return overrides[reference]
        return (
            f"(\n{render_full_sql(reference, scope)})"
            if has_sql(reference)
            else reference
        )

    def expand(placeholder: re.Match) -> str:
        arguments = (argument.split("=") for argument in placeholder[2].split())
        scope = {
            **overrides,
            **{key: resolve(value, overrides) for key, value in arguments},
        }
        return resolve(placeholder[1], scope)

    return _PLACEHOLDER.sub(
        expand, files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )
