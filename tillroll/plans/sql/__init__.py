"""DuckDB SQL equivalents of the queries, written against the tables in the data directory.

Each file is named after its result. A ``{{name}}`` placeholder inlines the file of that name as a subquery.
"""

import re
from importlib.resources import files


def exists(name: str) -> bool:
    return files(__package__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Return the SQL for ``name`` with all placeholders expanded recursively."""
    template = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{build_statement(match[1])})", template
    )
