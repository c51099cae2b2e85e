"""DuckDB reference SQL for the report columns that have an exact definition. Each file is named after its result."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
