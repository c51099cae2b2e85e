"""Run a sales job from a settings file, look at its tables, or run a ready-made query on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.batch.ingest import InvalidMessage
from tillroll.catalog import JOBS, QUERIES, TABLES
from tillroll.session import open_session
from tillroll.settings import SettingsError, load_settings
from tillroll.sinks.targets import folder_table
from tillroll.sinks.versions import VersionedFolder


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    arguments = parser.parse_args(argv)
    try:
        result = arguments.command(arguments)
    except (SettingsError, InvalidMessage, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    with_result = argparse.ArgumentParser(add_help=False)
    with_result.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    with_result.add_argument(
        "--rows", type=int, default=20, help="otherwise, show this many of its rows"
    )

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs and queries").set_defaults(
        command=_list
    )

    run = commands.add_parser("run", parents=[with_result], help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("settings", metavar="SETTINGS", help="TOML file")
    run.set_defaults(command=_run)

    table = commands.add_parser(
        "table", parents=[with_result], help="read a table in a job's output folder"
    )
    table.add_argument("table", choices=TABLES, metavar="TABLE")
    table.add_argument("settings", metavar="SETTINGS", help="TOML file")
    table.set_defaults(command=_table)

    query = commands.add_parser(
        "query", parents=[with_result], help="run a query on a data folder"
    )
    query.add_argument("query", choices=QUERIES, metavar="QUERY")
    query.add_argument("data_dir", metavar="DATA_DIR")
    query.set_defaults(command=_query)

    parts = commands.add_parser(
        "parts", help="list the subfolders that now make up a table or an export"
    )
    parts.add_argument("folder", metavar="FOLDER")
    parts.add_argument(
        "--superseded",
        action="store_true",
        help="list those that can be removed instead",
    )
    parts.set_defaults(command=_parts)
    return parser


def _list(arguments: argparse.Namespace) -> None:
    lines = []
    for heading, entries in (("Jobs", JOBS), ("Queries", QUERIES)):
        lines.append(f"{heading}:")
        lines += (
            f"  {name:<30}{inspect.getdoc(function).splitlines()[0]}"
            for name, function in entries.items()
        )
    print("\n".join(lines).replace("``", ""))


def _run(arguments: argparse.Namespace) -> DataFrame | None:
    settings = load_settings(arguments.settings)
    return JOBS[arguments.job](open_session(f"tillroll {arguments.job}"), settings)


def _table(arguments: argparse.Namespace) -> DataFrame:
    table = folder_table(
        open_session(), load_settings(arguments.settings), TABLES[arguments.table]
    )
    if not table.folder.exists():
        raise FileNotFoundError(f"there is no table in {table.folder.root.path}")
    return table.read()


def _query(arguments: argparse.Namespace) -> DataFrame:
    return QUERIES[arguments.query](
        open_session(f"tillroll {arguments.query}"), arguments.data_dir
    )


def _parts(arguments: argparse.Namespace) -> None:
    folder = VersionedFolder(open_session(), arguments.folder)
    for path in (
        folder.superseded_paths() if arguments.superseded else folder.current_paths()
    ):
        print(path)
