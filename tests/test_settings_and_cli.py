"""Tests for settings files, scratch paths and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, data_dir, expected_rows, rows
from tillroll import session
from tillroll.catalog import JOBS, QUERIES
from tillroll.cli import main
from tillroll.plans import trial
from tillroll.settings import SettingsError, load_settings

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_credentials_are_read_from_environment_and_excluded_from_repr(monkeypatch):
    for name in ("SALES_DB_USER", "SALES_DB_PASSWORD", "SALES_SEARCH_KEY"):
        # Dummy credentials for testing.
        monkeypatch.setenv(name, f"made-up {name}")
    settings = load_settings(EXAMPLES_DIR / "production.toml")
    assert settings.database.credentials == {
        "user": "made-up SALES_DB_USER",
        "password": "made-up SALES_DB_PASSWORD",
    }
    assert settings.search.authorization == "ApiKey made-up SALES_SEARCH_KEY"
    assert "PASSWORD" not in repr(settings) and "SEARCH_KEY" not in repr(settings)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "output"),
        ('output = "o"\nouptut = "o"', "ouptut"),
        ('output = "${NOT_SET_ANYWHERE}"', "NOT_SET_ANYWHERE"),
        ('output = "o"\n[topic]\nfolder = "f"\nservers = "s"', "exactly one"),
        ('output = "o"\n[topic]\nfolder = "f"\nstart = "middle"', "middle"),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "job.toml").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        load_settings(tmp_path / "job.toml")


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark):
    first_path, second_path = (
        Path(session.new_scratch_path(spark, "test")) for _ in range(2)
    )
    assert first_path != second_path and first_path.parent == Path(
        spark.conf.get(session.CHECKPOINT_DIR)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir_or_database(master):
    conf = SimpleNamespace(get={"spark.master": master}.get)
    mock_spark = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(SettingsError, match=session.CHECKPOINT_DIR):
        session.new_scratch_path(mock_spark, "test")
    with pytest.raises(SettingsError, match=trial.DATABASE_OPTION):
        trial.database(mock_spark)


def test_session_options_are_restored_on_exit(spark):
    with session.session_options(
        spark, {session.SHUFFLE_PARTITIONS: "3", "spark.tillroll.test": "x"}
    ):
        assert session.partition_count(spark) == 3
    assert (
        session.partition_count(spark),
        spark.conf.get("spark.tillroll.test", None),
    ) == (8, None)


def test_list_describes_every_job_and_query(capsys):
    main(["list"])
    listed_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    assert listed_names == [*JOBS, *QUERIES]


def test_query_writes_its_result(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "result")
    main(["query", "sales_per_month", input_dir, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), expected_rows("sales_per_month", input_dir)
    )


def test_run_starts_sales_stream_from_settings_file(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("MESSAGES", f"{data_dir('sf0.001')}/txn_messages.parquet")
    monkeypatch.setenv("OUTPUT", str(tmp_path))
    main(["run", "sales_stream", str(EXAMPLES_DIR / "local.toml")])
    main(
        [
            "table",
            "transactions",
            str(EXAMPLES_DIR / "local.toml"),
            "--output",
            f"{tmp_path}/copy",
        ]
    )
    exported_df = spark.read.parquet(f"{tmp_path}/copy")
    assert rows(exported_df) == rows(
        expected_rows("last_messages", data_dir("sf0.001")), *exported_df.columns
    )
    main(["parts", f"{tmp_path}/transactions"])
    assert (
        spark.read.parquet(*capsys.readouterr().out.split()).count()
        == exported_df.count()
    )


def test_missing_setting_exits_with_error_message(spark, tmp_path, capsys):
    (tmp_path / "job.toml").write_text(f'output = "{tmp_path}"')
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "backfill", str(tmp_path / "job.toml")])
    assert (
        exc_info.value.code == 1
        and "needs the setting 'input'" in capsys.readouterr().err
    )
