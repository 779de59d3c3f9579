import re
from importlib import import_module
from pathlib import Path

import pytest

from tests.helpers import append_feed_file, values
from tidewatch import __main__ as package
from tidewatch import cli
from tidewatch.jobs.catalog import JOBS
from tidewatch.sinks.tables import VersionedOutput
from tidewatch.sources.feeds import EVENTS, TRANSACTIONS

PROJECT_ROOT = Path(__file__).parents[1]
ENTRY_POINT_MODULES = re.findall(
    r'= "([\w.]+):main"', (PROJECT_ROOT / "pyproject.toml").read_text()
)


@pytest.fixture
def call(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def call_main(module, *arguments):
        monkeypatch.setattr("sys.argv", ["tidewatch", *map(str, arguments)])
        module.main()

    return call_main


def test_default_job_sends_account_alerts(spark, tmp_path, call, capsys):
    append_feed_file(tmp_path, TRANSACTIONS, [(1, 7, 0, 5.0), (2, 8, 0, 900.0)])
    call(
        package,
        "--data-dir",
        tmp_path,
        "--output",
        tmp_path / "output",
        "--where",
        "amount > 500",
        "--show",
        "5",
    )
    assert values(spark.read.parquet(str(tmp_path / "output/send-alerts"))) == [(2, 8)]
    assert len(re.findall(r"\|2 *\|8 *\|", capsys.readouterr().out)) == 1


def test_job_accepts_parameters_as_cli_options_and_writes_result(
    tmp_path, folder, call, capsys
):
    append_feed_file(
        tmp_path, EVENTS, [(1, 0, 1, "view", 1.0), (2, 400, 2, "view", 2.0)]
    )
    options = "--keys", "event_type", "--window", "0.5", "--show", "1"
    call(
        package,
        "keyed_events_average",
        "--data-dir",
        tmp_path,
        "--output",
        folder.path,
        *options,
    )
    assert values(VersionedOutput(folder).read()) == [("view", 500, 2, 1.5)]
    assert "avg_value" in capsys.readouterr().out


@pytest.mark.parametrize("script", ENTRY_POINT_MODULES)
def test_every_entry_point_prints_help(call, capsys, script):
    with pytest.raises(SystemExit, match="0"):
        call(import_module(script), "--help")
    assert "--data-dir" in capsys.readouterr().out


def test_job_help_includes_docstring_summary(call, capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            call(package, name, "--help")
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_unknown_job_is_rejected(call):
    with pytest.raises(SystemExit, match="2"):
        call(package, "make_coffee")


def test_readme_lists_every_job():
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
