"""End-to-end CLI tests, from warehouse initialization to querying."""

import pytest

from cursus.cli import main
from cursus.model.feeds import ADMISSIONS
from tests.support import samples

pytestmark = pytest.mark.usefixtures("spark")


def test_init_load_and_query(tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    row = samples.admission_row(1, admitted="4321")
    (input_dir / "admissions_2022.csv").write_bytes(
        samples.to_csv_bytes(ADMISSIONS, [row])
    )

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    assert "study_field" in run_cli("init", root)
    assert "4321" in run_cli("load", root, "--files", str(input_dir), "--year", "2022")
    assert "4321" in run_cli("load", root, "--stage", "report")
    assert "4321" in run_cli("run", "admission_kpis", root, "year=2022")
    assert "4322" in run_cli(
        "sql", root, "SELECT admitted + :more FROM admission", "more=1"
    )
    assert "admissions_2022" in run_cli("history", root)
    assert "4321" in run_cli("compact", root)
    assert "admissions_2022.csv" in run_cli("explore", str(input_dir))
    assert "0000001A" in run_cli("run", "preview_files", str(input_dir), "--files")
    run_cli("init", root)
    assert "/data/" in run_cli("history", root, "--unused-beyond", "1")


def test_load_into_uninitialized_warehouse_fails_without_writing(
    tmp_path, small_tables
):
    for root in (tmp_path, tmp_path / "nowhere"):
        assert main(["load", str(root), "--tables", small_tables]) == 1
    assert list(tmp_path.iterdir()) == []


def test_invalid_usage_logs_descriptive_errors(small_tables, tmp_path, caplog):
    assert main(["run", "admission_kpis", small_tables, "yaer=2022"]) == 1
    assert "takes ['year'], not ['yaer']" in caplog.text
    assert main(["run", "admission_kpis", str(tmp_path)]) == 1
    assert "there is no table admission" in caplog.text
    assert main(["run", "admission_kpis", str(tmp_path), "--files"]) == 1
    assert "reads tables, not files" in caplog.text


def test_list_shows_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "selectivity_ranking           The most selective" in capsys.readouterr().out
