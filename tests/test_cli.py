from __future__ import annotations

import pytest

from blotter.cli import main
from blotter.jobs import all_jobs
from blotter.sources.csv_layout import HEADER
from blotter.sources.parquet import read_table
from tests.odd_rows import to_csv_line


@pytest.fixture
def download(tmp_path):
    """Create a download directory with one CSV file containing two synthetic reports and a truncated line."""
    common_fields = {
        "date_rptd": "03/01/2020",
        "date_occ": "03/01/2020",
        "time_occ": "845",
        "crm_cd": 10,
        "crm_cd_1": 10,
    }
    lines = [
        to_csv_line(
            {"dr_no": report_id, "location": f"{report_id}  ELM PLACE", **common_fields}
        )
        for report_id in (1, 2)
    ]
    (tmp_path / "download").mkdir()
    (tmp_path / "download" / "reports.csv").write_text(
        "\n".join([HEADER, *lines, "3,03/0"])
    )
    return f"{tmp_path}/download"


def test_log_fails_without_creating_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="not a warehouse"):
        main(["log", f"{tmp_path}/typo"])
    assert not list(tmp_path.iterdir())


def test_load_fails_on_missing_column(spark, tmp_path):
    (tmp_path / "reports.csv").write_text(HEADER.removesuffix(",LON"))
    with pytest.raises(SystemExit, match="refused.*LON"):
        main(["load", f"{tmp_path}/reports.csv", f"{tmp_path}/warehouse"])


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(listed_jobs) == set(all_jobs())
