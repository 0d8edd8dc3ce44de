"""Tests for the command-line interface."""

import re

import pytest

from factfold.cli import find_jobs, main
from factfold.plans.web.devices import USER_DEVICES
from factfold.sources.tables import Table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())


def test_prints_result_when_output_path_is_omitted(spark, typical, capsys):
    main(["top_maps_by_medal", typical, "--rank-by", "medals_won"])
    printed_rows = re.findall(
        r"(\d+)\| *(\d+)\|$", capsys.readouterr().out, re.MULTILINE
    )
    medal_counts = [
        int(medals) for medals, _ in sorted(printed_rows, key=lambda row: int(row[1]))
    ]
    assert len(set(medal_counts)) > 1 and medal_counts == sorted(
        medal_counts, reverse=True
    )


def test_passes_cli_options_as_job_parameters(spark, awkward, location, tmp_path):
    output_path = str(tmp_path / "result")
    date_args = ["--first-day", "2023-02-28", "--last-day", "2023-03-01"]
    main(
        [
            "user_devices_load",
            awkward,
            "--location",
            location,
            "--output",
            output_path,
            *date_args,
        ]
    )

    rows = spark.read.parquet(output_path).collect()
    assert {day for row in rows for day in row.datelist_int} == {20230228, 20230301}
    assert Table(spark, location, USER_DEVICES).read().count() == len(rows)
