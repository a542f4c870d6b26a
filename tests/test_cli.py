from datetime import date

import pytest

from duesbook.catalog import JOBS
from duesbook.cli import build_parser, main


def test_list_describes_every_job(capsys):
    main(["list"])
    job_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert job_names == list(JOBS)


def test_job_parameters_become_typed_options():
    parse = build_parser().parse_args
    assert parse(["april_statement", "in", "--run-day", "2019-06-01"]).run_day == date(
        2019, 6, 1
    )
    assert parse(["member_trace", "in", "--member-ids", "4", "5"]).member_ids == [4, 5]
    with pytest.raises(SystemExit):
        parse(["remittance_statement", "in", "--period", "MAY"])


def test_result_is_printed_or_written_to_output_path(
    spark, association_dir, tmp_path, capsys
):
    main(["new_members", association_dir, "--year", "2018", "--period", "APR"])
    assert "|      104|2018-01-01|" in capsys.readouterr().out
    main(
        [
            "new_members",
            association_dir,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 6


def test_missing_april_run_exits_with_clear_error(spark, association_dir, tmp_path):
    with pytest.raises(
        SystemExit, match="No finished advance/statement/year=2019/period=APR"
    ):
        main(["settlement_delta", association_dir, "--store-dir", str(tmp_path)])
