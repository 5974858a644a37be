import json
from datetime import date

import pytest

from obsync.cli import build_parser, find_jobs, main
from obsync.plans.gather import daily_export_table
from obsync.runs import Run
from obsync.specs import GAUGE
from tests.support import march, collect_sorted_rows


def test_job_uses_date_arguments_and_saves_result(spark, small_dir, out):
    date_args = ["--run-date", "2024-03-20", "-s", "2024-03-04", "-e", "2024-03-05"]
    main(
        [
            "export_gauge_daily",
            "--data-dir",
            small_dir,
            "--out-dir",
            out.root,
            *date_args,
        ]
    )
    result_df = out.table("results", "export_gauge_daily").read()
    assert collect_sorted_rows(result_df.select("obs_day").distinct()) == [
        (march(4),),
        (march(5),),
    ]
    assert collect_sorted_rows(
        daily_export_table(out, GAUGE, Run(march(20))).read(), *result_df.columns
    ) == collect_sorted_rows(result_df)


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--out-dir" in capsys.readouterr().out
