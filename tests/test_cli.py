"""End-to-end CLI tests, from raw files to an exported table. The report data is synthetic."""

import json

import pytest

from adloom.cli import main
from adloom.queries.catalogue import discover_queries
from tests.builders import make_account, make_dv_text, page, record
from tests.support import values_of


def test_raw_files_are_loaded_pruned_and_exported(spark, tmp_path, capsys):
    registry = {
        "routes": {"link": {"77": "sites"}},
        "targets": {"sites": {"columns": "a,b", "types": "STRING,FLOAT"}},
    }
    (tmp_path / "registry.json").write_text(json.dumps(registry))
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports/77.csv").write_text(
        make_dv_text("Site,Cost", "NA,1.5", "test,0")
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    input_args = ["--landing", str(tmp_path), "--registry", f"{tmp_path}/registry.json"]

    main(
        [
            "daily",
            *warehouse_args,
            *input_args,
            "--report-files",
            f"{tmp_path}/reports",
            "dv",
            "--only",
            "link_reports_job",
        ]
    )
    assert "sites" in capsys.readouterr().out
    main(
        ["maintain", "dv_links.sites", *warehouse_args, "--delete-where", "a = 'test'"]
    )
    assert len(capsys.readouterr().out.splitlines()) == 1
    main(["table", "dv_links.sites", *warehouse_args, "--output", f"{tmp_path}/export"])

    assert values_of(spark.read.parquet(f"{tmp_path}/export"), "a", "b") == [
        ("NA", 1.5)
    ]


def test_unload_exit_code_indicates_pending_pages(land, warehouse):
    landing = land(
        ad_accounts=[make_account(1)], ads_pages=[page(1, record(), seconds=600)]
    )
    path_args = ["--landing", landing.root, "--warehouse", warehouse.root]

    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "unload",
                *path_args,
                "--day",
                "2024-04-10",
                "--deadline",
                "2024-04-10 05:07:50",
            ]
        )

    assert exc_info.value.code == 3


def test_query_command_uses_day_option(land, capsys):
    main(
        [
            "query",
            "ads_work_list",
            "--landing",
            land(ad_accounts=[make_account(1)]).root,
            "--day",
            "2025-01-01",
        ]
    )

    assert "2024-12-31" in capsys.readouterr().out


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])

    listed_queries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_queries) == list(discover_queries())
