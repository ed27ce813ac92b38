"""End-to-end CLI tests, from CSV files on disk to reports."""

import json

import pytest

from ladderflow.cli import main
from ladderflow.plans.catalog import get_all_plans
from tests.building import write_files, make_yearly_csv_lines


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, home, tmp_path_factory):
    """Return a function that runs a CLI command and returns its saved rows, if any. ``@`` expands to the ``home`` path."""

    def run_command(command, *extra_args):
        result_path = tmp_path_factory.mktemp("result") / "rows"
        main(
            [
                "--save",
                str(result_path),
                *command.replace("@", f"{home}/").split(),
                *extra_args,
            ],
            spark,
        )
        return (
            spark.read.parquet(str(result_path)).collect()
            if result_path.exists()
            else None
        )

    return run_command


@pytest.fixture(scope="module", autouse=True)
def loaded(run, home):
    header, *data_lines = make_yearly_csv_lines(2, 10)
    write_files(
        home,
        {
            "raw/2015.csv": make_yearly_csv_lines(1, 20),
            "raw/2016.csv": [header.replace("gdp", "Wealth"), *data_lines],
        },
    )
    (home / "headers.json").write_text(json.dumps({"Wealth": "gdp"}))
    run("train @raw @training --kind linear --header-map @headers.json")
    run("publish @topic --curated @absent.csv @training/dataset")
    run("consume @topic @training/model @warehouse --start earliest --feed @feed")


@pytest.mark.parametrize(
    ("line", "column", "total"),
    [
        ("profile quality @raw", "data_rows", 30),
        ("profile cleaning @raw", "refused_rows", 10),
        ("profile schemas @raw/2015.csv @raw/2019.csv", "column_no", 36),
        ("export all @raw @wide", "filled_cells", 240),
        ("unify @raw @clean", "year", 20 * 2015),
        ("bootstrap @warehouse", "row_count", 71),
        ("backfill @topic @training/model @second", "row_count", 71),
        (
            "populate @training/model @third @third_mirror @training/dataset",
            "mirrored_predictions",
            30,
        ),
        ("report kpi_by_country @warehouse", "total_predictions", 30),
        ("report warehouse_integrity_audit @warehouse", "violations", 0),
        ("extracts @warehouse @extracts", "covered_rows", 180),
        ("mirror @warehouse @mirror", "mirror_rows", 71),
        ("provision @warehouse @client @refused", "row_count", 71 + 3 * 30 + 9 + 2 + 1),
        ("restore @warehouse", "prediction_id", 0),
        ("models @warehouse", "model_version", 1),
        ("retry-errors @training/model @warehouse", "fact_added", 0),
        ("refit @warehouse @refitted", "row_count", 30),
        ("rescore @training/model @warehouse", "is_rescored", 30),
        ("finish-received @training/model @warehouse", "fact_added", 0),
        ("remove-replays @warehouse", "raw_event_id", 0),
        (
            "watch-topic trend @topic @trend --model @training/model",
            "total_predictions",
            30,
        ),
        (
            "watch-feed countries @feed @countries --warehouse @warehouse",
            "total_predictions",
            30,
        ),
        ("watch-feed linear-fit @feed @fit", "train_rows", 7 * 30),
    ],
)
def test_commands_return_expected_totals(run, line, column, total):
    assert sum(row[column] for row in run(line)) == total


def test_views_can_be_queried_by_name_after_compaction(run):
    run("compact @warehouse")
    yearly_totals = run(
        "sql @warehouse", "SELECT source_year, total_predictions FROM pbi_year_summary"
    )
    assert dict(yearly_totals) == {2015: 20, 2016: 10}


def test_dashboard_reads_views_created_by_bootstrap(run):
    run("bootstrap @warehouse")
    assert ("cards", "total_predictions", 30) in run("dashboard @warehouse @dashboard")


def test_watch_files_reports_rejected_files(run):
    assert [row.missing_columns for row in run("watch-files @raw @growing")] == ["gdp"]


def test_folders_command_prints_current_export_directory(run, capsys):
    run("folders @training/metrics")
    assert capsys.readouterr().out.strip().endswith("training/metrics/csv")


def test_plans_command_lists_all_plans(run, capsys):
    run("plans")
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_plans())


def test_repeated_bootstrap_preserves_imported_tables(run, awkward_dir, empty_dir):
    table_counts = run("bootstrap @adopted --adopt", awkward_dir)
    assert all(row.row_count for row in table_counts)
    assert sorted(run("bootstrap @adopted --adopt", empty_dir)) == sorted(table_counts)


def test_reset_requires_confirmation(run):
    with pytest.raises(SystemExit, match="--yes"):
        run("reset @warehouse")
    assert run("report kpi_summary @warehouse")[0].total_predictions == 30
