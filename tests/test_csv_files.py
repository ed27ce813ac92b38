"""Tests for reading CSV directories from disk and writing CSV exports."""

import pytest

from ladderflow.jobs.prepare import export_core_columns, export_wide_union, unify_files
from ladderflow.operators.harmonize import HEADER_MAP, CsvFiles, harmonize
from ladderflow.plans import files_sql
from ladderflow.schema import LINES
from ladderflow.session import create_small_dataframe
from ladderflow.sources.csv_files import (
    find_csv_folder,
    read_csv,
    read_lines,
    write_csv,
)
from ladderflow.sources.tables import get_table_path
from tests.awkward import FILES
from tests.building import (
    enumerate_file_lines,
    write_files,
    write_parquet,
    make_yearly_csv_lines,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("csv"), FILES)


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_lines_are_numbered_per_file_regardless_of_partition_size(
    spark, csv_dir, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    relative_path = f"substring_index(file_path, '{csv_dir}/', -1)"
    lines = collect_rows(
        read_lines(session, csv_dir), relative_path, "line_no", "line_text"
    )
    assert_same_rows(lines, enumerate_file_lines(FILES))


def test_csv_directory_and_lines_table_produce_same_dataset(
    spark, csv_dir, awkward_dir, tmp_path
):
    assert_matches_sql(
        unify_files(spark, csv_dir, str(tmp_path)),
        awkward_dir,
        files_sql.UNIFY_YEARLY_FILES,
    )


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    header, *data_lines = make_yearly_csv_lines(1, 3)
    assert (
        harmonize(
            read_lines(
                spark,
                write_files(tmp_path, {"2015.csv": ["\ufeff" + header, *data_lines]}),
            )
        ).count()
        == 3
    )


def test_missing_input_file_is_logged_and_skipped(spark, csv_dir, caplog):
    assert read_lines(
        spark, f"{csv_dir}/2015.csv", f"{csv_dir}/1999.csv"
    ).count() == len(FILES["2015.csv"])
    assert "1999.csv" in caplog.text


def test_job_fails_and_preserves_previous_output_when_only_source_is_missing(
    spark, csv_dir, tmp_path
):
    count_before = unify_files(spark, csv_dir, str(tmp_path)).count()
    with pytest.raises(FileNotFoundError):
        unify_files(spark, f"{csv_dir}/mistyped", str(tmp_path))
    assert read_csv(spark, str(tmp_path)).count() == count_before


def test_rejected_file_is_logged_with_all_missing_columns(spark, csv_dir, caplog):
    assert harmonize(read_lines(spark, f"{csv_dir}/lacking")).isEmpty()
    assert "lacking/2019.csv" in caplog.text
    assert (
        "gdp,health,freedom,generosity,corruption,actual_happiness_score" in caplog.text
    )


def test_all_rejected_files_are_reported_and_rerun_does_not_duplicate_output(
    spark, tmp_path, caplog
):
    files = {f"wave {number}/2015.csv": ["Country"] for number in range(150)} | {
        "2016.csv": make_yearly_csv_lines(1, 5)
    }
    source_path = write_parquet(
        tmp_path / "lines.parquet", LINES, enumerate_file_lines(files)
    )
    output_dir = f"{tmp_path}/clean"
    for _ in range(2):
        unify_files(spark, source_path, output_dir)
    assert spark.read.csv(f"{output_dir}/csv", header=True).count() == 5
    assert (
        spark.read.csv(output_dir, header=True, recursiveFileLookup=True).count() == 5
    )
    rejected_paths = {
        row.file_path
        for row in read_csv(spark, f"{output_dir}/_refused_files").collect()
    }
    assert rejected_paths == files.keys() - {"2016.csv"} and all(
        path in caplog.text for path in rejected_paths
    )


def test_core_extract_accepts_canonical_column_names(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "raw", {"2015.csv": ["happiness_score,Score,gdp", "1,2,3"]}
    )
    assert collect_rows(
        export_core_columns(spark, source_dir, f"{tmp_path}/core"),
        "happiness_score",
        "gdp",
    ) == [("1", "3")]


def test_harmonize_accepts_custom_header_map(spark, tmp_path):
    header, *data_lines = make_yearly_csv_lines(1, 3)
    lines_df = read_lines(
        spark,
        write_files(
            tmp_path,
            {"2015.csv": [header.replace("gdp", "it's ${BIP}\\"), *data_lines]},
        ),
    )
    assert collect_rows(CsvFiles.yearly(lines_df).refused(), "missing_columns") == [
        ("gdp",)
    ]
    assert harmonize(lines_df, HEADER_MAP | {"it's ${BIP}\\": "gdp"}).count() == 3


def test_export_round_trips_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    schema = {"text": "string", "number": "double"}
    texts = [
        " padded ",
        'a "b", c',
        '"',
        "back\\",
        '\\"',
        "#x",
        "a\rb",
        "\U0001f30d",
        "\x00",
        "\ufeffx",
        None,
    ]
    rows = [(text, 0.1 * 3**-index) for index, text in enumerate(texts)]
    write_csv(
        create_small_dataframe(spark, [("earlier", 1.0)], schema),
        str(tmp_path),
        "sample",
    )
    assert write_csv(
        create_small_dataframe(spark, rows, schema), str(tmp_path), "sample"
    ) == len(rows)
    assert (
        sorted(
            collect_rows(read_csv(spark, str(tmp_path), schema)),
            key=lambda row: -row[1],
        )
        == rows
    )


def test_core_extract_has_five_columns_and_does_not_overwrite_clean_dataset(
    spark, awkward_dir, tmp_path
):
    lines_path = get_table_path(awkward_dir, LINES)
    clean_dir = f"{tmp_path}/clean"
    core_dir = f"{tmp_path}/core"
    unify_files(spark, lines_path, clean_dir)
    with pytest.raises(FileExistsError):
        export_core_columns(spark, lines_path, clean_dir)
    export_core_columns(spark, lines_path, core_dir)
    assert read_csv(spark, core_dir).columns == [
        "happiness_score",
        "gdp",
        "family",
        "freedom",
        "year",
    ]


def test_wide_union_preserves_exact_header_names(spark, csv_dir, tmp_path):
    export_wide_union(spark, csv_dir, str(tmp_path))
    (header,) = (
        CsvFiles(read_lines(spark, find_csv_folder(spark, str(tmp_path))))
        .headers.select("header")
        .first()
    )
    assert {
        "Notes",
        "NOTES",
        "odd, `name`",
        "happiness_score",
        "Social support",
        "year",
    } <= set(header)
