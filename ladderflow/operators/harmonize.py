"""Read yearly CSV files with schema drift, resolving columns from each file's own header.

Spark's CSV reader applies one header to all files by position, which silently swaps columns.
Here every line is joined to the layout of its own file instead, so a single query plan handles
any number of files and layouts, and a large file is split across many tasks.
"""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from ladderflow.functions import cells
from ladderflow.functions.literals import sql_literal, sql_name, sql_strings
from ladderflow.operators.frames import (
    add_pushdown_barrier,
    with_derived_columns,
    aliased_columns,
)
from ladderflow.operators.lookup import NARROW_ROW_BYTES, join_lookup
from ladderflow.schema import FIRST_YEAR, LAST_YEAR, NUMERIC_COLUMNS, TARGET
from ladderflow.session import materialize_with_count

log = logging.getLogger(__name__)

# Maps each header variant in the yearly files to its canonical column name.
HEADER_MAP = {
    "Country": "country",
    "Country or region": "country",
    "Happiness Score": TARGET,
    "Happiness.Score": TARGET,
    "Score": TARGET,
    "Economy (GDP per Capita)": "gdp",
    "Economy..GDP.per.Capita.": "gdp",
    "GDP per capita": "gdp",
    "Family": "family",
    "Social support": "family",
    "Health (Life Expectancy)": "health",
    "Health..Life.Expectancy.": "health",
    "Healthy life expectancy": "health",
    "Freedom": "freedom",
    "Freedom to make life choices": "freedom",
    "Generosity": "generosity",
    "Trust (Government Corruption)": "corruption",
    "Trust..Government.Corruption.": "corruption",
    "Perceptions of corruption": "corruption",
}

REQUIRED_COLUMNS = ("country", *NUMERIC_COLUMNS)

HeaderMap = Mapping[str, str]


class CsvFiles:
    """The lines of a set of CSV files, with one row of header metadata per file.

    ``headers`` has ``file_path``, ``year``, ``header_line``, the unquoted ``header`` cells and
    ``names``, which are those cells after applying the header map. Headers are loaded eagerly on
    construction. They are located by line number, so very little other text is processed.
    """

    def __init__(self, lines: DataFrame, header_map: HeaderMap = HEADER_MAP):
        self.lines = lines
        header_positions_df = lines.groupBy("file_path").agg(
            *aliased_columns({"header_line": "min(line_no)"})
        )
        (max_header_line,) = header_positions_df.selectExpr(
            "coalesce(max(header_line), 0)"
        ).first()
        candidates_by_file = lines.filter(f"line_no <= {max_header_line}").groupBy(
            "file_path"
        )
        first_lines_df = candidates_by_file.agg(
            *aliased_columns(
                {"header_line": "min(line_no)", "text": "min_by(line_text, line_no)"}
            )
        )
        header_map_sql = sql_literal(dict(header_map), "map<string, string>")
        headers_df = with_derived_columns(
            first_lines_df,
            {
                "text": cells.strip_carriage_return("text"),
                "year": cells.extract_year_from_path("file_path"),
            },
            {"header": cells.split_csv_line("text")},
            {
                "names": f"transform(header, name -> coalesce({header_map_sql}[name], name))"
            },
        )
        self.headers, self.file_count = materialize_with_count(headers_df.drop("text"))

    @classmethod
    def yearly(
        cls,
        lines: DataFrame,
        header_map: HeaderMap = HEADER_MAP,
        years: Sequence[int] | None = None,
    ) -> "CsvFiles":
        """Create an instance from only the files named ``<year>.csv``, in any directory."""
        file_names_sql = sql_strings(
            f"{year}.csv" for year in years or range(FIRST_YEAR, LAST_YEAR + 1)
        )
        return cls(
            lines.filter(f"substring_index(file_path, '/', -1) IN ({file_names_sql})"),
            header_map,
        )

    def classified_lines(
        self, columns: Collection[str] = (), files: str = "true"
    ) -> DataFrame:
        """Return every line with its unquoted ``cells``, its header's ``width`` and its ``kind``.

        The kind is ``header``, ``blank``, ``malformed`` (more cells than the header) or ``data``.
        ``places`` holds the index of each of ``columns`` in the line's file, or -1 if the file lacks
        it. ``files`` is a SQL predicate on ``headers``.
        """
        column_indexes_sql = f"transform({sql_literal(list(columns), 'array<string>')}, name -> int(array_position(names, name)) - 1)"
        layouts_df = self.headers.filter(files).selectExpr(
            "file_path",
            "year",
            "header_line",
            "size(header) AS width",
            f"{column_indexes_sql} AS places",
        )
        joined_df = join_lookup(
            self.lines,
            layouts_df,
            ["file_path"],
            lookup_rows=self.file_count,
            row_bytes=NARROW_ROW_BYTES + 4 * len(columns),
            spread_by="line_no",
        )
        kind_sql = (
            "CASE WHEN line_no = header_line THEN 'header' WHEN trim(line_text) = '' THEN 'blank'"
            " WHEN size(cells) > width THEN 'malformed' ELSE 'data' END"
        )
        classified_df = with_derived_columns(
            joined_df,
            {"line_text": cells.strip_carriage_return("line_text")},
            {"cells": cells.split_csv_line("line_text")},
            {"kind": kind_sql},
        )
        return add_pushdown_barrier(
            classified_df.drop("line_text", "header_line"), ["cells", "kind"]
        )

    def select(self, columns: Mapping[str, str], files: str = "true") -> DataFrame:
        """Return ``file_path``, ``line_no``, ``year`` and the requested cells of each data line.

        ``columns`` maps output names to renamed headers; if a file repeats a header, the leftmost is
        used. Cells are strings, or null if the value is missing or the file has no such column.
        """
        data_df = self.classified_lines(columns.values(), files).filter("kind = 'data'")
        cell_exprs = (
            f"get(cells, get(places, {index}))" for index in range(len(columns))
        )
        select_exprs = (
            f"{cells.null_if_missing(cell)} AS {sql_name(name)}"
            for cell, name in zip(cell_exprs, columns)
        )
        return data_df.selectExpr("file_path", "line_no", "year", *select_exprs)

    def missing_columns(self) -> DataFrame:
        """Return each file with its missing required columns, comma-separated, or null if there are none."""
        missing_sql = f"array_except(array({sql_strings(REQUIRED_COLUMNS)}), names)"
        return self.headers.selectExpr(
            "file_path",
            f"nullif(array_join({missing_sql}, ','), '') AS missing_columns",
        )

    def refused(self) -> DataFrame:
        """Return the files rejected for missing required columns, listing all of those columns."""
        return self.missing_columns().filter("missing_columns IS NOT NULL")

    def log_refused(self) -> None:
        """Log a warning for each rejected file."""
        for path, missing in self.refused().toLocalIterator():
            log.warning(
                "refused %s, which lacks the required columns %s", path, missing
            )

    def harmonized(self) -> DataFrame:
        """Select the required columns from every file that has all of them.

        Rank, intervals and the residual are derived from the score and would cause target leakage,
        so they are dropped along with all other columns.
        """
        has_required_columns = " AND ".join(
            f"array_contains(names, '{name}')" for name in REQUIRED_COLUMNS
        )
        selected_df = self.select(
            {name: name for name in REQUIRED_COLUMNS}, files=has_required_columns
        )
        return selected_df.selectExpr(
            "file_path", "line_no", "country", "year", *NUMERIC_COLUMNS
        )


def harmonize(
    lines: DataFrame,
    header_map: HeaderMap = HEADER_MAP,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Map the data lines of the yearly files to canonical columns, leaving values as raw strings.

    Files with missing required columns are logged and skipped.
    """
    files = CsvFiles.yearly(lines, header_map, years)
    files.log_refused()
    return files.harmonized()
