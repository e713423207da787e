"""Tests for exporting a table to plain Parquet, verified by reading it with DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.building import make_df
from tests.comparing import rows
from tickmood.plans.export import export_table
from tickmood.sources import files
from tickmood.sources.day_table import DayTable

ROW_SCHEMA = "n int, dated date"


@pytest.fixture
def table(spark, work):
    table = DayTable(spark, f"{work}/table", ROW_SCHEMA, col("dated"))
    table.append(
        make_df(
            ROW_SCHEMA,
            (1, "2024-05-01"),
            (2, "2024-05-02"),
            (3, "2024-05-03"),
            (4, None),
        ),
        "first",
    )
    return table


def read_exported_rows(work):
    result = duckdb.sql(
        f"SELECT n, day::DATE, dated FROM read_parquet('{work}/export/**/*.parquet') ORDER BY n"
    )
    assert all(day == dated for _, day, dated in result.fetchall())
    return [row[:2] for row in result.fetchall()]


def modify_table(table):
    table.replace_days(
        make_df(ROW_SCHEMA, (5, "2024-05-02"), (6, "2024-05-04")), also=["2024-05-03"]
    )
    table.append(make_df(ROW_SCHEMA, (7, None)), "second")


def test_export_syncs_all_changes_and_copies_only_changed_partitions(table, work):
    assert len(export_table(table, f"{work}/export")) == 4 and read_exported_rows(
        work
    ) == rows(table.read())
    initial_files = set(Path(work, "export").rglob("*.parquet"))
    unchanged_files = set(Path(work).glob("export/*-01/*"))
    modify_table(table)
    table_files = set(Path(work, "table").rglob("*"))
    assert "2024-05-01" not in export_table(table, f"{work}/export")
    assert export_table(table, f"{work}/export") == set()
    assert read_exported_rows(work) == rows(table.read())
    assert unchanged_files == set(
        Path(work).glob("export/*-01/*")
    ) and table_files == set(Path(work, "table").rglob("*"))
    assert {file.name for file in initial_files} <= {
        file.name for file in Path(work).glob("export*/**/*.parquet")
    }


@pytest.mark.parametrize("n_moves", [1, 4])
def test_interrupted_export_recovers_on_next_run(table, work, monkeypatch, n_moves):
    export_table(table, f"{work}/export")
    modify_table(table)
    allowed_moves = iter([files.move_folder] * n_moves)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move_folder", lambda *args: next(allowed_moves)(*args))
        export_table(table, f"{work}/export")
    table.replace_days(make_df(ROW_SCHEMA), also=["2024-05-04"])
    export_table(table, f"{work}/export")
    assert read_exported_rows(work) == rows(table.read())


def test_export_does_not_overwrite_unrelated_files_or_other_exports(spark, table, work):
    make_df(ROW_SCHEMA, (9, None)).write.parquet(f"{work}/theirs/day=2024-05-01")
    with pytest.raises(FileExistsError, match="not from an export"):
        export_table(table, f"{work}/theirs")
    export_table(table, f"{work}/export")
    with pytest.raises(FileExistsError, match="to another place"):
        export_table(table, f"{work}/theirs", history=f"{work}/export-history")
    with pytest.raises(FileNotFoundError, match="no table"):
        export_table(
            DayTable(spark, f"{work}/mistyped", ROW_SCHEMA, col("dated")),
            f"{work}/export",
        )
