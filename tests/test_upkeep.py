"""Tests for CSV reads after a crash, CSV compaction and roster loading. All names are fictional."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from linemeter.operators.records import POSITION_COLUMNS
from linemeter.plans import compaction, plotting, roster
from linemeter.plans.compaction import compact_by_day, daily_table, summarize_folder
from linemeter.sources.dataset import Dataset
from linemeter.sources.topics import ArchivedTopic
from linemeter.storage.csv import read_remaining_calls
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.core import RemainingCallsToCsv
from linemeter.streaming.runner import Run, drain
from tests.datasets import (
    at,
    write_topic_file,
    make_table_df,
    make_message,
    make_messages,
)
from tests.support import assert_rows_equal, to_sorted_rows


@pytest.fixture
def csv_folder(spark, tmp_path):
    """Return a function that writes message batches to a CSV folder, one job run per batch."""

    def write_batches(*batches, extras=(), name="csv") -> str:
        topic = ArchivedTopic(spark, str(tmp_path / f"{name}_topic"))
        job = RemainingCallsToCsv(topic, str(tmp_path / name), extras=extras)
        for batch in batches:
            write_topic_file(Path(topic.path), batch)
            drain(job, Run(name, str(tmp_path / f"{name}_checkpoint")))
        return job.folder

    return write_batches


def test_summary_includes_only_committed_files(spark, csv_folder):
    folder = csv_folder(
        [], make_messages("header", "40", "-2147483648"), make_messages("1200", start=3)
    )
    part_files = sorted(
        Path(folder).glob("*.csv"), key=lambda path: path.stat().st_size
    )
    assert part_files[0].read_text() == "Total_day_calls,Remaining_Calls\n"
    shutil.copy(part_files[-1], Path(folder, "part-stray.csv"))
    summary_df = summarize_folder(read_remaining_calls(spark, folder))
    assert_rows_equal(summary_df, [(4, 1, -2147483648, 1200, -2147482408, 760)])


def test_plot_series_is_ordered_by_partition_and_offset(spark, csv_folder):
    first_batch = [make_message("3", 0, partition=1), make_message("junk", 9)]
    folder = csv_folder(first_batch, [make_message("1", 2)], extras=POSITION_COLUMNS)
    assert_rows_equal(
        plotting.read_plot_series(spark, folder), [(1, 999), (2, None), (3, 997)]
    )


def test_plot_series_without_offsets_is_ordered_by_file_mtime(spark, tmp_path):
    files_oldest_first = {"b.csv": '"",""\n5,995\n', "c.csv": "", "a.csv": "1,999\n"}
    for mtime, (name, lines) in enumerate(files_oldest_first.items()):
        (tmp_path / name).write_text(f"Total_day_calls,Remaining_Calls\n{lines}")
        os.utime(tmp_path / name, (mtime, mtime))
    assert_rows_equal(
        plotting.read_plot_series(spark, str(tmp_path)), [(1, None), (2, 995), (3, 999)]
    )


def test_compaction_keeps_duplicates_and_overwrites_only_input_days(
    spark, csv_folder, tmp_path
):
    table_path = str(tmp_path / "table")
    monday = date(2024, 1, 15)
    tuesday = date(2024, 1, 16)
    batches = make_messages("7", "junk"), [
        make_message("7", 2),
        make_message("junk", 3, ts="2024-01-16"),
    ]
    folder = csv_folder(*batches, extras=("usage_day",))
    for _ in range(2):
        summary_df = compact_by_day(spark, folder, table_path)
        assert_rows_equal(
            summary_df, [(monday, 3, 1, 1986, 1), (tuesday, 1, 1, None, 1)]
        )
    newer_folder = csv_folder(
        [make_message("1", 0, ts="2024-01-16")], extras=("usage_day",), name="newer"
    )
    assert_rows_equal(
        compact_by_day(spark, newer_folder, table_path), [(tuesday, 1, 0, 999, 1)]
    )
    assert_rows_equal(
        daily_table(spark, table_path).read(),
        [(7, 993, monday), (7, 993, monday), (None, None, monday), (1, 999, tuesday)],
    )


def test_compaction_splits_large_partition_across_tasks(
    spark, csv_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "MIN_ROWS_TO_SPLIT", 10)
    batches = [
        make_messages(*["7"] * 50, start=50 * batch_index) for batch_index in range(4)
    ]
    folder = csv_folder(*batches, extras=("usage_day",))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (day_summary,) = compact_by_day(
            spark, folder, str(tmp_path / "table")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert day_summary.row_count == 200 and day_summary.file_count > 1


def test_compaction_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        compact_by_day(
            spark, str(tmp_path), str(tmp_path / "table"), extras=["usage_day"]
        )


def test_compaction_requires_usage_day_column(spark, csv_folder, tmp_path):
    with pytest.raises(ValueError, match="usage_day"):
        compact_by_day(spark, csv_folder(make_messages("7")), str(tmp_path / "table"))


def test_rejected_roster_lines_preserve_raw_text(spark, tmp_path):
    raw_lines = [
        "﻿Name;Age;Customer\r",
        " Ada ;034;C1\r",
        "Name;Age;Customer",
        " \r",
        "Bo;7",
    ]
    rows = [
        (1, line_no, at("2024-02-01"), text)
        for line_no, text in enumerate(raw_lines, 1)
    ]
    loaded_df = roster.load_roster(
        make_table_df(spark, rows, "roster_lines"), str(tmp_path)
    )
    assert_rows_equal(loaded_df.where("status = 'ok'"), [(1, 2, "ok", "Ada", 34, "C1")])
    rejected_table = ParquetTable(
        spark, str(tmp_path / "rejected"), roster.REJECTED_SCHEMA
    )
    assert_rows_equal(
        rejected_table.read(),
        [(1, 3, "bad_age", raw_lines[2]), (1, 5, "field_count", "Bo;7")],
    )


def test_roster_merge_is_idempotent(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    first_merge_df = roster.merge_roster(
        data.subscribers, data.roster_lines, str(tmp_path)
    )
    assert {row[-1] for row in to_sorted_rows(first_merge_df)} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_merge_df = roster.merge_roster(
        data.subscribers, data.roster_lines, str(tmp_path)
    )
    assert_rows_equal(
        second_merge_df,
        [(*row[:-1], "unchanged") for row in to_sorted_rows(first_merge_df)],
    )
