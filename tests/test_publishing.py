"""Report sets appear together or not at all."""

import shutil

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from conftest import data_dir
from courtside.plans import publishing


@pytest.fixture()
def root(scratch):
    """A copy of the smallest tables that a test may change."""
    folder = f"{scratch}/tables"
    shutil.copytree(data_dir() / "sf0.001", folder, copy_function=shutil.copyfile)
    return folder


def some(*names):
    return {name: publishing.REPORTS[name] for name in names}


def change_feed(root):
    """Take some matches out of the feed, so that the next run reads other inputs."""
    feed = f"{root}/match_feed.parquet"
    pq.write_table(pq.read_table(feed).slice(40), feed)


def test_a_stop_between_two_reports_keeps_the_earlier_set(spark, root):
    two = some("player_leaderboard", "rivalries")
    assert publishing.published_set(spark, root) is None
    first = publishing.refresh(spark, root, two)
    assert publishing.published_set(spark, root) == first
    board = rows_of_spark(publishing.read_report(spark, root, "player_leaderboard"))
    change_feed(root)

    def stopped(spark, root):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publishing.refresh(spark, root, {**some("player_leaderboard"), "rivalries": stopped})
    assert publishing.published_set(spark, root) == first
    assert rows_of_spark(publishing.read_report(spark, root, "player_leaderboard")) == board

    second = publishing.refresh(spark, root, two)
    assert publishing.published_set(spark, root) == second
    assert not set(first.values()) & set(second.values())
    assert publishing.refresh(spark, root, two) == second


def test_inputs_that_change_during_a_run_are_read_again(spark, root):
    changes = [1]

    def changing(spark, root):
        if changes:
            changes.pop()
            change_feed(root)
        return publishing.REPORTS["points_schedule"](spark, root)

    reports = {"first": publishing.REPORTS["points_schedule"], "second": changing}
    paths = publishing.refresh(spark, root, reports)
    first, second = (sorted(rows_of_spark(spark.read.parquet(paths[name]))[1]) for name in reports)
    assert first == second


def test_all_reports_are_stored_with_all_their_rows(spark):
    root = str(data_dir() / "sf0.001")
    rows = {r.report: r.rows for r in publishing.publish_report_tables(spark, root).collect()}
    assert set(rows) == set(publishing.REPORTS) and len(rows) == 26
    for name in ("finish_grid", "points_schedule", "birthplaces_by_year"):
        assert rows[name] == publishing.REPORTS[name](spark, root).count()
        assert publishing.read_report(spark, root, name).columns == publishing.REPORTS[name](spark, root).columns
