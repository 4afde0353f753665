"""CSV inputs: exact round trips against the Parquet copies of the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from courtside.plans import ingest, players
from courtside.sources.schemas import columns
from courtside.sources.seasons import load_season_files
from courtside.sources import schemas, tables
from courtside.sources.tables import read_table, table_path

MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df, path, columns=None):
    cols = columns or list(reversed(df.columns))
    (df.select(*cols).coalesce(2).write.option("header", True).option("nullValue", "NA")
     .option("timestampFormat", MICROS).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def rows(df):
    """Rows as sortable text; floats to 6 decimals, as sums may be added in another order."""
    def cell(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted(repr(tuple(cell(v) for v in r)) for r in df.collect())


@pytest.fixture(scope="module")
def csv_root(spark, tmp_path_factory):
    """The odd tables written as CSV folders, each with its columns in reverse order."""
    root = str(tmp_path_factory.mktemp("csv"))
    for name in schemas.DDL:
        write_csv(spark.read.parquet(str(data_dir() / "odd" / f"{name}.parquet")), f"{root}/{name}")
    return root


@pytest.mark.parametrize("name", sorted(schemas.DDL))
def test_every_table_reads_back_by_header_name(spark, csv_root, name):
    parquet = spark.read.parquet(str(data_dir() / "odd" / f"{name}.parquet"))
    got = read_table(spark, csv_root, name)
    assert table_path(spark, csv_root, name).endswith(f"/{name}")
    assert got.columns == parquet.columns
    assert [f.dataType for f in got.schema] == [f.dataType for f in parquet.schema]
    assert rows(got) == rows(parquet)


def test_missing_columns_are_null_and_source_file_is_the_file_name(spark, scratch):
    feed = spark.read.parquet(str(data_dir() / "odd" / "ranking_feed.parquet"))
    write_csv(feed.drop("points"), f"{scratch}/ranking_feed")
    got = read_table(spark, scratch, "ranking_feed")
    assert got.where(F.col("points").isNotNull()).count() == 0
    assert got.count() == feed.count()
    matches = spark.read.parquet(str(data_dir() / "odd" / "match_feed.parquet")).drop("source_file")
    write_csv(matches, f"{scratch}/match_feed")
    names = {r[0] for r in read_table(spark, scratch, "match_feed").select("source_file").distinct().collect()}
    assert names and all(n.endswith(".csv") for n in names)


def test_jobs_give_the_same_answer_from_csv(spark, csv_root):
    odd = str(data_dir() / "odd")
    assert rows(ingest.load_slam_matches(spark, csv_root)) == rows(ingest.load_slam_matches(spark, odd))
    assert rows(players.player_leaderboard(spark, csv_root)) == rows(players.player_leaderboard(spark, odd))


def test_two_writers_that_both_find_no_table_leave_one_whole_table(spark, scratch, monkeypatch):
    path, first = f"{scratch}/table", tables.published
    one = tables.publish(spark.range(5), path)
    answers = iter([None])  # the second writer looked before the first had finished
    monkeypatch.setattr(tables, "published", lambda *args: next(answers, first(*args)))
    assert tables.publish(spark.range(5), path) == one == first(spark, path)
    assert spark.read.parquet(one).count() == 5


def test_a_table_whose_writer_stopped_halfway_does_not_count(spark, scratch):
    path = f"{scratch}/table"
    spark.range(3).write.parquet(f"{path}/stopped")
    assert tables.published(spark, path) is None
    assert spark.read.parquet(tables.publish(spark.range(5), path)).count() == 5


def test_season_files_with_other_headers_load_together(spark, scratch):
    # Made-up matches with awkward text.
    seasons = {
        "a%20b+1.csv": 'tourney_id,winner_name,minutes,ingested_at\n1990-540," Ann ""A"", B ",90,2020-01-02 03:04:05.678901\n',
        "matches_1991.csv": 'minutes,score,winner_name,tourney_id\nNA,"6-1\n6-2","",1991-540\n80,NA,"NA",1991-540\n',
        "empty.csv": "",
        "source_file=c%3Ad +.csv/part-0.csv": "tourney_id,minutes\n1992-540,70\n",
    }
    os.mkdir(f"{scratch}/source_file=c%3Ad +.csv")
    for name, text in seasons.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    got = load_season_files(spark, scratch)
    assert got.columns == list(columns("match_feed"))
    cells = [tuple(r) for r in got.select(
        "tourney_id", "winner_name", "minutes", "score", "source_file", got.ingested_at.cast("string")).orderBy("tourney_id", "minutes").collect()]
    assert cells == [
        ("1990-540", ' Ann "A", B ', 90, None, "a%20b+1.csv", "2020-01-02 03:04:05.678901"),
        ("1991-540", None, None, "6-1\n6-2", "matches_1991.csv", None),
        ("1991-540", None, 80, None, "matches_1991.csv", None),
        ("1992-540", None, 70, None, "c:d +.csv", None)]
