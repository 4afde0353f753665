"""Rank resolution: official issues, legacy and Elo lists, the event calendar,
per-side rank precedence, canonical matches and their audits."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import config
from courtside.functions.columns import (
    canonical_tournament, normalize_name, parse_mdy, parse_yyyymmdd, round_ordinal, season_of,
)
from courtside.operators.asof import first_on_or_after, latest_on_or_before
from courtside.operators.numbering import ordered_ids
from courtside.plans import ingest
from courtside.plans.inputs import Inputs


def official_rankings(ranking_feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Ranking rows with parsed dates and the registry name of the ranked id."""
    names = ingest.primary_names(registry).withColumnRenamed("player_id", "__id")
    return (ranking_feed.join(names, ranking_feed["player"] == names["__id"], "left")
            .select(parse_yyyymmdd("ranking_date").alias("ranking_date"), "rank",
                    F.col("player").alias("player_id"), "points", "name"))


def legacy_rankings(name_rankings: DataFrame, source: str) -> DataFrame:
    """Name-keyed list rows of one source with a parsed issue date (unparseable dropped)."""
    return (name_rankings.where(F.col("source") == source)
            .withColumn("ranking_date", parse_mdy("bestRankDate"))
            .where(F.col("ranking_date").isNotNull()))


def ranking_history(official: DataFrame, name_rankings: DataFrame) -> DataFrame:
    legacy = legacy_rankings(name_rankings, "legacy").select("ranking_date", "rank", "name")
    return official.select("ranking_date", "rank", "name").unionByName(legacy).distinct()


def event_dates(matches: DataFrame) -> DataFrame:
    """One row per event: its start date (the earliest if rows disagree)."""
    return matches.groupBy("tourney_id").agg(F.min("date").alias("date"))


def snapshot_calendar(matches: DataFrame, official: DataFrame,
                      events: DataFrame | None = None) -> DataFrame:
    """Each event with the latest official issue on or before its start date."""
    events = events if events is not None else event_dates(matches)
    asof = latest_on_or_before(events, "date", official.where(F.col("ranking_date").isNotNull()),
                               "ranking_date", "snapshot_date")
    return (events.join(asof, "date", "left")
            .select("tourney_id", "date", "snapshot_date", F.lit("official").alias("source")))


def issue_ranks(official: DataFrame) -> DataFrame:
    """(issue date, name) -> the best rank of that name in that issue."""
    return (official.where(F.col("name").isNotNull() & F.col("ranking_date").isNotNull())
            .groupBy("ranking_date", "name").agg(F.min("rank").alias("rank")))


def elo_serving(name_rankings: DataFrame, events: DataFrame,
                max_days: int = config.ELO_MAX_LEAD_DAYS) -> DataFrame:
    """Elo list rows with ``event_date``: the first event date on or after the issue, within reach."""
    elo = legacy_rankings(name_rankings, "elo")
    nxt = first_on_or_after(elo, "ranking_date", events, "date", "event_date")
    serve = nxt.where(F.datediff("event_date", "ranking_date") <= max_days)
    return elo.join(serve, "ranking_date")


def date_ranks(official: DataFrame, name_rankings: DataFrame | None, events: DataFrame) -> DataFrame:
    """(event date, name) -> the snapshot rank and the Elo rank that an event of that date takes.

    Both depend on the event only through its start date: the snapshot is
    the latest official issue on or before it, and Elo lists serve the
    first event date after them (no ``name_rankings``: no Elo ranks).  Keying by date instead of by event keeps
    an issue from being copied once per event it serves, however many
    editions share a date.
    """
    dates = events.select("date").distinct()
    asof = latest_on_or_before(dates, "date", official.where(F.col("ranking_date").isNotNull()),
                               "ranking_date", "snapshot_date")
    best = issue_ranks(official)
    snap = (asof.join(best, asof["snapshot_date"] == best["ranking_date"])
            .select("date", "name", F.col("rank").alias("snap_rank")))
    if name_rankings is None:
        return snap.withColumn("elo_rank", F.lit(None).cast("int"))
    elo = (elo_serving(name_rankings, events).where(F.col("name").isNotNull())
           .groupBy(F.col("event_date").alias("date"), "name")
           .agg(F.min("rank").alias("elo_rank")))
    return snap.join(elo, ["date", "name"], "full")


def for_each_event(ranks: DataFrame, events: DataFrame, date: str) -> DataFrame:
    """Copy the ranks of every ``date`` to each event that has this date.

    Many events may share a list, so the result can be far larger than both inputs. Copying is
    therefore the last step, and nothing is sorted or shuffled after it. The ranks are spread by
    name, so many tasks copy a list that serves many events; the events, a short row each, are
    broadcast.
    """
    tasks = int(ranks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranks.repartition(tasks, date, "name").join(F.broadcast(events.select("tourney_id", date)), date)


def snapshot_ranks(official: DataFrame, calendar: DataFrame) -> DataFrame:
    """(event, name) -> the best rank of that name in the event's issue; ``calendar`` has a row per event."""
    cal = calendar.select("tourney_id", F.col("snapshot_date").alias("ranking_date"))
    return for_each_event(issue_ranks(official), cal, "ranking_date").select("tourney_id", "name", "rank")


def elo_ranks(name_rankings: DataFrame, events: DataFrame) -> DataFrame:
    """(event, name) -> the best rank and the smallest country in the Elo lists that the event follows."""
    best = (elo_serving(name_rankings, events).where(F.col("name").isNotNull()).groupBy("event_date", "name")
            .agg(F.min("rank").alias("rank"), F.min("country_name").alias("country_name")))
    ev = events.select("tourney_id", F.col("date").alias("event_date"))
    return for_each_event(best, ev, "event_date").select("tourney_id", "name", "rank", "country_name")


def resolve_ranks(matches: DataFrame, events: DataFrame, lookup: DataFrame,
                  keep_feed_ranks: bool = False, carry: list[str] | None = None,
                  key: str = "date") -> DataFrame:
    """Per side: seed, else feed rank, else snapshot rank, else Elo rank.

    ``lookup`` is ``date_ranks`` (or any table of date, name, snap_rank,
    elo_rank with one row per date and name), so no match row is multiplied;
    each match finds it through its event's start date from ``events``; a
    ``lookup`` per event has ``key="tourney_id"`` in place of the date.  With
    ``keep_feed_ranks`` the seed-or-feed ranks are kept as
    ``winner_feed_rank`` and ``loser_feed_rank`` for auditing.
    """
    out = matches.join(events.select("tourney_id", F.col(key).alias(f"__event_{key}")), "tourney_id", "left")
    for side in ("winner", "loser"):
        lk = lookup.select(F.col(key).alias(f"__event_{key}"), F.col("name").alias(f"{side}_name"),
                           F.col("snap_rank").alias(f"__{side}_snap"),
                           F.col("elo_rank").alias(f"__{side}_elo"))
        out = out.join(lk, [f"__event_{key}", f"{side}_name"], "left")
    return fill_ranks(out, lambda side: F.coalesce(f"__{side}_snap", f"__{side}_elo"), keep_feed_ranks, carry)


def fill_ranks(matches: DataFrame, listed: Callable[[str], Column], keep_feed_ranks: bool = False,
               carry: list[str] | None = None) -> DataFrame:
    """Per side: seed, else feed rank, else the rank that ``listed`` gives for it."""
    out = matches
    for side in ("winner", "loser"):
        out = out.withColumn(f"{side}_feed_rank", F.coalesce(f"{side}_seed", f"{side}_rank"))
        out = out.withColumn(f"{side}_rank", F.coalesce(f"{side}_feed_rank", listed(side)).cast("int"))
    cols = ["tourney_id", "tourney_name", "date", "match_num", "winner_id", "loser_id",
            "winner_name", "loser_name", "winner_rank", "loser_rank", "round", "score"]
    if keep_feed_ranks:
        cols += ["winner_feed_rank", "loser_feed_rank"]
    return out.select(*cols, *(carry or []))


def listed_by_event(matches: DataFrame, events: DataFrame, lookup: DataFrame, key: str = "date") -> DataFrame:
    """Per event: name -> rank in the lists, for players that the feed gives neither a seed nor a rank there.

    ``lookup`` is as in ``resolve_ranks``. Only short rows of the players in question are shuffled, once to
    meet the lists; who won several matches comes several times, and the few ranks found are then reduced to one per event and name.
    """
    unranked = [F.when(F.coalesce(f"{side}_seed", f"{side}_rank").isNull(), F.col(f"{side}_name")) for side in ("winner", "loser")]
    asked = (matches.where("tourney_id IS NOT NULL").select("tourney_id", F.explode(F.array_compact(F.array(*unranked))).alias("name")))
    lists = lookup.select(F.col(key).alias(f"__event_{key}"), "name", F.coalesce("snap_rank", "elo_rank").alias("rank"))
    found = (asked.join(events.select("tourney_id", F.col(key).alias(f"__event_{key}")), "tourney_id")
             .join(lists.where("rank IS NOT NULL"), [f"__event_{key}", "name"]))
    return found.groupBy(F.col("tourney_id").alias("__event")).agg(F.map_from_entries(F.collect_set(F.struct("name", "rank"))).alias("__listed"))


def resolve_by_event(matches: DataFrame, listed: DataFrame, keep_feed_ranks: bool = False) -> DataFrame:
    """``resolve_ranks`` with the ranks of ``listed_by_event``; the matches are only brought together by event."""
    own = matches if "__event" in matches.columns else with_event(matches)
    return fill_ranks(own.join(listed, "__event", "left"),
                      lambda side: F.try_element_at("__listed", F.col(f"{side}_name")), keep_feed_ranks, ["__event"])


CANONICAL_COLUMNS = ["tourney_id", "tourney_name", "date", "match_num", "match_seq", "winner_id",
                     "loser_id", "winner_name", "loser_name", "winner_rank", "loser_rank", "round",
                     "round_ord", "score"]


def one_per_match(matches: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per (tourney_id, match_num), or per ``key``.

    Copies of a match agree in every column, so keeping any one per key is
    exact, and deduplicating before rank resolution equals doing it after.
    The matches of an event get into one partition and carry ``__event``, so
    that further steps per event need no other shuffle.
    """
    return with_event(matches).repartition("__event").dropDuplicates(["__event", *(key or ["tourney_id", "match_num"])])


def with_event(rows: DataFrame) -> DataFrame:
    """Add ``__event``, by which rows of one event are joined: never null, as null ids would not meet."""
    return rows.withColumn("__event", F.coalesce("tourney_id", F.lit("")))


#: Bits of ``match_seq`` for the place of a match within its event, and for its round among those of a partition.
_PLACE_BITS, _ROUND_BITS = 20, 27


def with_match_seq(matches: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add ``match_seq``: the event's round among all ``rounds``, then the place of the match in the event.

    Only the rounds are sorted as a whole, a short row for each; the matches, which have ``__event``, are
    sorted within their event.
    """
    order = ["date", "round_ord", "tourney_id"]
    numbers = ordered_ids(rounds.select(*order).distinct(), [F.col(c).asc() for c in order], "__id")
    # The high bits of an ordered id hold the partition, the 33 low bits the position in it.
    partition, position = F.shiftright("__id", 33), F.col("__id").bitwiseAND((1 << 33) - 1)
    number = F.shiftleft(F.shiftleft(partition, _ROUND_BITS) + position, _PLACE_BITS).alias("number")
    by_event = with_event(numbers).groupBy("__event").agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct(*order), number))).alias("__rounds"))
    # Counted over all rounds of the event, as its matches are already sorted by number then.
    place = F.row_number().over(Window.partitionBy("__event", "tourney_id").orderBy("match_num"))
    # The place comes first, as its window would copy the rounds of the event with every match.
    return (matches.withColumn("__place", place).join(by_event, "__event", "left")
            .withColumn("match_seq", F.try_element_at("__rounds", F.struct(*order)) + F.col("__place")))


def canonical(resolved: DataFrame, extra: list[str] | None = None, dedupe: bool = True,
              played: DataFrame | None = None) -> DataFrame:
    """Fixed event names, round ordinals, one row per (tourney_id, match_num), match_seq.

    ``match_seq`` is unique and increases with (date, round_ord, tourney_id,
    match_num) across the whole table; its values have gaps.  With
    ``dedupe=False`` the rows are taken as already one per match (deduplicated
    by the caller).  ``played`` may give the same events, dates and rounds from
    a source that takes less work to read twice.
    """
    one = (resolved.withColumn("tourney_name", canonical_tournament("tourney_name"))
           .withColumn("round_ord", round_ordinal("round")))
    if dedupe:
        one = one_per_match(one)
    rounds = one if played is None else played.withColumn("round_ord", round_ordinal("round"))
    seq = with_match_seq(one if "__event" in one.columns else with_event(one), rounds)
    return seq.select(*CANONICAL_COLUMNS, *(extra or []))


class MenRanks:
    """The men's rank-resolution steps over one input folder; each is planned when it is first used."""

    #: Column by which events find their rows in ``lookup``.
    lookup_key = "date"
    #: How a raw name of the secondary tables is read.
    spelling = staticmethod(normalize_name)

    def __init__(self, spark: SparkSession, root: str):
        self.t = Inputs(spark, root)

    @cached_property
    def secondary_feed(self) -> DataFrame:
        return self.t.secondary_feed

    @cached_property
    def secondary_registry(self) -> DataFrame:
        return self.t.secondary_registry

    @cached_property
    def xwalk(self) -> DataFrame:
        return ingest.crosswalk(self.secondary_feed, self.secondary_registry, self.t.player_registry, self.spelling)

    @cached_property
    def registry(self) -> DataFrame:
        return ingest.merged_registry(self.t.player_registry, self.secondary_registry, self.xwalk, self.spelling)

    @cached_property
    def primary(self) -> DataFrame:
        return ingest.slam_matches(self.t.match_feed)

    @cached_property
    def secondary(self) -> DataFrame:
        return ingest.secondary_slam_matches(self.secondary_feed, self.spelling)

    @cached_property
    def merged(self) -> DataFrame:
        return ingest.merged_matches(self.primary, self.secondary, self.xwalk)

    @property
    def unkeyed(self) -> DataFrame:
        """The matches of both feeds, each with its own player ids."""
        columns = [c for c in ingest.MATCH_COLUMNS if c not in ("winner_id", "loser_id")]
        return self.primary.select(*columns).unionByName(self.secondary.select(*columns))

    @cached_property
    def official(self) -> DataFrame:
        return official_rankings(self.t.ranking_feed, self.t.player_registry)

    @cached_property
    def events(self) -> DataFrame:
        """Start dates, straight from the two feeds: they don't depend on who played."""
        columns = ["tourney_id", "date"]
        return event_dates(self.primary.select(*columns).unionByName(self.secondary.select(*columns)))

    @cached_property
    def calendar(self) -> DataFrame:
        return snapshot_calendar(self.events, self.official, self.events)

    @cached_property
    def date_ranks(self) -> DataFrame:
        return self.lookup(self.events)

    def lookup(self, events: DataFrame) -> DataFrame:
        """Snapshot and Elo ranks by ``lookup_key`` and name."""
        return date_ranks(self.official, self.t.name_rankings, events)

    @property
    def snapshots(self) -> DataFrame:
        """(event, name, rank) from the issue serving each event."""
        return snapshot_ranks(self.official, self.calendar)

    @property
    def elo(self) -> DataFrame:
        """(event, name, rank, country) from the Elo lists serving each event."""
        return elo_ranks(self.t.name_rankings, self.events)

    def resolved(self, keep_feed_ranks: bool = False) -> DataFrame:
        return resolve_ranks(self.merged, self.events, self.date_ranks, keep_feed_ranks, key=self.lookup_key)

    def canonical(self, extra: list[str] | None = None, events: DataFrame | None = None,
                  lookup: DataFrame | None = None) -> DataFrame:
        """Canonical matches; ``events`` and ``lookup`` may be stored copies of
        ``self.events`` and ``self.lookup(events)``, so they are computed once."""
        keep = bool(extra)
        events = events if events is not None else self.events
        lookup = lookup if lookup is not None else self.date_ranks
        listed = listed_by_event(self.unkeyed, events, lookup, self.lookup_key)
        resolved = resolve_by_event(one_per_match(self.merged), listed, keep)
        return canonical(resolved, extra, dedupe=False, played=self.unkeyed)


# Jobs ---------------------------------------------------------------------------------------

def load_official_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Official men's ranking rows with parsed dates and registry names."""
    t = Inputs(spark, root)
    return official_rankings(t.ranking_feed, t.player_registry)


def combine_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Official issues and legacy lists as one distinct (date, rank, name) history."""
    t = Inputs(spark, root)
    return ranking_history(official_rankings(t.ranking_feed, t.player_registry), t.name_rankings)


def derive_snapshot_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each men's slam event with the latest official issue on or before it."""
    return MenRanks(spark, root).calendar


def assign_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """(event, name, rank) from the official issue serving each event."""
    r = MenRanks(spark, root)
    return r.snapshots


def load_elo_rankings(spark: SparkSession, root: str) -> DataFrame:
    """(event, name, rank, country) from the Elo list published just before each event."""
    r = MenRanks(spark, root)
    return r.elo


def resolve_match_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Merged slam matches with each side's rank filled by precedence."""
    return MenRanks(spark, root).resolved()


def canonicalize_matches(spark: SparkSession, root: str) -> DataFrame:
    """Canonical men's slam matches: one per (event, match number), as stored by the build."""
    from courtside.plans.build import canonical_table
    return canonical_table(spark, root)


def missing_rank_audit(canon: DataFrame) -> DataFrame:
    """Per event: matches, those lacking a seed-or-feed rank, and those still lacking one."""
    before = F.col("winner_feed_rank").isNull() | F.col("loser_feed_rank").isNull()
    after = F.col("winner_rank").isNull() | F.col("loser_rank").isNull()
    return (canon.groupBy("tourney_id")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(before).alias("missing_before"),
                 F.count_if(after).alias("missing_after"))
            .select("tourney_id", season_of("tourney_id").alias("season"), "matches",
                    "missing_before", "missing_after"))


def audit_missing_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Per men's slam event, matches still lacking a rank before and after resolution."""
    canon = MenRanks(spark, root).canonical(extra=["winner_feed_rank", "loser_feed_rank"])
    return missing_rank_audit(canon)


def conflicts(rows: DataFrame, source: str, key: str = "tourney_id") -> DataFrame:
    """(key, name) pairs of ``rows`` with more than one distinct rank."""
    return (rows.where(F.col("name").isNotNull()).groupBy(key, "name")
            .agg(F.count_distinct("rank").alias("n_ranks"), F.min("rank").alias("min_rank"),
                 F.max("rank").alias("max_rank"))
            .where(F.col("n_ranks") > 1)
            .select(F.lit(source).alias("source"), key, "name", "n_ranks", "min_rank", "max_rank"))


def rank_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(source, event, name) for which a rank source lists more than one rank.

    Conflicts are found per issue date (official) or per served event date
    (Elo) first, and only the conflicting names are then attached to the
    events of that date, so issues are never copied once per event.
    """
    r = MenRanks(spark, root)
    cal = r.calendar.select("tourney_id", F.col("snapshot_date").alias("ranking_date"))
    official = conflicts(r.official, "official", "ranking_date").join(cal, "ranking_date")
    ev = r.events.select("tourney_id", F.col("date").alias("event_date"))
    elo = conflicts(elo_serving(r.t.name_rankings, r.events), "elo", "event_date").join(ev, "event_date")
    cols = ["source", "tourney_id", "name", "n_ranks", "min_rank", "max_rank"]
    return official.select(*cols).unionByName(elo.select(*cols))
