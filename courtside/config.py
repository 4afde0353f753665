"""Scoring rules and fixed parameters of the slam jobs."""

from __future__ import annotations

import datetime as _dt

# Tour level code of the Grand Slam events.
SLAM_LEVEL = "G"
# Matches are kept when their event starts strictly after this date.
CUTOFF_DATE = _dt.date(1968, 3, 1)

# Knockout rounds, earliest first; the position (1-based) is the round ordinal.
ROUNDS = ["R128", "R64", "R32", "R16", "QF", "SF", "F"]

# Bonus for winning a match in a round; other rounds earn nothing.
ROUND_BONUS = {"R16": 10, "QF": 20, "SF": 30, "F": 40}

# Spelling variants of event names and their canonical form.
TOURNAMENT_NAME_FIXES = {"Us Open": "US Open", "Australian Open-2": "Australian Open"}

# The four slams, in calendar order, with the short column names used by
# per-tournament reports.
TOURNAMENTS = ["Australian Open", "Roland Garros", "Wimbledon", "US Open"]
TOURNAMENT_COLUMNS = {
    "Australian Open": "australian",
    "Roland Garros": "french",
    "Wimbledon": "wimbledon",
    "US Open": "us",
}
# Short names used in the finish grid.
GRID_NAMES = {"Australian Open": "Australian", "Roland Garros": "French"}

# Event codes in women's ids that carry a country code instead of the number.
COUNTRY_EVENT_CODES = {"FRA": "520", "GBR": "540", "AUS": "580", "USA": "560"}
# Code of the second (December) Australian edition of 1977.
AUS_DECEMBER_CODE = "581"

# Ranks scored by the fitted curve; an opponent outside them is "unranked".
MAX_CURVE_RANK = 100
UNRANKED_WIN_POINTS = 1.0
UNRANKED_LOSS_POINTS = -50.0

# Cutoffs of the active-player reports.
ACTIVE_SINCE = _dt.date(2026, 1, 1)
ACTIVE_WITHOUT_TITLE_SINCE = _dt.date(2024, 1, 1)

# Leaderboard length and rivalry thresholds.
TOP_K = 25
RIVALRY_MIN_MEETINGS = 6
FINAL_RIVALRY_MIN_MEETINGS = 3
TOURNAMENT_RIVALRY_MIN_MEETINGS = 3
FINISH_GRID_MIN_TITLES = 3
BIRTH_YEAR_AFTER = 1933

# Elo lists serve the first slam that starts at most this many days later.
ELO_MAX_LEAD_DAYS = 31

# Birthplace search radius and the mean Earth radius used for distances.
GEOCODE_MAX_KM = 100.0
EARTH_RADIUS_KM = 6371.0088

# Years drawn on the birthplace maps.
MAP_YEARS = [1973, 1980, 1990, 2000, 2010, 2020, 2024]

# Labels of the deepest round reached in a season (deepest-round rule).
SEASON_FINISH_LABELS = {
    7: "Finalist", 6: "Semifinal", 5: "Quarters", 4: "R16", 3: "R32", 2: "R64", 1: "R128",
}
# Legacy labels keyed by matches played plus one for a title.
MATCH_COUNT_LABELS = {
    8: "Champion", 7: "Finalist", 6: "Semifinal", 5: "Quarters", 4: "R16", 3: "R32", 2: "R64",
}
# Finish-grid cells keyed by the deepest round ordinal.
GRID_FINISH_LABELS = {7: "F", 6: "SF", 5: "QF", 4: "4th", 3: "3rd", 2: "2nd", 1: "1st"}

# A feed row is late when it arrives more than this many days after the event start.
LATE_AFTER_DAYS = 365
