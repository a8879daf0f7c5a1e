"""Converting between one row per match and one row per side (home or away)."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.columns import rename_columns
from formline.operators.joins import join_on
from formline.operators.reshape import union_by_name
from formline.workspace import stage

SIDE = "teamStatus"
TEAM_ROUND = ["year", "round", "team", SIDE]


class Side(NamedTuple):
    """The row label, team column, and column prefix and suffix for one side of a match."""

    label: str
    team: str
    prefix: str
    suffix: str


HOME = Side("home", "hteam", "ht_", "_x")
AWAY = Side("away", "ateam", "at_", "_y")
SIDES = (HOME, AWAY)
SIDE_LABELS = [side.label for side in SIDES]
_HOME_KEYS, _AWAY_KEYS = (["year", "round", side.team] for side in SIDES)

SideNaming = Callable[[str, Side], str]


def prefixed(name: str, side: Side) -> str:
    """Add the side's prefix, e.g. `ht_goals` or `at_goals`. Used for statistics from the match itself."""
    return side.prefix + name


def suffixed(name: str, side: Side) -> str:
    """Add the side's suffix, e.g. `goals_x` or `goals_y`. Used for pre-match form."""
    return name + side.suffix


def filter_side(df: DataFrame, side: Side) -> DataFrame:
    """Filter to the rows of one side. Null or misspelt labels match neither side."""
    return df.filter(F.col(SIDE) == side.label)


def filter_team(matches: DataFrame, team: str) -> DataFrame:
    """Filter to matches whose home or away team name is exactly `team`."""
    return matches.filter((F.col(HOME.team) == team) | (F.col(AWAY.team) == team))


def unpivot_sides(
    matches: DataFrame,
    keep: Sequence[str | Column],
    column_pairs: Mapping[str, tuple[str, str]] | None = None,
    side_column: str = SIDE,
) -> DataFrame:
    """Unpivot each match into two rows in one scan, with the `keep` columns, the side, `team` and `column_pairs`.

    `column_pairs` maps each output column to its (home, away) source columns.
    """
    sources = {"team": (HOME.team, AWAY.team), **(column_pairs or {})}
    side_structs = [
        F.struct(
            F.lit(side.label).alias(side_column),
            *(F.col(pair[i]).alias(name) for name, pair in sources.items()),
        )
        for i, side in enumerate(SIDES)
    ]
    return matches.select(*keep, F.inline(F.array(*side_structs)))


def select_side(
    team_rows: DataFrame,
    side: Side,
    naming: SideNaming = prefixed,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter team-round rows to one side and rename the team and value columns for that side, except `keep`."""
    renames = {
        name: naming(name, side)
        for name in team_rows.columns
        if name not in (*TEAM_ROUND, *keep)
    }
    return rename_columns(filter_side(team_rows, side), {"team": side.team, **renames})


class SideStore:
    """Staging and join strategy for `attach_sides`. Partitions team rows by side and leaves skew handling to Spark."""

    own_columns: Sequence[str] = ()

    def stage(self, team_rows: DataFrame) -> DataFrame:
        """Stage the rows and return them with the store's internal columns (`own_columns`)."""
        return stage(team_rows, SIDE)

    def each_once(self, side_rows: DataFrame) -> DataFrame:
        """Return the staged rows without any duplicates introduced by the store."""
        return side_rows

    def join(
        self,
        matches: DataFrame,
        side_rows: DataFrame,
        side: Side,
        keys: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Join matches to one side's staged rows with a null-safe inner or left join."""
        return join_on(matches, side_rows, keys, how)


def attach_sides(
    matches: DataFrame,
    team_rows: DataFrame,
    naming: SideNaming,
    keep_unpaired: bool = True,
    store: SideStore = SideStore(),
) -> DataFrame:
    """Join the home team's row, then the away team's row, to each match on year, round and team.

    `team_rows` must have at most one row per year, round, team and side.
    A match is returned only if both rows exist. With `keep_unpaired`, each join acts as a right join, so
    every away row is preserved, with null match columns if it is unmatched.

    `team_rows` is staged in `store`, so it is computed once and each side's values are read once.
    Unmatched rows are identified from the join keys alone and appended to the matches as placeholders. This
    keeps the matches on the left of both joins, where skewed keys can be split.
    """
    team_rows = store.stage(team_rows.filter(F.col(SIDE).isin(SIDE_LABELS)))
    home, away = (
        select_side(team_rows, side, naming, store.own_columns).withColumnRenamed(
            SIDE, suffixed(SIDE, side)
        )
        for side in SIDES
    )
    if not keep_unpaired:
        return store.join(
            store.join(matches, home, HOME, _HOME_KEYS, "inner"),
            away,
            AWAY,
            _AWAY_KEYS,
            "inner",
        )

    home_join_flag = {"_wants_home": F.lit(True)}
    match_keys = (
        matches.select(*_HOME_KEYS, AWAY.team)
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    joined_keys = join_on(
        store.each_once(home).select(*_HOME_KEYS).withColumns(home_join_flag),
        match_keys,
        _HOME_KEYS,
        "left",
    )
    joined_keys = join_on(
        store.each_once(away).select(*_AWAY_KEYS), joined_keys, _AWAY_KEYS, "left"
    )
    placeholders = stage(joined_keys.filter("_listed IS NULL").drop("_listed"))

    df = union_by_name([matches.withColumns(home_join_flag), placeholders])
    df = store.join(
        df,
        home.withColumns(home_join_flag),
        HOME,
        [*_HOME_KEYS, *home_join_flag],
        "left",
    )
    df = df.filter(f"_wants_home IS NULL OR {suffixed(SIDE, HOME)} IS NOT NULL").drop(
        *home_join_flag
    )
    return store.join(df, away, AWAY, _AWAY_KEYS, "inner")
