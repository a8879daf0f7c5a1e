"""Common table expressions (CTEs) shared by the SQL versions of the queries.

The SQL uses long format (one row per metric) while the Spark code uses wide format (one column
per metric), so the two implementations share little beyond the list of metrics.
"""

from formline.metrics import FULL_PROFILE, METRICS
from formline.operators.aggregate import MEAN
from formline.operators.reshape import flat_schema
from formline.sources.schemas import DOUBLE, PLAYER_STATS


def format_sql_list(template: str, names: list[str]) -> str:
    """Format `template` for each name and join with commas. Supports `{name}` and the 1-based index `{slot}`."""
    return ", ".join(
        template.format(name=name, slot=index)
        for index, name in enumerate(names, start=1)
    )


def null_safe_join_condition(left: str, right: str, *keys: str) -> str:
    """Build a null-safe equality condition on the given join keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def _leaf_field_sql(name: str, is_double: bool) -> str:
    path = "p." + name.replace("_", ".")
    return (
        f"if(isnan({path}), NULL, {path}) AS {name}"
        if is_double
        else f"{path} AS {name}"
    )


PLAYER_FIELDS = flat_schema(PLAYER_STATS).names

FLAT_PLAYERS = f"""flat_players AS (
    SELECT {", ".join(_leaf_field_sql(field.name, field.dataType == DOUBLE) for field in flat_schema(PLAYER_STATS))}
    FROM player_stats p)"""

PLAYERS = f"""{FLAT_PLAYERS},
players AS (
    SELECT year, round_roundNumber AS round, team_name, coalesce(canonical_name, team_name) AS team, teamStatus,
           providerId, player_playerId AS player_id, ratingPoints,
           [{", ".join(measure.source for measure in FULL_PROFILE)}] AS metrics
    FROM flat_players LEFT JOIN team_aliases ON alias_name = team_name),
side_players AS (SELECT * FROM players WHERE teamStatus IN ('home', 'away'))"""

PLAYER_CELLS = f"""{PLAYERS},
catalogue(slot, metric, is_rate) AS (
    VALUES {", ".join(f"({index}, '{m.name}', {m.how == MEAN})" for index, m in enumerate(FULL_PROFILE, start=1))}),
player_cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (metrics), unnest(generate_series(1, {len(METRICS)})) AS slot, unnest(metrics) AS value
        FROM players)
    JOIN catalogue USING (slot))"""


def team_cells_cte(team_column: str) -> str:
    """Build CTEs for each metric's sum, mean and default aggregate by year, round, side and `team_column`."""
    return f"""{PLAYER_CELLS},
team_cells AS (
    SELECT *, CASE WHEN is_rate THEN mean ELSE total END AS value,
           CASE WHEN slot BETWEEN 2 AND 5 THEN total ELSE mean END AS hybrid
    FROM (
        SELECT year, round, {team_column} AS team, teamStatus, slot, metric, is_rate, count(*) AS player_rows,
               CASE WHEN count(value) = count(*) THEN sum(value) END AS total,
               CASE WHEN count(value) = count(*) THEN avg(value) END AS mean,
               CASE WHEN is_rate THEN avg(value) ELSE sum(value) END AS lenient
        FROM player_cells WHERE teamStatus IN ('home', 'away') GROUP BY 1, 2, 3, 4, 5, 6, 7))"""


TEAM_CELLS = team_cells_cte("team")

TEAM_STATS = f"""{TEAM_CELLS},
team_stats AS (
    SELECT year, round, team, teamStatus, max(player_rows) AS player_rows, list(value ORDER BY slot) AS metrics,
           list(mean ORDER BY slot) AS means, list(hybrid ORDER BY slot) AS hybrid
    FROM team_cells GROUP BY ALL)"""

SEASON_ORDER = (
    "PARTITION BY year, team, slot ORDER BY round NULLS LAST, teamStatus DESC"
)

FORM_FROM_CELLS = f"""previous_cells AS (
    SELECT *, coalesce(lag(value) OVER ({SEASON_ORDER}), 0) AS previous FROM team_cells),
form AS (
    SELECT year, round, team, teamStatus, list(previous ORDER BY slot) AS metrics,
           list(running ORDER BY slot) AS cum_metrics
    FROM (SELECT *, avg(previous) OVER ({SEASON_ORDER} ROWS UNBOUNDED PRECEDING) AS running FROM previous_cells)
    GROUP BY ALL)"""

FORM = f"{TEAM_CELLS},\n{FORM_FROM_CELLS}"


def dated_cte(table: str) -> str:
    """Build a CTE that adds each match's date, time and outcome to a fixture table.

    Parsing is strict: date and time are null unless the start time round-trips to its original string.
    """
    return f"""dated AS (
    SELECT * EXCLUDE (start, day),
           CASE WHEN strftime(start, '%Y-%m-%d %H:%M:%S') = f.localtime OR strftime(day, '%Y-%m-%d') = f.localtime
                THEN coalesce(start, day)::DATE END AS date,
           CASE WHEN strftime(start, '%Y-%m-%d %H:%M:%S') = f.localtime THEN strftime(start, '%H:%M:%S') END AS time,
           hscore - ascore AS hdiff, (hscore > ascore)::INT AS home_win, (hscore < ascore)::INT AS away_win
    FROM (
        SELECT *, try_strptime(t.localtime, '%Y-%m-%d %H:%M:%S') AS start, try_strptime(t.localtime, '%Y-%m-%d') AS day
        FROM {table} t) f)"""


DATED = dated_cte("fixtures")

MATCHES_FROM_DATED = """matches AS (
    SELECT year, round, date, time, region, venue, hteam, ateam, hscore, ascore, hdiff, is_grand_final, is_final,
           home_win, away_win, id
    FROM dated
    LEFT JOIN (SELECT venue, arg_min(region, rule_id) AS region FROM venue_regions GROUP BY venue) USING (venue))"""

MATCHES = f"{DATED},\n{MATCHES_FROM_DATED}"

SIDES_FROM_DATED = """sides AS (
    SELECT *, 'home' AS teamStatus, hteam AS team, ateam AS opponent, hgoals AS goals, hscore AS scored,
           ascore AS conceded, home_win AS win FROM dated
    UNION ALL
    SELECT *, 'away', ateam, hteam, agoals, ascore, hscore, away_win FROM dated)"""

SIDES = f"{DATED},\n{SIDES_FROM_DATED}"


def join_both_sides_sql(team_table: str, home_columns: str, away_columns: str) -> str:
    """Build SQL that right-joins `matches` to the home rows (`h`) and then the away rows (`a`) of `team_table`."""
    return f"""
    SELECT m.* REPLACE (a.year AS year, a.round AS round, a.team AS ateam), a.teamStatus AS teamStatus_y, {away_columns}
    FROM (
        SELECT m.* REPLACE (h.year AS year, h.round AS round, h.team AS hteam), h.teamStatus AS teamStatus_x,
               {home_columns}
        FROM matches m RIGHT JOIN (SELECT * FROM {team_table} WHERE teamStatus = 'home') h
          ON {null_safe_join_condition("m", "h", "year", "round")} AND m.hteam IS NOT DISTINCT FROM h.team) m
    RIGHT JOIN (SELECT * FROM {team_table} WHERE teamStatus = 'away') a
      ON {null_safe_join_condition("m", "a", "year", "round")} AND m.ateam IS NOT DISTINCT FROM a.team"""


_HOME_FORM = "h.metrics AS metrics_x, h.cum_metrics AS cum_metrics_x"
_AWAY_FORM = "a.metrics AS metrics_y, a.cum_metrics AS cum_metrics_y"

FEATURES_FROM_DATED = f"{MATCHES_FROM_DATED},\n{FORM},\nfeatures AS ({join_both_sides_sql('form', _HOME_FORM, _AWAY_FORM)})"

FEATURES = f"{DATED},\n{FEATURES_FROM_DATED}"

IS_LATEST = "row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, update_id DESC NULLS LAST) = 1"

LATEST_UPDATES = (
    f"newest_updates AS (SELECT * FROM fixture_updates QUALIFY {IS_LATEST})"
)

MERGED_FIXTURES = f"""merged_fixtures AS (
    SELECT * EXCLUDE (update_id, received)
    FROM (SELECT * FROM fixtures UNION ALL BY NAME SELECT * FROM fixture_updates) QUALIFY {IS_LATEST})"""
