"""Build the cleaned player table with keys, metrics, full player names and canonical team names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.text import full_name
from formline.operators.columns import drop_columns, rename_columns
from formline.operators.lookups import canonical_names
from formline.sources.schemas import UNUSED_PLAYER_FIELDS

# Use club names as keys because team display names change in themed rounds.
KEY_NAMES = {
    "round_roundNumber": "round",
    "home_team_club_name": "hteam",
    "away_team_club_name": "ateam",
}

# Identifiers, feed metadata and duplicate player fields, in feed order.
REDUNDANT_FIELDS = [
    "providerId",
    "utcStartTime",
    "status",
    "compSeason_shortName",
    "round_name",
    "home_team_name",
    "away_team_name",
    "teamId",
    "player_playerId",
    "player_givenName",
    "player_surname",
    "player_captain",
    "player_jumperNumber",
    "player_playerJumperNumber",
    "player_photoURL",
    "player_player_player_playerId",
    "player_player_player_playerJumperNumber",
]

NAME_PARTS = ["player_player_player_givenName", "player_player_player_surname"]


def clean_player_stats(players: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean the flattened player feed, preserving all rows and resolving aliases in every retained string column."""
    return (
        players.transform(drop_columns, REDUNDANT_FIELDS + UNUSED_PLAYER_FIELDS)
        .transform(rename_columns, KEY_NAMES)
        .transform(canonical_names, aliases)
        .withColumn("full_name", full_name(*map(F.col, NAME_PARTS)))
        .drop(*NAME_PARTS)
    )
