"""Test data builders for feed rows. All teams, players, scores and malformed records are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from formline.metrics import FEED_FIELDS
from formline.sources import schemas

SCHEMAS = {
    "fixtures": schemas.FIXTURES,
    "player_stats": schemas.PLAYER_STATS,
    "match_results": schemas.MATCH_RESULTS,
    "fixture_updates": schemas.FIXTURE_UPDATES,
    "fixture_dumps": schemas.FIXTURE_DUMPS,
    "team_aliases": schemas.TEAM_ALIASES,
    "venue_regions": schemas.VENUE_REGIONS,
}

NOON = datetime(2023, 9, 30, 12)


def fixture(
    match_id,
    round_number=1,
    hteam="Ash",
    ateam="Birch",
    hscore=60,
    ascore=50,
    **overrides,
) -> dict:
    keys = {
        "id": match_id,
        "year": 2023,
        "round": round_number,
        "hteam": hteam,
        "ateam": ateam,
    }
    return {**keys, "hscore": hscore, "ascore": ascore, **overrides}


def update(update_id, match_id, hours=0, **overrides) -> dict:
    """Build a fixture update row with an `updated` timestamp `hours` after `NOON`."""
    updated_at = None if hours is None else NOON + timedelta(hours=hours)
    return {
        "update_id": update_id,
        "updated": updated_at,
        "received": NOON,
        **fixture(match_id, **overrides),
    }


def player(round_number, team, side, **flat_fields) -> dict:
    """Build a nested player row from flattened, underscore-separated field names."""
    keys = {
        "providerId": "M",
        "year": 2023,
        "round_roundNumber": round_number,
        "team_name": team,
        "teamStatus": side,
    }
    row = {}
    for name, value in {**keys, **flat_fields}.items():
        *parents, leaf = name.split("_")
        struct = row
        for parent in parents:
            struct = struct.setdefault(parent, {})
        struct[leaf] = value
    return row


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_feed_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_feeds(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each given table in a feed folder."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
        )
    return str(folder)


def generate_edge_case_league(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small league dataset with frequent missing values, duplicates and conflicting records."""
    rng = random.Random(seed)
    teams = ["Quillmere", "Ash", "ash", "Île Birch", "Ｃedar", "𝒟une", "NA", ""]
    # Includes a chained alias, one that collides with a home/away label and one that collides with a player name.
    aliases = {
        "Ash Owls": "Ash",
        "Old Ash": "Ash Owls",
        "Quills": "Quillmere",
        "Home": "home",
        "Robin": "Île Birch",
    }
    venues = [
        "Oval",
        "oval",
        " Oval ",
        "Park",
        "",
        "NA",
        'The "Big", One\nWest',
        "Back\\slash\r\nLane",
    ]
    time_templates = [
        "{}-10-01 02:30:00",
        "{}-04-02",
        "{}-02-30 10:00:00",
        "{}-04-02 24:00:00",
        "{}-4-2",
        "{}-04-02\n",
        "TBC",
    ]
    years = [1899, 2021, 2022, 2023, 2023, 2025]

    def maybe_null(value, keep_probability=0.9):
        return value if rng.random() < keep_probability else None

    def random_fixture(match_id: int) -> dict:
        year = rng.choice(years)
        is_played = rng.random() < 0.8
        time_template = (
            rng.choice(time_templates)
            if rng.random() < 0.3
            else f"{{}}-05-0{rng.randint(1, 4)} 19:20:00"
        )
        row = {"id": match_id, "year": year, "round": maybe_null(rng.randint(1, 4))}
        for side in "ha":
            goals = rng.randint(0, 3)
            behinds = rng.randint(0, 1)
            row[f"{side}team"] = maybe_null(rng.choice(teams))
            row[f"{side}goals"], row[f"{side}behinds"] = maybe_null(goals), maybe_null(
                behinds
            )
            row[f"{side}score"] = (
                maybe_null(6 * goals + behinds - (rng.random() < 0.1))
                if is_played
                else None
            )
        return row | {
            "localtime": maybe_null(time_template.format(year)),
            "venue": maybe_null(rng.choice(venues)),
            "is_final": maybe_null(int(rng.random() < 0.1)),
            "competition": maybe_null(rng.choice(["North", "South"])),
            "complete": rng.choice([100, 100, 100, 50, None]),
            "updated": maybe_null(
                NOON + timedelta(hours=rng.choice([0, 14.5, 15, 2300])), 0.8
            ),
        }

    def random_player_stats(
        year: int, round_number: int | None, team: str | None, side: str | None
    ) -> list[dict]:
        clubs = {
            f"{label}_team_club_name": maybe_null(rng.choice([*teams, *aliases]))
            for label in ("home", "away")
        }
        rows = []
        for _ in range(rng.randint(1, 3)):
            stats = {
                name: rng.choice([None, math.nan] + [rng.randint(0, 90) / 4] * 30)
                for name in FEED_FIELDS
            }
            player_fields = {
                "player_playerId": maybe_null(f"P{rng.randint(1, 150)}"),
                "player_player_player_givenName": maybe_null(
                    rng.choice(["Robin", "Sam"])
                ),
                "player_player_player_surname": maybe_null('O"Neil'),
            }
            provider_id = f"M{year}-{round_number}-{rng.randint(1, 3)}"
            row = player(
                round_number,
                team,
                side,
                year=year,
                providerId=provider_id,
                **clubs,
                **player_fields,
                **stats,
            )
            rows += [
                row | {"extendedStats": maybe_null(row["extendedStats"])}
            ] * rng.choice([1, 1, 1, 2])
        return rows

    def random_match_result(match_id: int) -> dict:
        weather = {
            "kind": maybe_null("rain"),
            "tempInCelsius": rng.choice([None, math.nan, 18.5]),
            "description": "",
        }
        periods = rng.choice([None, [], [{"periodNumber": 2}, {"periodNumber": 1}]])
        venue = maybe_null({"name": "Oval", "state": maybe_null("East")})
        return {
            "id": match_id,
            "year": 2023,
            "venue": venue,
            "weather": maybe_null(weather),
            "periods": periods,
        }

    def random_dump_line(line_id: int) -> dict:
        record = random_fixture(rng.randint(1, 40)) | {
            "updated": {"note": [1]},
            "tz": rng.choice(["+10:00", 10]),
        }
        season = record["year"] = rng.choice([1898, 1899, 2000, 2025, 2026])
        for name in rng.sample(["id", "year", "round", "hscore"], 2):
            number = record[name] or 0
            record[name] = rng.choice(
                [float(number), str(number)] * 4
                + ["NA", 61.5, False, None, 2**40, [number]]
            )
        body = json.dumps(record)
        malformed = [
            body[:-9],
            body + " x",
            body + body,
            f"[{body}]",
            body.replace('"', "'"),
            "",
            "null",
            "<p>",
            None,
        ]
        return {
            "line_id": line_id,
            "season": season,
            "body": rng.choice(malformed + [body] * 30),
        }

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 4)
        return rng.sample(rows, len(rows))

    team_round_keys = [
        (year, round_number, team, side)
        for year in (2021, 2022, 2023, 2025)
        for round_number in (1, 2, 3, 4, None)
        for team in (*teams, *aliases, "Stranger", None)
        for side, probability in (
            ("home", 0.6),
            ("away", 0.6),
            ("Home", 0.05),
            (None, 0.05),
        )
        if rng.random() < probability
    ]
    updates = [
        {
            "update_id": n,
            **random_fixture(rng.randint(200, 290)),
            "received": NOON + timedelta(hours=n / 7),
        }
        for n in range(150)
    ]
    region_rules = [
        (3, "Oval", "WEST"),
        (1, "Oval", "EAST"),
        (2, "Park", "WEST"),
        (4, "", "NA"),
    ]
    return {
        "fixtures": [random_fixture(match_id) for match_id in range(260)],
        "player_stats": shuffle_with_duplicates(
            [row for keys in team_round_keys for row in random_player_stats(*keys)]
        ),
        "match_results": shuffle_with_duplicates(
            [random_match_result(match_id) for match_id in range(0, 300, 3)]
        ),
        "fixture_updates": shuffle_with_duplicates(updates),
        "fixture_dumps": [random_dump_line(line_id) for line_id in range(300)],
        "team_aliases": [
            {"alias_name": alias, "canonical_name": name}
            for alias, name in aliases.items()
        ],
        "venue_regions": [
            dict(zip(schemas.VENUE_REGIONS.names, rule)) for rule in region_rules
        ],
    }
