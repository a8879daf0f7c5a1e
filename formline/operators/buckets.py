"""Team rows bucketed by season and team, so that joins shuffle only the matches.

Form is computed by a window over the same keys, so writing the buckets needs no extra shuffle either. Spark cannot
split a hot key in a bucketed join automatically, so skewed keys are salted: the few rows of a team's season that
many fixtures reference are replicated across several buckets, and those fixtures are distributed over the replicas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions.sql_text import quoted
from formline.operators.sides import SIDE, Side, SideStore, unpivot_sides
from formline.operators.skew import find_skewed_groups
from formline.session import zstd_writes
from formline.workspace import Scratch

_BUCKET_KEYS = ["_year", "_team"]
_SALT_COLUMN = "_copy"


class TeamBuckets(SideStore):
    """A bucketed store for `attach_sides`, salted so that each replica joins about `block_rows` of the `fixtures`."""

    own_columns = (*_BUCKET_KEYS, _SALT_COLUMN)

    def __init__(self, fixtures: DataFrame, block_rows: int = 50_000):
        self._crowds = find_skewed_groups(
            unpivot_sides(fixtures, ["year", "id"]),
            ["year", "team"],
            ["id", SIDE],
            block_rows,
        )

    def stage(self, team_df: DataFrame) -> DataFrame:
        num_buckets = int(team_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.explode(F.sequence(F.lit(0), self._copies("team") - 1))
        salted_df = team_df.repartition(num_buckets, "year", "team").withColumn(
            _SALT_COLUMN, salt
        )
        keyed_df = salted_df.withColumns(
            dict(zip(_BUCKET_KEYS, _bucket_keys("team", F.col(_SALT_COLUMN))))
        )
        with zstd_writes(salted_df.sparkSession):
            # Sort by side so that a join on one side can skip the other side's data pages.
            return Scratch(salted_df.sparkSession).stage_in_buckets(
                keyed_df, num_buckets, _BUCKET_KEYS, SIDE
            )

    def each_once(self, side_df: DataFrame) -> DataFrame:
        return side_df.filter(F.col(_SALT_COLUMN) == 0)

    def join(
        self,
        matches: DataFrame,
        side_df: DataFrame,
        side: Side,
        keys: Sequence[str],
        how: str,
    ) -> DataFrame:
        left_keys = _bucket_keys(
            side.team, F.pmod(F.xxhash64("id"), self._copies(side.team))
        )
        right_keys = {key: f"_right_{key}" for key in keys}
        # Avoid `<=>`, which Spark would treat as an additional join key, reshuffling the bucketed table.
        filters = (
            f"IF({quoted(a)} IS NULL, {b} IS NULL, {quoted(a)} = {b})"
            for a, b in right_keys.items()
        )
        condition = (
            (left_keys[0] == F.col("_year"))
            & (left_keys[1] == F.col("_team"))
            & F.expr(" AND ".join(filters))
        )
        joined_df = matches.join(side_df.withColumnsRenamed(right_keys), condition, how)
        return joined_df.drop(*right_keys.values(), *self.own_columns)

    def _copies(self, team_col: str) -> Column:
        return F.when(
            self._crowds.holds(["year", team_col]),
            max(self._crowds.sizes.values(), default=1),
        ).otherwise(1)


def _bucket_keys(team_col: str, salt: Column) -> list[Column]:
    """Build non-null bucket keys. With salt 0 they equal the year and team, so they hash to the window's partition."""
    return [
        F.expr("coalesce(year, 0)"),
        F.concat_ws("#", team_col, F.when(salt > 0, salt)),
    ]
