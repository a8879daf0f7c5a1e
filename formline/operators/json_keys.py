"""Profile the key paths and value types of a JSON string column at any depth, and detect schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.reshape import union_by_name
from formline.workspace import Scratch

ROOT, MALFORMED = "$", "malformed"

# Maps the first word of a value's variant type to the type name reported in `kind`.
_JSON_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "list",
    "STRING": "text",
    "BIGINT": "whole",
    "DECIMAL": "decimal",
    "DOUBLE": "decimal",
    "BOOLEAN": "flag",
}

_LEVELS_PER_PASS = 4


def profile_keys(df: DataFrame, json_col: str, by: Sequence[str]) -> DataFrame:
    """Count JSON values (`n_values`) per group, `path` and type (`kind`), along with their `parent` path.

    Paths look like `$.periods[].hgoals`, where `$` is the document root. `kind` is object, list, text, whole, decimal,
    flag or null; 65.0 and numbers beyond 64 bits are decimal. A document that is null, is not exactly one JSON value
    or has duplicate keys counts as one `malformed` value at `$`.

    Each scan expands four nesting levels and stages only their paths and types, which are repetitive and compress well.
    Deeper values are staged unexpanded, and only they are processed again. Counts are partially aggregated before
    the single shuffle.
    """
    # Spark's parser ignores content after the first value, so append the document's digest and check it is parsed next.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(',"'), F.sha1(json_col), F.lit('"]'))
    )
    parsed_df = df.select(
        F.struct(*by).alias("owner"),
        F.sha1(json_col).alias("digest"),
        wrapped.alias("listed"),
    )
    is_valid = F.coalesce(
        F.try_variant_get("listed", "$[1]", "string") == F.col("digest"), F.lit(False)
    )
    record = F.when(is_valid, F.variant_get("listed", "$[0]", "variant"))
    root_node = _node_struct(
        F.lit(None).cast("string"), F.lit(ROOT), F.when(~is_valid, MALFORMED), record
    )
    nodes = _infer_json_types(parsed_df.select("owner", F.inline(F.array(root_node))))

    scratch = Scratch(df.sparkSession)
    results = []
    has_more = True
    while has_more:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_nested_values(nodes)
        staged_df, has_more = scratch.stage_counting(
            nodes.withColumn("is_deep", F.isnotnull("unopened")), "is_deep"
        )
        results.append(staged_df.filter("NOT is_deep"))
        nodes = staged_df.filter("is_deep")
    counts_df = (
        union_by_name(results)
        .groupBy("owner", "parent", "path", "kind")
        .agg(F.count("*").alias("n_values"))
    )
    return counts_df.select("owner.*", "parent", "path", "kind", "n_values")


def detect_schema_changes(profile: DataFrame, season_col: str) -> DataFrame:
    """Return the paths whose dominant type differs from the previous season, with `old_kind` and `new_kind`.

    `profile` is the output of `profile_keys` grouped by `season_col` only. The dominant type is the most frequent
    non-null type, with ties broken alphabetically. `old_kind` or `new_kind` is null where the path is absent.
    Two seasons are compared only if both have at least one well-formed document.
    """
    precedence = F.struct(F.col("kind") == "null", -F.col("n_values"), "kind")
    valid_df = profile.filter(F.col("kind") != MALFORMED)
    new_df = valid_df.groupBy(season_col, "path").agg(
        F.min_by("kind", precedence).alias("new_kind")
    )
    old_df = new_df.select(
        F.try_add(season_col, F.lit(1)).alias(season_col),
        "path",
        F.col("new_kind").alias("old_kind"),
    )
    changed_df = old_df.join(new_df, [season_col, "path"], "full").filter(
        "NOT old_kind <=> new_kind"
    )
    return changed_df.join(
        old_df.select(season_col).intersect(new_df.select(season_col)),
        season_col,
        "semi",
    )


def _node_struct(
    parent: Column, path: Column, json_type: Column, unexpanded: Column
) -> Column:
    return F.struct(
        parent.alias("parent"),
        path.alias("path"),
        json_type.alias("kind"),
        unexpanded.alias("unopened"),
    )


def _expand_nested_values(nodes: DataFrame) -> DataFrame:
    """Expand objects and arrays by one level, emitting each node followed by its children."""
    path = F.col("path")
    json_type = F.col("kind")
    unexpanded = F.col("unopened")

    def build_child(path_segment: Column, value: Column) -> Column:
        return _node_struct(
            path, F.concat(path, path_segment), F.lit(None).cast("string"), value
        )

    entries = F.map_entries(unexpanded.cast("map<string, variant>"))
    members = F.transform(
        entries, lambda entry: build_child(F.concat(F.lit("."), entry.key), entry.value)
    )
    items = F.transform(
        unexpanded.cast("array<variant>"), lambda item: build_child(F.lit("[]"), item)
    )
    children = (
        F.when(unexpanded.isNull(), F.array())
        .when(json_type == "object", members)
        .otherwise(items)
    )
    current_node = _node_struct(
        F.col("parent"), path, json_type, F.lit(None).cast("variant")
    )
    return _infer_json_types(
        nodes.select("owner", F.inline(F.concat(F.array(current_node), children)))
    )


def _infer_json_types(nodes: DataFrame) -> DataFrame:
    """Infer `kind` where it is missing, and clear `unopened` for scalars, which need no further expansion."""
    type_map = F.create_map(
        *(F.lit(name) for entry in _JSON_TYPE_NAMES.items() for name in entry)
    )
    inferred_type = F.try_element_at(
        type_map, F.regexp_extract(F.schema_of_variant("unopened"), "^[A-Z]+", 0)
    )
    typed_df = nodes.withColumn(
        "kind", F.coalesce("kind", inferred_type, F.lit("null"))
    )
    return typed_df.withColumn(
        "unopened", F.when(F.col("kind").isin("object", "list"), F.col("unopened"))
    )
