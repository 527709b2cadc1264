"""The champion catalog: feed versions, lanes, the champion table and image assets.

Catalog inputs are small and fixed (one feed row per champion and version, one
lane-list row per listed name), so joins among them are broadcast; the only
catalog operator that touches match data folds names map-side before its
single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions import icon_url, join_tags, normalize_key, splash_url

# Lane given to a champion that no lane list holds ("others").
DEFAULT_LANE = "Outros"
# Version the image assets are pinned to.
ASSET_VERSION = "26.10.1"


def select_version(feed: DataFrame, pin: str | None = None, position: int = 0) -> DataFrame:
    """Feed rows of the pinned version, else of the version at ``position`` in the version list.

    Version strings are never ordered: '26.9' sorts after '26.16' as text.
    """
    if pin is not None:
        return feed.where(F.col("version") == F.lit(pin))
    return feed.where(F.col("version_pos") == F.lit(position))


def current_catalog(feed: DataFrame, pin: str | None = None) -> DataFrame:
    """Rows of the current (or pinned) version with the info fields flattened."""
    return catalog_rows(select_version(feed, pin))


def catalog_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "version",
        "entry_pos",
        "entry_key",
        "id",
        "name",
        "tags",
        F.col("info.attack").alias("attack"),
        F.col("info.defense").alias("defense"),
        F.col("info.magic").alias("magic"),
        F.col("info.difficulty").alias("difficulty"),
    )


def first_lanes(lanes: DataFrame) -> DataFrame:
    """Per listed name, the lane of the earliest list holding it (smallest priority)."""
    return lanes.groupBy("champion").agg(
        F.min_by("lane", F.struct("priority", "list_pos")).alias("lane")
    )


def assign_lane(catalog: DataFrame, lanes: DataFrame, default: str = DEFAULT_LANE) -> DataFrame:
    """Each catalog row's display name with the lane of the first list holding it exactly."""
    first = F.broadcast(first_lanes(lanes).withColumnRenamed("champion", "_listed"))
    joined = catalog.join(first, catalog["name"] == first["_listed"], "left")
    rest = [c for c in catalog.columns if c not in ("name", "lane")]
    return joined.select(
        F.col("name").alias("champion"), F.coalesce(F.col("lane"), F.lit(default)).alias("lane"), *rest
    )


def build_catalog(feed: DataFrame, lanes: DataFrame, pin: str | None = None, default: str = DEFAULT_LANE) -> DataFrame:
    """The champion table: display name, lane, comma-joined tags and the four attributes."""
    laned = assign_lane(current_catalog(feed, pin), lanes, default)
    return laned.select(
        "champion",
        "lane",
        join_tags("tags").alias("tags"),
        "difficulty",
        "attack",
        "defense",
        "magic",
    )


def catalog_coverage(catalog: DataFrame, default: str = DEFAULT_LANE) -> DataFrame:
    """Number of champions and of those that fell to the default lane."""
    return catalog.agg(
        F.count(F.lit(1)).alias("champions"),
        F.count_if(F.col("lane") == F.lit(default)).alias("default_lane"),
    )


def build_assets(feed: DataFrame, base: str, version: str = ASSET_VERSION) -> DataFrame:
    """Image links of every entry of ``version``, with the entry position kept."""
    rows = select_version(feed, pin=version)
    return rows.select(
        "id",
        "name",
        splash_url("id", base).alias("splash"),
        icon_url("id", F.lit(version), base).alias("icon"),
        "entry_pos",
    )


def asset_index(assets: DataFrame) -> DataFrame:
    """Assets keyed by id and by non-empty name; on a key clash the later entry wins."""
    entry = F.struct("id", "name", "splash", "icon")
    by_id = assets.select(F.col("id").alias("lookup_key"), "entry_pos", entry.alias("a"))
    by_name = assets.where(F.coalesce(F.col("name"), F.lit("")) != F.lit("")).select(
        F.col("name").alias("lookup_key"), "entry_pos", entry.alias("a")
    )
    keyed = by_id.unionByName(by_name)
    return (
        keyed.groupBy("lookup_key")
        .agg(F.max_by("a", "entry_pos").alias("a"))
        .select("lookup_key", "a.id", "a.name", "a.splash", "a.icon")
    )


_ATTRS = ("attack", "defense", "magic", "difficulty")


def catalog_version_diff(feed: DataFrame, new: str | None = None, old: str | None = None) -> DataFrame:
    """Champions added, removed or changed (tags or attributes) between two versions, by id."""
    new_rows = catalog_rows(select_version(feed, new, 0))
    old_rows = catalog_rows(select_version(feed, old, 1))
    n = new_rows.select("id", "tags", *_ATTRS).select(
        F.col("id").alias("_nid"), F.col("tags").alias("new_tags"), *[F.col(a).alias(f"new_{a}") for a in _ATTRS]
    )
    o = old_rows.select("id", "tags", *_ATTRS).select(
        F.col("id").alias("_oid"), F.col("tags").alias("old_tags"), *[F.col(a).alias(f"old_{a}") for a in _ATTRS]
    )
    joined = n.join(o, n["_nid"] == o["_oid"], "full_outer")
    differs = ~F.col("old_tags").eqNullSafe(F.col("new_tags"))
    for a in _ATTRS:
        differs = differs | ~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}"))
    change = (
        F.when(F.col("_oid").isNull(), F.lit("added"))
        .when(F.col("_nid").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    cols = []
    for a in _ATTRS:
        cols += [F.col(f"old_{a}"), F.col(f"new_{a}")]
    return joined.select(
        F.coalesce(F.col("_nid"), F.col("_oid")).alias("id"), change.alias("change"), *cols
    ).where(F.col("change").isNotNull())


def lane_list_issues(feed: DataFrame, lanes: DataFrame) -> DataFrame:
    """Names listed more than once, listed names matching no current champion, unlisted champions."""
    current = select_version(feed).select(F.col("name").alias("champion")).distinct()
    listed = lanes.groupBy("champion").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.transform(
            F.sort_array(F.collect_set(F.struct("priority", "lane"))), lambda x: x["lane"]
        ).alias("lanes"),
    )
    listed = listed.withColumn("lanes", F.array_distinct("lanes"))
    repeated = listed.where(F.col("_rows") >= 2).select(F.lit("repeated").alias("issue"), "champion", "lanes")
    unknown = listed.join(F.broadcast(current), "champion", "left_anti").select(
        F.lit("unknown").alias("issue"), "champion", "lanes"
    )
    unlisted = current.join(F.broadcast(listed.select("champion")), "champion", "left_anti").select(
        F.lit("unlisted").alias("issue"), "champion", F.array().cast("array<string>").alias("lanes")
    )
    return repeated.unionByName(unknown).unionByName(unlisted)


def champion_key_collisions(match_names: DataFrame, table: DataFrame) -> DataFrame:
    """Fold keys shared by two or more distinct raw names (or empty), across both sources.

    ``match_names`` holds one ``champion`` column of names seen in match data
    (duplicates allowed); ``table`` is the champion table.
    """
    seen = match_names.where(F.col("champion").isNotNull()).select(
        "champion", F.lit(1).alias("m"), F.lit(0).alias("t")
    )
    listed = table.select("champion", F.lit(0).alias("m"), F.lit(1).alias("t"))
    names = seen.unionByName(listed).groupBy("champion").agg(F.max("m").alias("m"), F.max("t").alias("t"))
    keyed = names.withColumn("key", normalize_key("champion"))
    return (
        keyed.groupBy("key")
        .agg(
            F.sort_array(F.collect_list("champion")).alias("names"),
            F.sum("m").cast("int").alias("in_matches"),
            F.sum("t").cast("int").alias("in_table"),
        )
        .where((F.size("names") >= 2) | (F.col("key") == F.lit("")))
    )
