"""The meta table: win rate and game count per (champion, role), and variants.

All of these are plain grouped aggregates over participant entries. Spark
combines them map-side before the shuffle, so a champion that takes a tenth of
all picks costs one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions import kda_ratio, win_flag
from draftwise.operators.participants import (
    explode_participants,
    newest_deliveries,
    participant_entries,
)

META_FIELDS = ["championName", "individualPosition", "win"]


def meta_rows(records: DataFrame, game_version: bool = False) -> DataFrame:
    """Entries reduced to the meta inputs: champion, role (individual position), win."""
    entries = participant_entries(records, META_FIELDS, keep=(), game_version=game_version)
    return entries.withColumnRenamed("individual_position", "role")


def _meta_aggs() -> list[Column]:
    return [
        F.avg(win_flag("win")).alias("win_rate"),
        F.count("champion").alias("games"),
    ]


def champion_role_stats(rows: DataFrame, keys: tuple[str, ...] = ("champion", "role")) -> DataFrame:
    """Per group: ``win_rate`` (NULL win is a loss) and ``games`` (non-NULL champion)."""
    return rows.groupBy(*keys).agg(*_meta_aggs())


def filter_support(stats: DataFrame, min_games: int = 100) -> DataFrame:
    """Keep groups with strictly more than ``min_games`` games."""
    return stats.where(F.col("games") > F.lit(min_games))


def build_meta(records: DataFrame, min_games: int = 100) -> DataFrame:
    """Meta table over every entry of every delivery, re-deliveries included."""
    return filter_support(champion_role_stats(meta_rows(records)), min_games)


def patch_of(game_version: Column | str) -> Column:
    """First two dot-separated parts of a game version; NULL with fewer than two."""
    v = F.col(game_version) if isinstance(game_version, str) else game_version
    parts = F.split(v, r"\.", -1)
    return F.when(F.size(parts) >= 2, F.concat_ws(".", F.get(parts, 0), F.get(parts, 1)))


def meta_by_patch(records: DataFrame, min_games: int = 100) -> DataFrame:
    """Meta table per (patch, champion, role)."""
    rows = meta_rows(records, game_version=True).withColumn("patch", patch_of("game_version"))
    stats = champion_role_stats(rows, ("patch", "champion", "role"))
    return filter_support(stats, min_games)


def meta_distinct_matches(records: DataFrame, min_games: int = 100) -> DataFrame:
    """Meta table over each match once, from its newest usable delivery."""
    newest = newest_deliveries(records, META_FIELDS)
    rows = explode_participants(newest, META_FIELDS, keep=()).withColumnRenamed(
        "individual_position", "role"
    )
    return filter_support(champion_role_stats(rows), min_games)


def champion_role_kda(records: DataFrame) -> DataFrame:
    """Entries and mean kills, deaths, assists per (champion, role), every group kept."""
    rows = participant_entries(
        records, ["championName", "individualPosition", "kills", "deaths", "assists"], keep=()
    )
    return rows.groupBy(F.col("champion"), F.col("individual_position").alias("role")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("kills").alias("avg_kills"),
        F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"),
    )


def pick_share_by_role(records: DataFrame) -> DataFrame:
    """Each champion's share of its role's entries, and its rank in the role."""
    rows = meta_rows(records).where(F.col("champion").isNotNull())
    counts = rows.groupBy("role", "champion").agg(F.count(F.lit(1)).alias("games"))
    by_role = Window.partitionBy("role")
    ranked = Window.partitionBy("role").orderBy(F.col("games").desc(), F.col("champion").asc())
    return counts.select(
        "role",
        "champion",
        "games",
        (F.col("games") / F.sum("games").over(by_role)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def stat_rows(records: DataFrame) -> DataFrame:
    """Entries with champion, role, unrounded KDA, damage dealt and gold."""
    rows = participant_entries(
        records,
        [
            "championName",
            "individualPosition",
            "kills",
            "deaths",
            "assists",
            "totalDamageDealtToChampions",
            "goldEarned",
        ],
        keep=(),
    )
    return rows.select(
        "champion",
        F.col("individual_position").alias("role"),
        kda_ratio("kills", "deaths", "assists").alias("kda"),
        F.col("damage_dealt").alias("damage"),
        "gold",
    )


def patch_order(patches: DataFrame) -> DataFrame:
    """Each patch with the previous patch in numeric order (26.9 before 26.10).

    Patches whose parts are not numbers are left out. The list has one row per
    patch, a handful per season, so ordering it in one window is cheap.
    """
    parts = F.split("patch", r"\.", -1)
    major, minor = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    numbered = patches.select("patch").distinct().select("patch", major.alias("_major"), minor.alias("_minor"))
    numbered = numbered.where(F.col("_major").isNotNull() & F.col("_minor").isNotNull())
    order = Window.orderBy("_major", "_minor")
    return numbered.select("patch", F.lag("patch").over(order).alias("previous_patch"))


def patch_stats(records: DataFrame) -> DataFrame:
    """Games and win rate per (patch, champion, role), no threshold."""
    rows = meta_rows(records, game_version=True).withColumn("patch", patch_of("game_version"))
    return champion_role_stats(rows, ("patch", "champion", "role"))


def meta_shift(stats: DataFrame, min_games: int = 100) -> DataFrame:
    """Change of win rate and pick share per (champion, role) from one patch to the next.

    ``stats`` comes from ``patch_stats``. It is read several times, so store it first.
    Per (patch, champion, role): games, win rate and pick share (games over the
    role's games in the patch, named champions only). A row is output for each
    patch whose previous patch (in numeric order) also has the group, both with
    more than ``min_games`` games.
    """
    role_games = stats.groupBy("patch", "role").agg(F.sum("games").alias("_role_games"))
    shares = (
        stats.join(role_games, ["patch", "role"])
        .withColumn("pick_share", F.when(F.col("_role_games") > 0, F.col("games") / F.col("_role_games")))
        .drop("_role_games")
    )
    kept = filter_support(shares, min_games)
    order = F.broadcast(patch_order(kept.select("patch")))
    current = kept.join(order, "patch")
    before = kept.select(
        F.col("patch").alias("previous_patch"),
        "champion",
        "role",
        F.col("win_rate").alias("_prev_win_rate"),
        F.col("pick_share").alias("_prev_share"),
    )
    joined = current.join(before, ["previous_patch", "champion", "role"])
    return joined.select(
        "champion",
        "role",
        "patch",
        "previous_patch",
        "games",
        "win_rate",
        (F.col("win_rate") - F.col("_prev_win_rate")).alias("win_rate_change"),
        "pick_share",
        (F.col("pick_share") - F.col("_prev_share")).alias("pick_share_change"),
    )
