"""Per-player summaries of a history: played champions, roles, play-style profile.

History rows come keyed by player. ``by_player`` hash-partitions them on the
player key once; every summary below groups on that key (plus at most one more
column), so all of them reuse that one shuffle and join each other without
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions import FEATURES, normalize_key, python_round
from draftwise.session import shuffle_partitions

PROFILE_STATS = (("kills", "avg_kills"), ("assists", "avg_assists"), ("vision", "avg_vision"))


def by_player(history: DataFrame, by: str = "puuid") -> DataFrame:
    """History hash-partitioned on the player key, shared by all summaries.

    The partition count is fixed to ``spark.sql.shuffle.partitions`` rather than
    left to adaptive coalescing: the per-player work downstream (about two
    hundred scored candidates per player) is far larger than these input bytes
    suggest, so coalescing by input size would starve it of parallelism.
    """
    partitions = shuffle_partitions(history.sparkSession)
    return history.repartition(partitions, by)


def played_champions(history: DataFrame, by: str = "puuid") -> DataFrame:
    return history.groupBy(by, "champion").agg(F.count(F.lit(1)).alias("games"))


def role_counts(history: DataFrame, by: str = "puuid") -> DataFrame:
    """Games per (player, role); a NULL role is its own group."""
    return history.groupBy(by, "role").agg(F.count(F.lit(1)).alias("games"))


def favorite_roles(history: DataFrame, by: str = "puuid", k: int = 2) -> DataFrame:
    """Each player's ``k`` most played roles: games desc, then role asc with NULL last."""
    order = Window.partitionBy(by).orderBy(F.col("games").desc(), F.col("role").asc_nulls_last())
    return (
        role_counts(history, by)
        .withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= F.lit(k))
        .select(by, "position", "role", "games")
    )


def champion_key(c, key_mode: str):
    if key_mode == "exact":
        return c
    if key_mode == "normalized":
        return normalize_key(c)
    raise ValueError(f"key_mode must be 'exact' or 'normalized', not {key_mode!r}")


def champion_lookup(champions: DataFrame, key_mode: str = "exact") -> DataFrame:
    """Champion rows with a ``_key`` column to match history or meta names on."""
    return champions.withColumn("_key", champion_key(F.col("champion"), key_mode))


def enrich_history(history: DataFrame, champions: DataFrame, key_mode: str = "exact", by: str = "puuid") -> DataFrame:
    """Each history game with the attributes and tags of every matching champion row."""
    lookup = champion_lookup(champions, key_mode).select(
        "_key", "attack", "defense", "magic", "difficulty", "tags"
    )
    keyed = history.withColumn("_key", champion_key(F.col("champion"), key_mode))
    return keyed.join(lookup, "_key", "left").select(
        by, "match_id", "champion", "attack", "defense", "magic", "difficulty", "tags"
    )


def attribute_sums(champions: DataFrame, key_mode: str = "exact") -> DataFrame:
    """Champion attributes folded to one row per key: row count, sums and counts.

    Folding first keeps the history join one-to-one, while a key matched by
    several champion rows still counts each of them in the means.
    """
    lookup = champion_lookup(champions, key_mode)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in FEATURES:
        aggs += [F.sum(f).alias(f"_s_{f}"), F.count(f).alias(f"_c_{f}")]
    return lookup.groupBy("_key").agg(*aggs)


def _profile_means() -> list[Column]:
    """Means over the games joined to ``attribute_sums``, as if to the champion rows themselves.

    A game whose champion has several rows weighs as many times, also in kills,
    assists and vision; one without a row weighs once, in those alone.
    """
    aggs = []
    for f in FEATURES:
        total, count = F.sum(f"_s_{f}"), F.sum(f"_c_{f}")
        aggs.append(F.when(count > 0, total / count).alias(f))
    weight = F.coalesce("_rows", F.lit(1))
    for src, dst in PROFILE_STATS:
        aggs.append((F.sum(F.col(src) * weight) / F.sum(F.when(F.col(src).isNotNull(), weight))).alias(dst))
    return [*aggs, F.count("_rows").alias("matched_games")]


def player_profiles(history: DataFrame, champions: DataFrame, key_mode: str = "exact", by: str = "puuid") -> DataFrame:
    """Play-style profile per player: attribute means over matched games, stat means over all."""
    sums = attribute_sums(champions, key_mode)
    keyed = history.withColumn("_key", champion_key(F.col("champion"), key_mode))
    joined = keyed.join(sums, "_key", "left")
    *means, matched = _profile_means()
    return joined.groupBy(by).agg(*means, F.count(F.lit(1)).alias("games"), matched)


def format_profile(profiles: DataFrame, by: str = "puuid") -> DataFrame:
    """Profile rounded for display: attributes to 2 decimals, stats to 1."""
    return profiles.select(
        by,
        *[python_round(f, 2).alias(f) for f in FEATURES],
        *[python_round(dst, 1).alias(dst) for _, dst in PROFILE_STATS],
    )


def history_catalog_misses(history: DataFrame, champions: DataFrame) -> DataFrame:
    """History champions with no exact champion-table row, and the rows folding would match."""
    played = history.groupBy("champion").agg(
        F.count(F.lit(1)).alias("games"), F.countDistinct("puuid").alias("players")
    )
    exact = champions.select("champion").distinct()
    misses = played.join(exact, "champion", "left_anti")
    folded = champions.groupBy(normalize_key("champion").alias("_key")).agg(
        F.sort_array(F.collect_set("champion")).alias("repaired_by")
    )
    joined = misses.withColumn("_key", normalize_key("champion")).join(folded, "_key", "left")
    return joined.select(
        "champion",
        "games",
        "players",
        F.coalesce(F.col("repaired_by"), F.array().cast("array<string>")).alias("repaired_by"),
    )


def player_summary(
    history: DataFrame,
    champions: DataFrame | None = None,
    key_mode: str = "exact",
    by: str = "puuid",
    n_roles: int = 2,
) -> DataFrame:
    """Everything the recommender needs per player, in one aggregation over the history.

    Columns: the profile (when ``champions`` is given), ``games``, ``_played``
    (champion set) and ``favorites``, an array of ``struct(position, role,
    games)`` ordered as ``favorite_roles`` orders them (games desc, role asc,
    NULL last). The per-player role list is bounded by the history length, so
    ranking it with array functions replaces a second aggregation and a window.
    """
    if champions is not None:
        sums = attribute_sums(champions, key_mode)
        rows = history.withColumn("_key", champion_key(F.col("champion"), key_mode)).join(sums, "_key", "left")
    else:
        rows = history
    aggs = [F.count(F.lit(1)).alias("games"), F.collect_set("champion").alias("_played")]
    aggs.append(F.collect_list(F.struct(F.col("role").alias("role"))).alias("_roles"))
    if champions is not None:
        aggs += _profile_means()
    summary = rows.groupBy(by).agg(*aggs)
    roles = F.col("_roles")
    distinct = F.array_distinct(F.transform(roles, lambda x: x["role"]))
    counted = F.transform(
        distinct,
        lambda r: F.struct(
            (-F.size(F.filter(roles, lambda x: x["role"].eqNullSafe(r)))).alias("neg_games"),
            r.isNull().alias("is_null"),
            r.alias("role"),
        ),
    )
    ranked = F.slice(F.sort_array(counted), 1, n_roles)
    favorites = F.transform(
        ranked,
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("position"), x["role"].alias("role"), (-x["neg_games"]).cast("long").alias("games")
        ),
    )
    return summary.withColumn("favorites", favorites).drop("_roles")
