"""Content-based recommendation for every player at once.

Per player: favourite roles, played champions and a play-style profile (all
keyed by player, see ``draftwise.operators.profile``). Candidates are the meta
rows of a favourite role whose champion the player has not played; each is scored
against the player's profile and the best ``k`` are kept per player.

The meta table is small (champions x roles) and joins on ``role``, which has only
a handful of values: a shuffle on it would send every player of a role to one
task. The meta side is therefore broadcast when its size is checked, and
otherwise replicated over salt buckets so the player side spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftwise.functions import (
    DEFAULT_WEIGHTS,
    FEATURES,
    difficulty_fit,
    distance,
    hybrid_score,
    popularity,
    python_round,
    similarity,
    split_tags,
)
from draftwise.operators.profile import (
    champion_key,
    champion_lookup,
    player_summary,
)
from draftwise.session import shuffle_partitions


def join_on_role(players: DataFrame, meta: DataFrame, broadcast_meta: bool, salt_buckets: int = 64) -> DataFrame:
    """Equi-join player rows to meta rows on ``role`` without a hot reducer."""
    if broadcast_meta:
        return players.join(F.broadcast(meta), "role")
    salted_players = players.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in players.columns]), F.lit(salt_buckets))
    )
    salted_meta = meta.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_players.join(salted_meta, ["role", "_salt"]).drop("_salt")


def role_candidates(
    history: DataFrame,
    meta: DataFrame,
    by: str = "puuid",
    n_roles: int = 2,
    broadcast_meta: bool = True,
) -> DataFrame:
    """Meta rows in each player's favourite roles whose champion the player never played.

    A NULL favourite role matches nothing. The played set is at most the history
    length per player, so it is kept as an array beside the player row instead of
    an anti join that would re-shuffle on (player, champion).
    """
    summary = player_summary(history, None, by=by, n_roles=n_roles)
    players = _player_roles(summary, by)
    cands = join_on_role(players, meta.select("champion", "role", "win_rate", "games"), broadcast_meta)
    return cands.where(~F.array_contains(F.col("_played"), F.col("champion"))).select(
        by, "champion", "role", "win_rate", "games"
    )


def _player_roles(summary: DataFrame, by: str, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (player, non-NULL favourite role), spread over a fixed number of tasks.

    The rows are few but each expands into all meta rows of its role, so they
    are hash-spread on (player, role) instead of left to size-based coalescing.
    """
    partitions = shuffle_partitions(summary.sparkSession)
    rows = summary.select(by, "_played", *extra, F.explode("favorites").alias("f")).where(F.col("f.role").isNotNull())
    return rows.select(by, F.col("f.role").alias("role"), "_played", *extra).repartition(partitions, by, "role")


def candidate_scores(
    history: DataFrame,
    meta: DataFrame,
    champions: DataFrame,
    key_mode: str = "exact",
    by: str = "puuid",
    n_roles: int = 2,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    broadcast_meta: bool = True,
) -> DataFrame:
    """Score every candidate with similarity, popularity, difficulty fit and the hybrid score.

    Candidates match champion rows by ``key_mode`` (unmatched ones drop out, a
    key matched by several rows gives several rows); players without a profile
    drop out. ``tags`` and ``difficulty`` of the matched row are kept for display.

    Everything per player (favourite roles, played set, profile) is joined while
    there is one row per player and role; only then is each row expanded into
    its candidates, so the large candidate side is never sorted for a join.
    """
    summary = player_summary(history, champions, key_mode, by, n_roles)
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    profiled = summary.where(complete).select(
        by, "_played", "favorites", *[F.col(f).alias(f"_p_{f}") for f in FEATURES]
    )
    players = _player_roles(profiled, by, [f"_p_{f}" for f in FEATURES])
    cands = join_on_role(players, meta.select("champion", "role", "win_rate", "games"), broadcast_meta)
    cands = cands.where(~F.array_contains(F.col("_played"), F.col("champion"))).drop("_played")
    lookup = champion_lookup(champions, key_mode).select("_key", *FEATURES, "tags")
    scored = cands.withColumn("_key", champion_key(F.col("champion"), key_mode)).join(lookup, "_key")
    dist = distance(list(FEATURES), [f"_p_{f}" for f in FEATURES])
    return (
        scored.withColumn("dist", dist)
        .withColumn("similarity", similarity("dist"))
        .withColumn("popularity", popularity("games"))
        .withColumn("difficulty_fit", difficulty_fit("difficulty", "_p_difficulty"))
        .withColumn(
            "score", hybrid_score("similarity", "win_rate", "popularity", "difficulty_fit", weights)
        )
        .select(
            by,
            "champion",
            "role",
            "win_rate",
            "games",
            "dist",
            "similarity",
            "popularity",
            "difficulty_fit",
            "score",
            "tags",
            "difficulty",
        )
    )


def top_recommendations(scored: DataFrame, by: str = "puuid", k: int = 3, distinct: bool = False) -> DataFrame:
    """The ``k`` best rows per player: score desc, then champion, then role.

    NULL scores are dropped first. With ``distinct`` each champion keeps only its
    best role (score desc, role asc) before ranking.
    """
    rows = scored.where(F.col("score").isNotNull())
    if distinct:
        best = Window.partitionBy(by, "champion").orderBy(F.col("score").desc(), F.col("role").asc())
        rows = rows.withColumn("_best", F.row_number().over(best)).where(F.col("_best") == 1).drop("_best")
    order = Window.partitionBy(by).orderBy(
        F.col("score").desc(), F.col("champion").asc(), F.col("role").asc()
    )
    return rows.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.lit(k))


def recommend(
    history: DataFrame,
    meta: DataFrame,
    champions: DataFrame,
    key_mode: str = "exact",
    by: str = "puuid",
    k: int = 3,
    n_roles: int = 2,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    distinct: bool = False,
    broadcast_meta: bool = True,
) -> DataFrame:
    """Top ``k`` unplayed (champion, role) rows per player, with tags and difficulty."""
    scored = candidate_scores(history, meta, champions, key_mode, by, n_roles, weights, broadcast_meta)
    top = top_recommendations(scored, by, k, distinct)
    return top.select(by, "rank", "champion", "role", "win_rate", "games", "score", "tags", "difficulty")


def format_recommendations(top: DataFrame, asset_index: DataFrame | None = None, by: str = "puuid") -> DataFrame:
    """Display form: win rate to 3 decimals, score to 4, image links looked up by champion."""
    out = top.select(
        by,
        "rank",
        "champion",
        "role",
        python_round("win_rate", 3).alias("win_rate"),
        "games",
        python_round("score", 4).alias("score"),
        "tags",
        "difficulty",
    )
    if asset_index is None:
        return out.withColumn("icon", F.lit(None).cast("string")).withColumn(
            "splash", F.lit(None).cast("string")
        )
    assets = asset_index.select(F.col("lookup_key").alias("champion"), "icon", "splash")
    return out.join(assets, "champion", "left").select(*out.columns, "icon", "splash")


def recommendation_tag_lists(formatted: DataFrame, by: str = "puuid") -> DataFrame:
    """Each recommendation's tag text as a clean list."""
    return formatted.select(by, "rank", split_tags("tags").alias("tag_list"))
