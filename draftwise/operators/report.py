"""Recommendation requests: typed ids, account resolution and the nested report.

A request names a player as ``Name#TAG``. Bad requests (malformed ids, unknown
accounts, players without a history or profile) get a status instead of failing
the batch. Everything is joined by key; per-player arrays are bounded (two
favourite roles, ``k`` recommendations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise.functions import (
    FEATURES,
    attribute_band,
    attribute_pct,
    display_tenths,
    dominant_attribute,
    parse_player_id,
    player_title,
    python_round,
    roles_text,
)
from draftwise.operators.profile import PROFILE_STATS


def parse_player_ids(requests: DataFrame) -> DataFrame:
    parsed = parse_player_id("player_id")
    return requests.select(
        "request_id", parsed["name"].alias("name"), parsed["tag"].alias("tag"), parsed["valid"].alias("valid")
    )


def best_accounts(accounts: DataFrame) -> DataFrame:
    """One account per exact (game_name, tag_line): greatest updated_at, then smallest puuid."""
    order = F.struct((-F.unix_micros("updated_at")).alias("o"), F.col("puuid").alias("puuid"))
    return accounts.groupBy("game_name", "tag_line").agg(F.min(order)["puuid"].alias("puuid"))


def resolve_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each request with its parsed id, a status and the resolved puuid (NULL unless ok)."""
    parsed_id = parse_player_id("player_id")
    parsed = requests.select(
        "request_id", "player_id", *[parsed_id[f].alias(f) for f in ("name", "tag", "valid")]
    )
    best = best_accounts(accounts)
    joined = parsed.join(
        best, (parsed["name"] == best["game_name"]) & (parsed["tag"] == best["tag_line"]), "left"
    )
    status = (
        F.when(~F.col("valid"), F.lit("invalid_id"))
        .when(F.col("puuid").isNull(), F.lit("unknown_account"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("request_id", "player_id", "name", "tag", status.alias("status"), "puuid")


def folded(text: Column | str) -> Column:
    """Lower case, without white space and invisible format characters."""
    return F.lower(F.regexp_replace(text, r"[\p{IsWhite_Space}\p{Cf}]+", ""))


def suggest_accounts(resolved: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts that an unknown id means if case, white space and invisible characters are ignored.

    ``resolved`` is the output of ``resolve_accounts``. All fitting accounts are listed.
    """
    key = lambda name, tag: [folded(name).alias("folded_name"), folded(tag).alias("folded_tag")]
    unknown = resolved.where(F.col("status") == F.lit("unknown_account")).select("request_id", *key("name", "tag"))
    known = accounts.select("puuid", F.concat_ws("#", "game_name", "tag_line").alias("suggestion"), *key("game_name", "tag_line"))
    found = unknown.where("folded_name != '' and folded_tag != ''").join(known, ["folded_name", "folded_tag"])
    return found.select("request_id", "puuid", "suggestion")


def profile_labels(reports: DataFrame) -> DataFrame:
    """The heading, roles and one-decimal figures that the page shows for each answered request."""
    answered = reports.where(F.col("status") == F.lit("ok"))
    return answered.select(
        "request_id",
        player_title("name", "tag").alias("title"),
        roles_text("favorite_roles").alias("roles"),
        *[display_tenths(f"profile.{f}").alias(f) for f in ("attack", "defense", "magic")],
        *[F.col(f"profile.{dst}").alias(dst) for _, dst in PROFILE_STATS],
    )


def rounded_profile(profiles: DataFrame, by: str = "puuid") -> DataFrame:
    """The profile struct of a report: attributes to 2 decimals, stats to 1, Python rounding."""
    fields = [python_round(f, 2).alias(f) for f in FEATURES]
    fields += [python_round(dst, 1).alias(dst) for _, dst in PROFILE_STATS]
    return profiles.select(by, F.struct(*fields).alias("profile"))


def player_status(resolved: DataFrame, has_history: DataFrame, has_profile: DataFrame, by: str = "puuid") -> DataFrame:
    """Refine 'ok' requests to 'no_history' or 'no_profile' where they apply."""
    joined = resolved.join(has_history, by, "left").join(has_profile, by, "left")
    status = (
        F.when(F.col("status") != F.lit("ok"), F.col("status"))
        .when(F.col("_history").isNull(), F.lit("no_history"))
        .when(F.col("_profile").isNull(), F.lit("no_profile"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status).drop("_history", "_profile")


def request_status_summary(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("player_id").alias("distinct_ids")
    )


def profile_cards(profiles: DataFrame, favorites: DataFrame, by: str = "puuid") -> DataFrame:
    """Display labels of each player's rounded profile and favourite-roles text.

    ``profiles`` are players with a profile; ``favorites`` is the output of
    ``favorite_roles``.
    """
    rounded = profiles.select(by, *[python_round(f, 2).alias(f) for f in FEATURES])
    roles = favorites.groupBy(by).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "role"))), lambda x: x["role"]).alias("_roles")
    )
    joined = rounded.join(roles, by, "left")
    return joined.select(
        by,
        *[attribute_band(f).alias(f"{f}_band") for f in FEATURES],
        *[attribute_pct(f).alias(f"{f}_pct") for f in FEATURES],
        dominant_attribute([(f, f) for f in ("attack", "defense", "magic")]).alias("dominant"),
        roles_text(F.coalesce(F.col("_roles"), F.array().cast("array<string>"))).alias("roles_text"),
    )


def player_report(
    statuses: DataFrame,
    favorites: DataFrame,
    profiles: DataFrame,
    recommendations: DataFrame,
    by: str = "puuid",
) -> DataFrame:
    """One nested report per request.

    ``statuses``: request_id, name, tag, status, puuid. ``favorites``: output of
    ``favorite_roles``. ``profiles``: unrounded profiles. ``recommendations``:
    formatted top rows. Arrays are ordered by position and rank and are empty
    unless the status is 'ok'; the profile is kept for 'ok' and 'no_profile'.
    """
    roles = favorites.groupBy(by).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "role"))), lambda x: x["role"]).alias("_roles")
    )
    rec_fields = ["rank", "champion", "role", "win_rate", "games", "score", "tags", "difficulty", "icon", "splash"]
    recs = recommendations.groupBy(by).agg(
        F.sort_array(F.collect_list(F.struct(*rec_fields))).alias("_recs")
    )
    prof = rounded_profile(profiles, by)
    joined = statuses.join(roles, by, "left").join(recs, by, "left").join(prof, by, "left")
    ok = F.col("status") == F.lit("ok")
    empty_roles = F.array().cast("array<string>")
    empty_recs = F.array().cast(recs.schema["_recs"].dataType)
    return joined.select(
        "request_id",
        "name",
        "tag",
        "status",
        F.when(ok, F.coalesce(F.col("_roles"), empty_roles)).otherwise(empty_roles).alias("favorite_roles"),
        F.when(F.col("status").isin("ok", "no_profile"), F.col("profile")).alias("profile"),
        F.when(ok, F.coalesce(F.col("_recs"), empty_recs)).otherwise(empty_recs).alias("recommendations"),
    )
