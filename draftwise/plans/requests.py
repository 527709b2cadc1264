"""Request jobs: id parsing, account resolution, statuses, reports and display cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions import FEATURES
from draftwise.operators import history as hist
from draftwise.operators import profile as prof
from draftwise.operators import recommend as rec
from draftwise.operators import report as rep
from draftwise.operators import uptake
from draftwise.operators.participants import among_slots, key_slots
from draftwise.plans.catalog import asset_index_frame
from draftwise.plans.common import Inputs, run_folder
from draftwise.plans.players import classify, history_frame, kept_meta, stored_meta
from draftwise.sources import documents


def parse_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's typed id split into name and tag, malformed ids flagged."""
    return rep.parse_player_ids(Inputs(spark, data_dir).requests())


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request resolved to an account id, with a status for malformed and unknown ids."""
    inputs = Inputs(spark, data_dir)
    return rep.resolve_accounts(inputs.requests(), inputs.accounts()).select(
        "request_id", "name", "tag", "status", "puuid"
    )


def requested_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Resolved requests, and the history of just the requested players.

    The listing is cut to the resolved players where it is read, and the matches to
    those in it, so what is shuffled follows the requests rather than all matches.
    """
    inputs = Inputs(spark, data_dir)
    resolved = rep.resolve_accounts(inputs.requests(), inputs.accounts())
    wanted = resolved.where(F.col("puuid").isNotNull()).select("puuid").distinct()
    index = among_slots(inputs.index(), "puuid", key_slots(wanted, "puuid")).join(wanted, "puuid", "left_semi")
    return resolved, hist.history_rows(classify(inputs, index, players=wanted))


def _statuses(resolved: DataFrame, history: DataFrame, profiles: DataFrame) -> DataFrame:
    has_history = history.select("puuid").distinct().withColumn("_history", F.lit(True))
    has_profile = profiles.where(F.col("attack").isNotNull()).select("puuid").withColumn("_profile", F.lit(True))
    return rep.player_status(resolved, has_history, has_profile)


def request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    resolved, history = requested_history(spark, data_dir)
    history = history.checkpoint()
    profiles = prof.player_profiles(prof.by_player(history), inputs.champions())
    return _statuses(resolved, history, profiles)


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct typed ids per outcome status."""
    return rep.request_status_summary(request_statuses(spark, data_dir))


def player_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested report per request, each stored as one JSON document (a JSON line).

    Returns the stored reports read back with the report schema.
    """
    report = player_report_frame(spark, data_dir)
    path = f"{run_folder(spark, 'player_report')}/reports"
    documents.write_json_lines(report, path)
    return spark.read.schema(report.schema).json(path)


def player_report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested report per request: status, favourite roles, profile, recommendations.

    The requested players' history feeds both the per-player summary and the
    recommender, so it is checkpointed once to the shared checkpoint folder.
    """
    inputs = Inputs(spark, data_dir)
    resolved, history = requested_history(spark, data_dir)
    history = history.checkpoint()
    champions = inputs.champions()
    summary = prof.player_summary(history, champions)
    profiles = summary.select("puuid", *FEATURES, *[dst for _, dst in prof.PROFILE_STATS])
    favorites = summary.select("puuid", F.explode("favorites").alias("f")).select("puuid", "f.position", "f.role")
    meta, small = stored_meta(spark, data_dir)
    top = rec.recommend(history, meta, champions, broadcast_meta=small)
    formatted = rec.format_recommendations(top, asset_index_frame(spark, data_dir))
    statuses = _statuses(resolved, history, profiles)
    return rep.player_report(statuses, favorites, profiles, formatted)


def format_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top recommendations with rounded figures, tags, difficulty and image links."""
    inputs = Inputs(spark, data_dir)
    meta, small = stored_meta(spark, data_dir)
    top = rec.recommend(history_frame(spark, data_dir), meta, inputs.champions(), broadcast_meta=small)
    return rec.format_recommendations(top, asset_index_frame(spark, data_dir))


def recommendation_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recommendation's tag text as a clean list."""
    return rec.recommendation_tag_lists(format_recommendations(spark, data_dir))


def profile_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of every profiled player's rounded profile."""
    inputs = Inputs(spark, data_dir)
    h = prof.by_player(history_frame(spark, data_dir))
    profiles = prof.player_profiles(h, inputs.champions())
    with_profile = profiles.where(
        F.col("attack").isNotNull() & F.col("defense").isNotNull()
        & F.col("magic").isNotNull() & F.col("difficulty").isNotNull()
    ).select("puuid", *FEATURES)
    return rep.profile_cards(with_profile, prof.favorite_roles(h))


def suggest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ids that find no account, the accounts that differ only in case, white space or invisible characters."""
    inputs = Inputs(spark, data_dir)
    return rep.suggest_accounts(rep.resolve_accounts(inputs.requests(), inputs.accounts()), inputs.accounts())


def profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts and figures above the recommendations of each answered request."""
    return rep.profile_labels(player_report_frame(spark, data_dir))


def serve_recommendations(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: str = "2026-08-01T00:00:00Z"
) -> DataFrame:
    """Answer all requests from the meta table kept under ``root``, unrounded.

    The first run builds the table from the deliveries known at ``as_of``; later
    runs only read it, so serving never counts wins anew.
    """
    meta, small = kept_meta(spark, data_dir, root or run_folder(spark, "serving"), as_of)
    champions = Inputs(spark, data_dir).champions()
    resolved, history = requested_history(spark, data_dir)
    history = history.checkpoint()
    answered = _statuses(resolved, history, prof.player_profiles(prof.by_player(history), champions)).where("status = 'ok'")
    top = rec.recommend(history, meta, champions, broadcast_meta=small)
    return answered.select("request_id", "puuid").join(top, "puuid").select(
        "request_id", "rank", "champion", "role", "win_rate", "games", "score"
    )


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether players later played the champions recommended to them, and won."""
    inputs = Inputs(spark, data_dir)
    return uptake.recommendation_uptake(inputs.served(), inputs.records(uptake.UPTAKE_FIELDS, ()))
