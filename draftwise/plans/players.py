"""Jobs over player histories: history build, profiles and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.operators import history as hist
from draftwise.operators import matchups
from draftwise.operators import profile as prof
from draftwise.operators import recommend as rec
from draftwise.operators import teams
from draftwise.operators.meta import META_FIELDS, build_meta
from draftwise.operators.participants import among_slots, key_slots
from draftwise.plans.activity import player_champion_stats
from draftwise.plans.common import Inputs, checked_broadcast, run_folder
from draftwise.plans.matches import build_meta_table
from draftwise.plans.store import TableStore, new_version
from draftwise.sources import files


def _records_for_history(inputs: Inputs) -> DataFrame:
    return inputs.records(["puuid", *schemas.HISTORY_FIELDS], ())


def classify(inputs: Inputs, index: DataFrame, n: int = 50, players: DataFrame | None = None) -> DataFrame:
    """Classify each player's newest ``n`` listed matches against the match records.

    ``players`` (puuid) are those of ``index`` where it has only some of the listed players.
    Most matches are then none of theirs, and are left out where they are read.
    """
    recent, records = hist.recent_match_index(index, n), _records_for_history(inputs)
    if players is not None:
        records = among_slots(records, "match_id", key_slots(recent, "match_id"))
    return hist.classify_listing(recent, records, index if players is None else players)


def history_frame(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """History rows of every listed player (not stored)."""
    inputs = Inputs(spark, data_dir)
    return hist.history_rows(classify(inputs, inputs.index(), n))


def build_history_tables(spark: SparkSession, data_dir: str, out: str, n: int = 50) -> tuple[DataFrame, DataFrame]:
    """Build histories and rejects, write both under ``out`` and return them as stored.

    The classification feeds two outputs, so it is checkpointed once to the
    shared checkpoint folder: both writes read it instead of recomputing the
    joins, and the lineage is cut should an executor be lost.
    """
    inputs = Inputs(spark, data_dir)
    classified = classify(inputs, inputs.index(), n).checkpoint()
    files.write_history(hist.history_rows(classified), f"{out}/history")
    files.write_rejects(hist.history_rejects(classified), f"{out}/history_rejects")
    return files.read_history(spark, f"{out}/history"), files.read_rejects(spark, f"{out}/history_rejects")


def recent_match_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked player's 50 most recent distinct listed matches."""
    return hist.recent_match_index(Inputs(spark, data_dir).index())


def attach_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed (player, match) pair with the player's entry of the newest usable delivery, or the kind of miss."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records(["puuid", "championName", "teamPosition", "win"], ())
    return hist.attach_matches(inputs.index(), records)


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's 50 most recent listed matches as history rows (stored with rejects)."""
    history, _ = build_history_tables(spark, data_dir, run_folder(spark, "build_history"))
    return history


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed matches the history build rejects: no usable delivery, or a NULL in a needed field."""
    inputs = Inputs(spark, data_dir)
    return hist.history_rejects(classify(inputs, inputs.index()))


def played_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct champions of each player's history, with games."""
    return prof.played_champions(history_frame(spark, data_dir))


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """History games per (player, role), the blank role as its own group."""
    return prof.role_counts(history_frame(spark, data_dir))


def favorite_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's two most played roles, in order."""
    return prof.favorite_roles(history_frame(spark, data_dir))


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history game with the attributes of the champion rows of the same name."""
    return prof.enrich_history(history_frame(spark, data_dir), Inputs(spark, data_dir).champions())


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's play-style profile over the history (unrounded)."""
    return prof.player_profiles(history_frame(spark, data_dir), Inputs(spark, data_dir).champions())


def format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles rounded for display, as Python rounds."""
    return prof.format_profile(player_profiles(spark, data_dir))


def kept_meta(spark: SparkSession, data_dir: str, root: str, before: str, min_games: int = 100) -> tuple[DataFrame, bool]:
    """The meta table under ``root``, built from the deliveries ingested ``before`` if there is none yet.

    A table counts as there once it is complete, so a stopped build is done again.
    """
    store = TableStore(spark, root)
    if store.current() is None:
        records = Inputs(spark, data_dir).records(META_FIELDS, ()).where(F.col("ingested_at") < F.to_timestamp(F.lit(before)))
        version = new_version()
        store.write("meta", build_meta(records, min_games), version)
        store.publish(version, ["meta"])
    return checked_broadcast(store.read("meta", schemas.META))


def stored_meta(spark: SparkSession, data_dir: str, min_games: int = 100) -> tuple[DataFrame, bool]:
    """Build and store the meta table, read it back with its schema, check its size."""
    meta = build_meta_table(spark, data_dir, f"{run_folder(spark, 'meta')}/meta", min_games)
    return checked_broadcast(meta)


def role_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the meta rows in the favourite roles whose champion was never played."""
    meta, small = stored_meta(spark, data_dir)
    return rec.role_candidates(history_frame(spark, data_dir), meta, broadcast_meta=small)


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate scored with similarity, popularity, difficulty fit and the hybrid score."""
    meta, small = stored_meta(spark, data_dir)
    scored = rec.candidate_scores(
        history_frame(spark, data_dir), meta, Inputs(spark, data_dir).champions(), broadcast_meta=small
    )
    return scored.drop("tags", "difficulty")


def recommendations(
    spark: SparkSession,
    data_dir: str,
    key_mode: str = "exact",
    distinct: bool = False,
    k: int = 3,
    min_games: int = 100,
) -> DataFrame:
    """Top-k recommendations with the display columns of the matched champion row."""
    meta, small = stored_meta(spark, data_dir, min_games)
    return rec.recommend(
        history_frame(spark, data_dir),
        meta,
        Inputs(spark, data_dir).champions(),
        key_mode=key_mode,
        k=k,
        distinct=distinct,
        broadcast_meta=small,
    )


_REC_COLUMNS = ("puuid", "rank", "champion", "role", "win_rate", "games", "score")


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three best unplayed (champion, role) meta rows per player in the two favourite roles."""
    return recommendations(spark, data_dir).select(*_REC_COLUMNS)


def recommend_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three recommendations per player, each champion at most once (its best role)."""
    return recommendations(spark, data_dir, distinct=True).select(*_REC_COLUMNS)


def recommend_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations matching champion names after case and punctuation folding."""
    return recommendations(spark, data_dir, key_mode="normalized").select(*_REC_COLUMNS)


def history_catalog_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """History champions that miss the champion table by exact name, with folding repairs."""
    return prof.history_catalog_misses(history_frame(spark, data_dir), Inputs(spark, data_dir).champions(hint=False))


def counter_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion win rates against their lane opponent, over each match once."""
    return matchups.counter_picks(Inputs(spark, data_dir).records(matchups.MATCHUP_FIELDS, ()))


def player_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's recent form: the last 10 history matches against the 40 before."""
    return matchups.player_trend(history_frame(spark, data_dir))


def champion_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's champion pool: distinct champions, the most played one and its share."""
    return matchups.champion_pool(history_frame(spark, data_dir))


def champion_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of every two champions on one team, over each match once."""
    return teams.champion_synergy(Inputs(spark, data_dir).records(teams.SYNERGY_FIELDS, ()))


def usual_teammates(spark: SparkSession, data_dir: str, of: DataFrame | None = None) -> DataFrame:
    """Every player's five most frequent teammates, with games and wins together."""
    return teams.usual_teammates(Inputs(spark, data_dir).records(teams.TEAMMATE_FIELDS, ()), of=of)


def teammate_recommendations(spark: SparkSession, data_dir: str, min_games: int = 100) -> DataFrame:
    """Three unplayed champions for every player that win most with what the usual teammates play.

    Only listed players have a history and so candidates. Teammates are found for
    them alone, and champions counted for those teammates.
    """
    meta, small = stored_meta(spark, data_dir, min_games)
    candidates = rec.role_candidates(history_frame(spark, data_dir), meta, broadcast_meta=small)
    synergy, few = checked_broadcast(champion_synergy(spark, data_dir).checkpoint())
    teammates = usual_teammates(spark, data_dir, of=Inputs(spark, data_dir).index()).checkpoint()
    games = player_champion_stats(spark, data_dir, of=teammates.select(F.col("teammate").alias("puuid")))
    mates = teams.teammate_champions(teammates, games)
    return teams.teammate_recommendations(candidates, mates, synergy, min_games, broadcast_synergy=few)
