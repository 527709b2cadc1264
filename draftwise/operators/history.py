"""Player histories: the newest listed matches of each player, one row per match.

The match listing says which matches belong to a player; the match records say
what happened in them. A listed match uses the newest usable delivery of that
match, and in it the player's lowest-slot entry.

Shuffles: the listing is reduced to distinct (puuid, match_id) pairs and then to
each player's newest ``n`` (a window with a group limit, applied map-side before
the shuffle, so a player listing hundreds of thousands of matches sends at most
``n`` rows per input partition). Of the newest deliveries, only the entries of
listed players are shuffled to join the pairs, and the bare match ids, which tell
a missing match from a missing player.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.functions import kda, win_flag
from draftwise.operators.participants import among_slots, first_entries, key_slots, newest_deliveries


def listed_pairs(index: DataFrame) -> DataFrame:
    """Distinct (puuid, match_id) pairs, each with its greatest listed ``match_ts``."""
    return index.groupBy("puuid", "match_id").agg(F.max("match_ts").alias("match_ts"))


def recent_match_index(index: DataFrame, n: int = 50) -> DataFrame:
    """Each player's ``n`` most recent distinct listed matches, with 1-based ``recency``."""
    order = Window.partitionBy("puuid").orderBy(F.col("match_ts").desc(), F.col("match_id").desc())
    return (
        listed_pairs(index)
        .withColumn("recency", F.row_number().over(order).cast("int"))
        .where(F.col("recency") <= F.lit(n))
    )


def attach_entries(
    pairs: DataFrame, records: DataFrame, fields: Sequence[str], players: DataFrame | None = None
) -> DataFrame:
    """Attach to each (puuid, match_id) pair the player's entry of the newest usable delivery.

    Adds ``found`` ('ok', 'match_missing', 'player_missing'), ``slot`` and one
    column per raw field in ``fields`` (flat names), NULL unless found is 'ok'.
    ``players`` (puuid) has at least those of ``pairs``, where that is known at less cost.
    """
    fields = [f for f in fields if f != "puuid"]
    return attach_newest(pairs, newest_deliveries(records, ["puuid", *fields]), fields, players)


def attach_newest(pairs: DataFrame, newest: DataFrame, fields: Sequence[str], players: DataFrame | None = None) -> DataFrame:
    """``attach_entries`` where each match's newest delivery (match_id, participants) is known.

    A match has many players of which few are listed. So entries are sorted out
    by player where they are read, and only those that can match are shuffled.
    """
    players = pairs if players is None else players
    entries = newest.select("match_id", F.explode(first_entries(F.col("participants"), F.col("participants.puuid"))).alias("e")).select(
        "match_id", "e.entry.puuid", "e.slot", *[F.col(f"e.entry.{raw}").alias(schemas.RAW_TO_FLAT[raw]) for raw in fields]
    )
    listed = among_slots(entries, "puuid", key_slots(players, "puuid"))
    known = newest.select("match_id", F.lit(True).alias("_known"))
    found = (
        F.when(F.col("_known").isNull(), F.lit("match_missing"))
        .when(F.col("slot").isNull() & F.col("puuid").isNotNull(), F.lit("player_missing"))
        .otherwise(F.lit("ok"))
    )
    return pairs.join(known, "match_id", "left").join(listed, ["match_id", "puuid"], "left").select(
        *pairs.columns, found.alias("found"), F.col("slot").cast("int").alias("slot"), *[schemas.RAW_TO_FLAT[raw] for raw in fields]
    )


def attach_matches(index: DataFrame, records: DataFrame) -> DataFrame:
    """Every distinct listed pair (no cap) with the player's entry or the kind of miss."""
    pairs = index.select("puuid", "match_id").distinct()
    attached = attach_entries(pairs, records, ["championName", "teamPosition", "win"], index)
    return attached.select("puuid", "match_id", "found", "slot", "champion", "team_position", "win")


def _any_null(flat_names: Sequence[str]) -> Column:
    cond = None
    for name in flat_names:
        c = F.col(name).isNull()
        cond = c if cond is None else cond | c
    return cond


HISTORY_FLAT = [schemas.RAW_TO_FLAT[raw] for raw in schemas.HISTORY_FIELDS]


def classify_history(index: DataFrame, records: DataFrame, n: int = 50) -> DataFrame:
    """Listed matches of the history, capped at ``n`` per player before any rejection.

    One row per selected pair with ``outcome``: 'ok' (a history row),
    'no_match', 'null_field' (rejects) or 'player_missing' (skipped silently).
    Rejected matches are not replaced by older ones.
    """
    return classify_listing(recent_match_index(index, n), records, index)


def classify_listing(recent: DataFrame, records: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Outcome of each selected (puuid, match_id) pair of a capped listing."""
    return with_outcome(attach_entries(recent, records, schemas.HISTORY_FIELDS, players))


def with_outcome(attached: DataFrame) -> DataFrame:
    """Attached pairs with ``outcome``, as ``classify_history`` names it."""
    outcome = (
        F.when(F.col("found") == "match_missing", F.lit("no_match"))
        .when(F.col("found") == "player_missing", F.lit("player_missing"))
        .when(_any_null(HISTORY_FLAT), F.lit("null_field"))
        .otherwise(F.lit("ok"))
    )
    return attached.withColumn("outcome", outcome)


def history_rows(classified: DataFrame) -> DataFrame:
    """History rows (outcome 'ok') in the history layout."""
    return classified.where(F.col("outcome") == "ok").select(
        "puuid",
        "match_id",
        "match_ts",
        "player_name",
        "champion",
        F.nullif(F.col("team_position"), F.lit("")).alias("role"),
        win_flag("win").cast("int").alias("win"),
        "kills",
        "deaths",
        "assists",
        kda("kills", "deaths", "assists").alias("kda"),
        "damage_dealt",
        "damage_taken",
        "gold",
        "vision",
    )


def history_rejects(classified: DataFrame) -> DataFrame:
    """Rejected listed matches with their reason."""
    return classified.where(F.col("outcome").isin("no_match", "null_field")).select(
        "puuid", "match_id", F.col("outcome").alias("reason")
    )


def build_history(index: DataFrame, records: DataFrame, n: int = 50) -> tuple[DataFrame, DataFrame]:
    """History rows and rejects of every listed player."""
    classified = classify_history(index, records, n)
    return history_rows(classified), history_rejects(classified)


def merge_listing(stored_listing: DataFrame, new_index: DataFrame, n: int = 50) -> tuple[DataFrame, DataFrame]:
    """New capped listing of the players that ``new_index`` touches, and those players.

    The newest ``n`` of a union only ever need the newest ``n`` of each part, so
    the stored capped listing stands in for everything listed before.
    """
    touched = new_index.select("puuid").distinct()
    before = stored_listing.join(touched, "puuid", "left_semi").select("puuid", "match_id", "match_ts")
    union = before.unionByName(new_index.select("puuid", "match_id", "match_ts"))
    return recent_match_index(union, n), touched


def merge_history(
    stored_history: DataFrame,
    stored_listing: DataFrame,
    stored_rejects: DataFrame,
    new_index: DataFrame,
    newest: Callable[[DataFrame], DataFrame],
    n: int = 50,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge newly listed matches into stored histories without rebuilding untouched players.

    ``newest`` gives the newest deliveries (match_id, participants) of the matches
    in a listing, those of the touched players. Returns the merged history, the rejects log with the new rejects appended,
    and the merged capped listing. Touched players get their rows rebuilt from
    the merged listing, so a stored pair is updated rather than duplicated and
    pairs pushed out of the newest ``n`` disappear.
    """
    listing, touched = merge_listing(stored_listing, new_index, n)
    listing = listing.checkpoint()
    classified = with_outcome(attach_newest(listing, newest(listing), schemas.HISTORY_FIELDS))
    history = stored_history.join(touched, "puuid", "left_anti").unionByName(history_rows(classified))
    fresh = history_rejects(classified).join(stored_rejects, ["puuid", "match_id", "reason"], "left_anti")
    rejects = stored_rejects.unionByName(fresh)
    merged_listing = stored_listing.join(touched, "puuid", "left_anti").unionByName(
        listing.select(*stored_listing.columns)
    )
    return history, rejects, merged_listing
