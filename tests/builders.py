"""Builders of small made-up inputs in the stored table layouts."""

from __future__ import annotations

import datetime as dt

from draftwise import schemas

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.UTC)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def entry(puuid, champion, position="TOP", team_position=None, win=True, kills=1, deaths=1, assists=1,
          name="player", team_id=100):
    """A participant entry (made-up values) in feed field order."""
    values = {
        "puuid": puuid, "riotIdGameName": name, "riotIdTagline": "T1", "championId": 1,
        "championName": champion, "individualPosition": position,
        "teamPosition": position if team_position is None else team_position, "teamId": team_id,
        "win": win, "kills": kills, "deaths": deaths, "assists": assists,
        "totalDamageDealtToChampions": 1000, "totalDamageTaken": 900, "goldEarned": 8000, "visionScore": 20,
    }
    return tuple(values[raw] for raw, _, _ in schemas.PARTICIPANT_FIELDS)


def record(match_id, minutes, participants, ingested_after=5.0, version="26.14.1.1"):
    info = None if participants is None else (version, 420, 1800, participants)
    return (match_id, ts(minutes), ts(minutes + ingested_after), info)


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.match_records_schema(None, ("gameVersion", "queueId", "gameDuration")))


def index(spark, rows):
    """Listing rows (puuid, match_id, minutes) listed at minute 10000."""
    return spark.createDataFrame([(p, m, ts(t), ts(10_000)) for p, m, t in rows], schemas.MATCH_INDEX)


def history(spark, rows):
    """History rows (puuid, match_id, champion, role) with fixed stats."""
    full = [(p, m, ts(i), "player", c, r, 1, 1, 1, 1, 2.0, 100, 100, 100, 10) for i, (p, m, c, r) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.HISTORY)


def champions(spark, rows):
    """Champion rows (champion, attack, defense, magic, difficulty)."""
    return spark.createDataFrame(
        [(c, "TOP", "Fighter", d, a, de, m) for c, a, de, m, d in rows], schemas.CHAMPIONS
    )


def meta(spark, rows):
    return spark.createDataFrame(rows, schemas.META)
