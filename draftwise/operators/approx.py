"""Estimates for when a full exact pass is too costly: sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.functions import win_flag
from draftwise.operators.meta import meta_rows, stat_rows
from draftwise.operators.participants import participant_entries


def approx_players_per_champion_role(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players per (champion, role) by HyperLogLog++ with relative SD ``rsd``.

    Sketches merge map-side, so the shuffle carries one sketch per group and
    partition however many entries a group has.
    """
    entries = participant_entries(
        records, ["puuid", "championName", "individualPosition"], keep=()
    ).where(F.col("puuid").isNotNull())
    return entries.groupBy(F.col("champion"), F.col("individual_position").alias("role")).agg(
        F.approx_count_distinct("puuid", rsd).alias("players")
    )


def approx_stat_quantiles(records: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median and 90th percentile of KDA, damage and gold per (champion, role).

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error is
    at most ``1/accuracy`` of the group size and answers with values of the group.
    The default (0.1%) leaves a tenfold margin on a 1% rank-error target while
    keeping each merged summary, and so a hot group's reducer, small.
    """
    rows = stat_rows(records)
    qs = F.array(F.lit(0.5), F.lit(0.9))
    agg = rows.groupBy("champion", "role").agg(
        F.percentile_approx("kda", qs, accuracy).alias("_kda"),
        F.percentile_approx("damage", qs, accuracy).alias("_damage"),
        F.percentile_approx("gold", qs, accuracy).alias("_gold"),
    )
    return agg.select(
        "champion",
        "role",
        F.get("_kda", 0).alias("kda_p50"),
        F.get("_kda", 1).alias("kda_p90"),
        F.get("_damage", 0).alias("damage_p50"),
        F.get("_damage", 1).alias("damage_p90"),
        F.get("_gold", 0).alias("gold_p50"),
        F.get("_gold", 1).alias("gold_p90"),
    )


_HASH_BUCKETS = 1 << 30


def sample_matches(records: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each match id with probability ``fraction``, all its deliveries together.

    The decision is a seeded hash of the match id, so it is independent across
    matches, the same for every delivery of one match and for every rerun.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("match_id")), F.lit(_HASH_BUCKETS))
    return records.where(bucket < F.lit(int(fraction * _HASH_BUCKETS)))


def sampled_meta(records: DataFrame, fraction: float = 0.1, seed: int = 42, min_sample: int = 30) -> DataFrame:
    """Win rates per (champion, role) from a sample of matches, with their standard error."""
    rows = meta_rows(sample_matches(records, fraction, seed))
    stats = rows.groupBy("champion", "role").agg(
        F.count("champion").alias("sample_games"), F.avg(win_flag("win")).alias("win_rate")
    )
    return (
        stats.where(F.col("sample_games") >= F.lit(min_sample))
        .withColumn(
            "std_error",
            F.sqrt(F.col("win_rate") * (F.lit(1.0) - F.col("win_rate")) / F.col("sample_games")),
        )
        .select("champion", "role", "sample_games", "win_rate", "std_error")
    )
