"""Jobs over the raw match deliveries: flattening, data-quality checks, the meta table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import meta as meta_ops
from draftwise.operators import participants as parts
from draftwise.plans.common import Inputs, run_folder
from draftwise.sources import files


def participants_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per participant entry of every delivery, with its slot."""
    return parts.participants_flat(Inputs(spark, data_dir).records())


def first_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery and player, the lowest-slot entry only."""
    records = Inputs(spark, data_dir).records(["puuid", "championName", "teamPosition", "win"], ())
    return parts.first_participant(records)


def match_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with no info or no participants: the quarantine side output."""
    return parts.match_rejects(Inputs(spark, data_dir).records(["puuid"], ()))


def kda_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded KDA of every participant entry, as a history row would show it."""
    records = Inputs(spark, data_dir).records(["puuid", "kills", "deaths", "assists"], ())
    return parts.kda_values(records)


def duplicate_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries in which one player id takes more than one slot."""
    return parts.duplicate_participants(Inputs(spark, data_dir).records(["puuid"], ()))


def match_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: entries, teams with a win, NULL win flags, and whether exactly one team won cleanly."""
    return parts.match_outcome_check(Inputs(spark, data_dir).records(["teamId", "win"], ()))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches delivered more than once; the whole delivery content is compared."""
    records = Inputs(spark, data_dir).records(None, ("gameVersion", "queueId", "gameDuration"))
    return parts.duplicate_deliveries(records)


def match_field_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality profile: NULL and empty counts of every participant field."""
    return parts.match_field_nulls(Inputs(spark, data_dir).records(None, ()))


def role_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per champion, how often individual and team position disagree."""
    records = Inputs(spark, data_dir).records(["championName", "individualPosition", "teamPosition"], ())
    return parts.role_mismatch_rates(records)


def _meta_records(spark: SparkSession, data_dir: str, game_version: bool = False) -> DataFrame:
    return Inputs(spark, data_dir).records(meta_ops.META_FIELDS, ("gameVersion",) if game_version else ())


def build_meta_table(spark: SparkSession, data_dir: str, out: str, min_games: int = 100) -> DataFrame:
    """Compute the meta table, overwrite it at ``out`` and return it as stored."""
    files.write_meta(meta_ops.build_meta(_meta_records(spark, data_dir), min_games), out)
    return files.read_meta(spark, out)


def build_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and games per (champion, role) over every entry, groups above 100 games."""
    return build_meta_table(spark, data_dir, f"{run_folder(spark, 'build_meta')}/meta")


def champion_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate and games per (champion, role) over every entry, no threshold."""
    return meta_ops.champion_role_stats(meta_ops.meta_rows(_meta_records(spark, data_dir)))


def meta_by_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meta table per patch (first two parts of the game version)."""
    return meta_ops.meta_by_patch(_meta_records(spark, data_dir, game_version=True))


def meta_distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meta table over each match once, from its newest usable delivery."""
    return meta_ops.meta_distinct_matches(_meta_records(spark, data_dir))


def champion_role_kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and mean kills, deaths and assists per (champion, role)."""
    records = Inputs(spark, data_dir).records(
        ["championName", "individualPosition", "kills", "deaths", "assists"], ()
    )
    return meta_ops.champion_role_kda(records)


def pick_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each champion's share of its role's entries, and its rank in the role."""
    return meta_ops.pick_share_by_role(_meta_records(spark, data_dir))


def meta_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of win rate and pick share per (champion, role) between consecutive patches."""
    return meta_ops.meta_shift(meta_ops.patch_stats(_meta_records(spark, data_dir, game_version=True)).checkpoint())
