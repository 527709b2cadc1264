"""Export jobs: write built tables in their exchange formats and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.plans.catalog import assets_frame, catalog_frame
from draftwise.plans.common import run_folder
from draftwise.plans.players import history_frame
from draftwise.plans.requests import player_report_frame
from draftwise.sources import documents, files

# Field names of the served report, as the web front end reads them: player
# name, tag, favourite roles, mean profile (with mean kills, assists, vision)
# and recommendations (name, win rate, games, score, tags, difficulty, images).
REPORT_FIELDS = {
    "name": "invocador",
    "tag": "tag_nome",
    "favorite_roles": "rotas_favoritas",
    "profile": "perfil_medio",
    "recommendations": "recomendacoes",
}
PROFILE_FIELDS = {
    "attack": "attack",
    "defense": "defense",
    "magic": "magic",
    "difficulty": "difficulty",
    "avg_kills": "media_kills",
    "avg_assists": "media_assists",
    "avg_vision": "media_visao",
}
RECOMMENDATION_FIELDS = {
    "champion": "nome",
    "win_rate": "win_rate",
    "games": "popularidade",
    "score": "score",
    "tags": "tags",
    "difficulty": "dificuldade",
    "icon": "icon",
    "splash": "splash",
}


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as a ``;`` CSV folder and read it back with its schema."""
    path = f"{run_folder(spark, 'export_history_csv')}/history_csv"
    files.write_history_csv(history_frame(spark, data_dir), path)
    return files.read_history_csv(spark, path)


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion table as a ``;`` CSV and read it back with the champion schema."""
    path = f"{run_folder(spark, 'export_catalog_csv')}/champions_csv"
    files.write_champions_csv(catalog_frame(spark, data_dir), path)
    return files.read_champions_csv(spark, path)


def export_assets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the asset entries as one id-keyed JSON object and load it back by key."""
    path = f"{run_folder(spark, 'export_assets_json')}/assets_json"
    documents.write_asset_document(assets_frame(spark, data_dir), path)
    return documents.read_asset_document(spark, path)


def served_report(report: DataFrame) -> DataFrame:
    """The nested report renamed to the served field names."""
    profile = F.struct(*[F.col(f"profile.{src}").alias(dst) for src, dst in PROFILE_FIELDS.items()])
    recs = F.transform(
        "recommendations",
        lambda r: F.struct(*[r[src].alias(dst) for src, dst in RECOMMENDATION_FIELDS.items()]),
    )
    return report.select(
        "request_id",
        "status",
        F.col("name").alias(REPORT_FIELDS["name"]),
        F.col("tag").alias(REPORT_FIELDS["tag"]),
        F.col("favorite_roles").alias(REPORT_FIELDS["favorite_roles"]),
        F.when(F.col("profile").isNotNull(), profile).alias(REPORT_FIELDS["profile"]),
        recs.alias(REPORT_FIELDS["recommendations"]),
    )


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every request's report as one JSON line and read the lines back."""
    served = served_report(player_report_frame(spark, data_dir))
    path = f"{run_folder(spark, 'export_report_json')}/reports_json"
    documents.write_json_lines(served, path)
    return spark.read.schema(served.schema).json(path)
