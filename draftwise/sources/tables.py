"""Readers for the stored input tables (Parquet, explicit schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from draftwise import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_match_records(
    spark: SparkSession,
    path: str,
    fields: list[str] | None = None,
    info_fields: tuple[str, ...] = ("gameVersion",),
) -> DataFrame:
    """Scan match records with a schema narrowed to the participant ``fields``.

    Nested column pruning does not reach through an explode of the participant
    struct, so a narrow read schema is what keeps the scan to the needed leaves.
    """
    schema = schemas.match_records_schema(fields, info_fields)
    return spark.read.schema(schema).parquet(path)


def read_match_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MATCH_INDEX).parquet(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ACCOUNT_IDS).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RECOMMENDATION_REQUESTS).parquet(path)


def read_served(spark: SparkSession, path: str) -> DataFrame:
    """The log of the champions shown in answer to requests."""
    return spark.read.schema(schemas.SERVED_RECOMMENDATIONS).parquet(path)


def read_champion_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CHAMPION_FEED).parquet(path)


def read_lane_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LANE_LISTS).parquet(path)


def read_champions(spark: SparkSession, path: str) -> DataFrame:
    """The curated champion table stored as Parquet."""
    return spark.read.schema(schemas.CHAMPIONS).parquet(path)


# Column a malformed JSON line is kept in when match records are parsed from text.
CORRUPT = "_corrupt_record"


def parse_match_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Match records of ``schema`` from JSON ``lines`` (value), one match per line.

    Bad lines don't fail the job: ``line`` holds them and is NULL for the others.
    Bad is what isn't valid JSON for the schema or has no match id; blank lines
    are skipped. A valid error body is a record with NULL ``info``.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = lines.where(F.trim("value") != F.lit("")).select("value", F.from_json("value", with_corrupt, options).alias("m"))
    bad = F.col("m").isNull() | F.col(f"m.{CORRUPT}").isNotNull() | F.col("m.match_id").isNull()
    return parsed.select(*[F.col(f"m.{f.name}").alias(f.name) for f in schema.fields], F.when(bad, F.col("value")).alias("line"))


def read_match_lines(
    spark: SparkSession,
    path: str,
    fields: list[str] | None = None,
    info_fields: tuple[str, ...] = ("gameVersion", "queueId", "gameDuration"),
) -> tuple[DataFrame, DataFrame]:
    """Read a JSON Lines match dump: ``(records, unparsable)``, the latter with ``line`` and ``reason``."""
    parsed = parse_match_lines(spark.read.text(path), schemas.match_records_schema(fields, info_fields))
    unparsable = parsed.where("line is not null").select("line", F.lit("unparsable").alias("reason"))
    return parsed.where("line is null").drop("line"), unparsable


def write_match_lines(records: DataFrame, path: str) -> None:
    """Write match records as JSON Lines (the dump layout), overwriting ``path``."""
    records.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
