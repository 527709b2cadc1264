"""Stored outputs: the meta and history tables (Parquet) and semicolon CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from draftwise import schemas

# ISO-8601 with microseconds and offset, so CSV round trips keep full precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_meta(meta: DataFrame, path: str) -> None:
    """Overwrite the meta table as a single file.

    ``repartition(1)`` adds one small shuffle of the finished table; ``coalesce(1)``
    would instead pull the final aggregation itself into a single task.
    """
    meta.repartition(1).write.mode("overwrite").parquet(path)


def read_meta(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.META).parquet(path)


def write_by_player(df: DataFrame, path: str, by: str = "puuid", order: tuple[str, ...] = ()) -> None:
    """Overwrite a per-player table, hash-clustered and sorted by the player key.

    Each file holds whole players sorted by key, so a reader looking up players
    prunes row groups by their min/max statistics.
    """
    df.repartition(by).sortWithinPartitions(by, *order).write.mode("overwrite").parquet(path)


def write_history(history: DataFrame, path: str, by: str = "puuid") -> None:
    write_by_player(history, path, by, ("match_ts",))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.HISTORY).parquet(path)


def write_rejects(rejects: DataFrame, path: str, mode: str = "overwrite") -> None:
    rejects.write.mode(mode).parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.HISTORY_REJECTS).parquet(path)


def write_semicolon_csv(df: DataFrame, path: str) -> None:
    """Overwrite a UTF-8 ``;`` CSV folder with a header line and no index column.

    Fields holding ``;``, quotes or line breaks are quoted; quotes inside are
    escaped by doubling, as CSV readers expect. Leading and trailing spaces are
    kept (Spark trims them by default when writing) and timestamps keep their
    microseconds.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_semicolon_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``;`` CSV folder with header and an explicit schema; blanks become NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_history_csv(history: DataFrame, path: str) -> None:
    write_semicolon_csv(history, path)


def read_history_csv(spark: SparkSession, path: str, schema: StructType = schemas.HISTORY) -> DataFrame:
    return read_semicolon_csv(spark, path, schema)


def write_champions_csv(champions: DataFrame, path: str) -> None:
    """Write the champion table as one ``;`` CSV file in the target folder."""
    write_semicolon_csv(champions.coalesce(1), path)


def read_champions_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_semicolon_csv(spark, path, schemas.CHAMPIONS)
