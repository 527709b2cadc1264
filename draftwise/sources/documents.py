"""JSON documents: catalog feed documents, the version list and the asset object.

A document is read whole (``wholetext``), one task per file, and parsed with an
explicit map schema; ``posexplode`` over the parsed map keeps document order.
Catalog documents hold one entry per champion, so a document is small and does
not grow with match data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from draftwise import schemas

FEED_DOCUMENT = StructType([StructField("data", MapType(StringType(), schemas.FEED_ENTRY))])
VERSION_LIST = ArrayType(StringType())
ASSET_DOCUMENT = MapType(StringType(), schemas.ASSET)


def _documents(spark: SparkSession, path: str, schema: str = "value string") -> DataFrame:
    return spark.read.schema(schema).option("wholetext", True).text(path)


def read_version_list(spark: SparkSession, path: str) -> DataFrame:
    """The published version list (a JSON array): ``version, version_pos`` in list order."""
    doc = _documents(spark, path).select(F.from_json("value", VERSION_LIST).alias("v"))
    return doc.select(F.posexplode("v").alias("version_pos", "version")).select(
        "version", F.col("version_pos").cast("int")
    )


def read_catalog_feed(spark: SparkSession, documents: str, versions: str) -> DataFrame:
    """One row per (version, entry) of catalog feed documents, in document order.

    ``documents`` is a folder of ``version=<v>/`` sub-folders, each holding one
    document ``{"data": {entry_key: {id, name, title, tags, info}}}``;
    ``versions`` holds the version-list document.
    """
    docs = _documents(spark, documents, "value string, version string")
    parsed = docs.select("version", F.from_json("value", FEED_DOCUMENT).alias("doc"))
    entries = parsed.select("version", F.posexplode("doc.data").alias("entry_pos", "entry_key", "e"))
    listed = F.broadcast(read_version_list(spark, versions))
    return entries.join(listed, "version").select(
        "version",
        "version_pos",
        F.col("entry_pos").cast("int"),
        "entry_key",
        "e.id",
        "e.name",
        "e.tags",
        "e.info.attack",
        "e.info.defense",
        "e.info.magic",
        "e.info.difficulty",
    )


def write_asset_document(assets: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object mapping each id to ``{id, name, splash, icon}``.

    Keys follow feed order (``entry_pos``); a repeated id keeps its first
    position and its last entry, as a dictionary update would. Non-ASCII text is
    written as characters. The object is one document, built in one task; its
    size is the catalog's.
    """
    per_id = assets.groupBy("id").agg(
        F.min("entry_pos").alias("pos"),
        F.max_by(F.struct("id", "name", "splash", "icon"), "entry_pos").alias("value"),
    )
    doc = per_id.agg(
        F.to_json(
            F.map_from_entries(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("pos", "id", "value"))),
                    lambda x: F.struct(x["id"], x["value"]),
                )
            )
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_asset_document(spark: SparkSession, path: str) -> DataFrame:
    """One row per key of the asset object, in document order, with its position."""
    doc = _documents(spark, path).select(F.from_json("value", ASSET_DOCUMENT).alias("m"))
    return doc.select(F.posexplode("m").alias("pos", "key", "a")).select(
        "key", "a.id", "a.name", "a.splash", "a.icon", F.col("pos").cast("int")
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write each row as one JSON line (UTF-8, non-ASCII kept)."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
