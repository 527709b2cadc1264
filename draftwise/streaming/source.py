"""The match-delivery stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise import schemas


def match_stream(
    spark: SparkSession,
    path: str,
    fields: list[str] | None = None,
    info_fields: tuple[str, ...] = (),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of match deliveries landing as Parquet files under ``path``.

    ``path`` is a folder, or a pattern of files and folders. The schema is
    explicit and narrowed to the participant ``fields``.
    """
    reader = spark.readStream.schema(schemas.match_records_schema(fields, info_fields))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now in as many micro-batches as the source allows."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_version(batch_id: int) -> str:
    """Store version written by micro-batch ``batch_id``."""
    return f"{batch_id:012d}"


def previous_version(batch_id: int) -> str | None:
    """Version the previous micro-batch published (every batch publishes exactly one).

    A replayed batch reads the same predecessor, so it rebuilds the same result,
    and no manifest listing is needed per batch.
    """
    return batch_version(batch_id - 1) if batch_id > 0 else None
