"""Match dumps taken in file by file, each file once.

The folder of dumps is read as a stream that stops at its end. Its checkpoint is
the ledger of files already read, so a later run takes in new files only, and one
that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from draftwise import schemas
from draftwise.sources.tables import parse_match_lines
from draftwise.streaming.source import batch_version, run_to_end


class MatchDumps:
    """The matches of all dumps taken in so far, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fields: list[str] | None = None, info_fields: tuple[str, ...] = ("gameVersion",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schemas.match_records_schema(fields, info_fields)

    def take_in(self, dumps: str, files_at_once: int = 1000) -> None:
        """Add the JSON Lines files under ``dumps`` that were not read before."""

        def write(lines: DataFrame, batch_id: int) -> None:
            # A batch that runs again replaces what it wrote; one pass yields matches and rejects.
            parsed = parse_match_lines(lines, self.schema).withColumn("rejected", F.col("line").isNotNull())
            parsed.write.mode("overwrite").partitionBy("rejected").parquet(f"{self.root}/matches/batch={batch_version(batch_id)}")

        lines = self.spark.readStream.option("maxFilesPerTrigger", files_at_once).text(dumps)
        run_to_end(lines.writeStream.foreachBatch(write), f"{self.root}/ledger")

    def _stored(self) -> DataFrame:
        partitions = [StructField("batch", StringType()), StructField("rejected", StringType())]
        schema = StructType([*self.schema.fields, StructField("line", StringType()), *partitions])
        return self.spark.read.schema(schema).parquet(f"{self.root}/matches")

    def records(self) -> DataFrame:
        """Every delivery, in the layout of the match records."""
        return self._stored().where("rejected = 'false'").select(*self.schema.names)

    def rejects(self) -> DataFrame:
        """(line, batch) of the lines that are no match."""
        return self._stored().where("rejected = 'true'").select("line", "batch")
