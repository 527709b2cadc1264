"""Jobs that start from match dumps instead of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators.meta import META_FIELDS, build_meta
from draftwise.sources import files
from draftwise.streaming.dumps import MatchDumps


def meta_from_dumps(spark: SparkSession, dumps: str, root: str, min_games: int = 100) -> DataFrame:
    """The meta table over all JSON Lines dumps that were ever under ``dumps``.

    ``root`` keeps the matches, the ledger of files read and the table itself. Run
    again with the same root, the job reads new files only; lines that are no
    match are kept aside (see ``MatchDumps.rejects``).
    """
    taken = MatchDumps(spark, root, META_FIELDS)
    taken.take_in(dumps)
    files.write_meta(build_meta(taken.records(), min_games), f"{root}/meta")
    return files.read_meta(spark, f"{root}/meta")
