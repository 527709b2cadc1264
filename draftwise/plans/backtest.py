"""Jobs that judge the recommender by what players did next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise import schemas
from draftwise.operators import backtest as bt
from draftwise.operators import recommend as rec
from draftwise.operators.meta import META_FIELDS, build_meta
from draftwise.operators.uptake import UPTAKE_FIELDS
from draftwise.plans.common import Inputs, checked_broadcast

CUTOFF = "2026-08-01T00:00:00Z"


def _known(inputs: Inputs, moment: Column, min_games: int) -> tuple[DataFrame, DataFrame, bool]:
    """History and meta table as of ``moment``, and whether the meta table is small."""
    history = bt.known_history(inputs.index(), inputs.records(["puuid", *schemas.HISTORY_FIELDS], ()), moment)
    records = inputs.records(META_FIELDS, ()).where(F.col("ingested_at") < moment)
    return history, *checked_broadcast(build_meta(records, min_games).checkpoint())


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, min_games: int = 100) -> DataFrame:
    """For each rank, how many players took up what would have been recommended at ``cutoff``, and won with it."""
    inputs, moment = Inputs(spark, data_dir), F.to_timestamp(F.lit(cutoff))
    history, meta, small = _known(inputs, moment, min_games)
    recommended = rec.recommend(history, meta, inputs.champions(), broadcast_meta=small)
    return bt.backtest(recommended, bt.picks_since(inputs.records(UPTAKE_FIELDS, ()), moment))


def tune_score_weights(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, min_games: int = 100) -> DataFrame:
    """The score weights under which most recommendations made at ``cutoff`` would have been taken up."""
    inputs, moment = Inputs(spark, data_dir), F.to_timestamp(F.lit(cutoff))
    history, meta, small = _known(inputs, moment, min_games)
    scored = rec.candidate_scores(history, meta, inputs.champions(), broadcast_meta=small)
    players = bt.choices(scored, bt.picks_since(inputs.records(UPTAKE_FIELDS, ()), moment)).checkpoint()
    found = bt.tune_weights(players)
    columns = [f"{term}_weight double" for term in bt.TERMS]
    return spark.createDataFrame([(*found.weights, found.hits, found.default_hits)], ", ".join([*columns, "hits long", "default_hits long"]))
