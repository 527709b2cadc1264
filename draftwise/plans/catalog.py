"""Catalog jobs: champion table, lanes, image assets and catalog checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from draftwise.operators import catalog as cat
from draftwise.operators.participants import participant_entries
from draftwise.plans.common import Inputs, checked_broadcast, run_folder
from draftwise.sources import documents, files

# Image host the asset links point at; a deployment passes its own.
IMAGE_BASE = "https://images.example.org/champions"

log = logging.getLogger("draftwise.catalog")


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of the current catalog version, info fields flattened."""
    return cat.current_catalog(Inputs(spark, data_dir).feed())


def assign_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current champion with the lane of the first lane list holding it, or the default lane."""
    inputs = Inputs(spark, data_dir)
    return cat.assign_lane(cat.current_catalog(inputs.feed()), inputs.lanes()).select("champion", "lane")


def catalog_frame(spark: SparkSession, data_dir: str, pin: str | None = None) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return cat.build_catalog(inputs.feed(), inputs.lanes(), pin)


def write_catalog(spark: SparkSession, data_dir: str, out: str, pin: str | None = None) -> DataFrame:
    """Write the champion table as a ``;`` CSV at ``out`` and return its coverage counts."""
    catalog = catalog_frame(spark, data_dir, pin)
    files.write_champions_csv(catalog, out)
    return cat.catalog_coverage(files.read_champions_csv(spark, out))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog as the champion table; also written as a semicolon CSV.

    The coverage counts of the written table (champions, champions left in the
    default lane) are the job's report.
    """
    coverage = write_catalog(spark, data_dir, f"{run_folder(spark, 'build_catalog')}/champions").first()
    log.info("champion table written: %d champions, %d in the default lane", coverage["champions"], coverage["default_lane"])
    return catalog_frame(spark, data_dir)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions in the built catalog and how many fell to the default lane."""
    return cat.catalog_coverage(catalog_frame(spark, data_dir))


def assets_frame(spark: SparkSession, data_dir: str, version: str = cat.ASSET_VERSION, base: str = IMAGE_BASE) -> DataFrame:
    return cat.build_assets(Inputs(spark, data_dir).feed(), base, version)


def build_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image links of every champion of the pinned asset version; also written as one JSON object keyed by id."""
    assets = assets_frame(spark, data_dir)
    documents.write_asset_document(assets, f"{run_folder(spark, 'build_assets')}/assets")
    return assets.select("id", "name", "splash", "icon")


def asset_index_frame(spark: SparkSession, data_dir: str, hint: bool = True) -> DataFrame:
    index = cat.asset_index(assets_frame(spark, data_dir))
    return checked_broadcast(index)[0] if hint else index


def asset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image assets keyed by champion id and by display name, later entries winning."""
    return asset_index_frame(spark, data_dir, hint=False)


def catalog_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions added, removed or changed between the two newest catalog versions."""
    return cat.catalog_version_diff(Inputs(spark, data_dir).feed())


def lane_list_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane-list names listed twice, names matching no champion, and champions in no list."""
    inputs = Inputs(spark, data_dir)
    return cat.lane_list_issues(inputs.feed(), inputs.lanes())


def champion_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion names that collide after case and punctuation folding, across matches and the champion table."""
    inputs = Inputs(spark, data_dir)
    names = participant_entries(inputs.records(["championName"], ()), ["championName"], keep=())
    distinct_names = names.select("champion").distinct()
    return cat.champion_key_collisions(distinct_names, inputs.champions(hint=False))
