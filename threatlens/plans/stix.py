"""STIX export queries over collector rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import reports as R
from threatlens.operators import stix as S
from threatlens.sources import files
from threatlens.sources.tables import read_table
from threatlens.session import fresh_work_dir

AS_OF = "2026-01-01T00:00:00Z"
SOURCE_NAME = "Chat Threat Intelligence"


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scraped_batches")


def stix_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return S.stix_indicators(_batches(spark, folder))


def stix_threat_actors(spark: SparkSession, folder: str) -> DataFrame:
    return S.stix_threat_actors(_batches(spark, folder))


def stix_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return S.stix_campaigns(_batches(spark, folder))


def stix_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return S.stix_relationships(_batches(spark, folder), reverse=False)


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    b = _batches(spark, folder)
    report = R.threat_report(b, AS_OF)
    return S.stix_objects(b, report, AS_OF, SOURCE_NAME)


def stix_objects(spark: SparkSession, folder: str) -> DataFrame:
    return _objects(spark, folder)


def stix_report(spark: SparkSession, folder: str) -> DataFrame:
    b = _batches(spark, folder)
    others = S.objects_without_report(b, AS_OF, SOURCE_NAME)
    return S.stix_report(others, R.threat_report(b, AS_OF), AS_OF, SOURCE_NAME).select(
        "name", "published", "labels", "object_refs_count", "description")


def stix_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return S.stix_bundles(_objects(spark, folder), 10_000)


def write_stix_bundles(spark: SparkSession, folder: str) -> DataFrame:
    bundles = S.stix_bundles(_objects(spark, folder), 10_000)
    path = files.write_bundles(bundles, fresh_work_dir(spark, "stix"))
    return files.read_bundle_lines(spark, path)
