"""Jobs over the landing table: hidden, old, empty, redelivered files and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedroute.operators import files as fo
from feedroute.operators import naming as nm
from feedroute.operators.launch import validate_launches
from feedroute.plans.feed import routed_feed
from feedroute.sources.tables import Tables


def path_basename(spark: SparkSession, folder: str) -> DataFrame:
    return fo.path_basename(Tables(spark, folder).landing_files)


def skipped_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    return fo.skipped_hidden_files(Tables(spark, folder).landing_files)


def files_beyond_default_age(spark: SparkSession, folder: str) -> DataFrame:
    return fo.files_beyond_default_age(Tables(spark, folder).landing_files)


def empty_input_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fo.empty_input_files(t.landing_files, t.feed_lines)


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fo.redelivered_files(t.landing_files, t.feed_lines)


def landing_volume_per_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fo.landing_volume_per_day(t.landing_files, t.feed_lines)


def routed_file_name(spark: SparkSession, folder: str) -> DataFrame:
    return nm.routed_file_names(routed_feed(spark, folder), Tables(spark, folder).landing_files)


def output_name_clashes(spark: SparkSession, folder: str) -> DataFrame:
    return nm.name_clashes(routed_file_name(spark, folder))


def named_output_routing(spark: SparkSession, folder: str) -> DataFrame:
    return nm.named_output_rows(routed_feed(spark, folder), Tables(spark, folder).landing_files)


def validate_launch_arguments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return validate_launches(t.launch_requests, t.landing_files)
