"""Entry point for the scheduled vessel load, configured from a settings file."""

import json
import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

from wakeline.load.runner import get_or_create_target, run_load
from wakeline.load.vessels import read_reports, vessel_feed
from wakeline.settings import SettingsError, read_settings
from wakeline.sources import files

logger = logging.getLogger(__name__)


def run_job(
    spark: SparkSession,
    settings_file: str,
    source: str | None = None,
    log_level: str = "INFO",
    full_refresh: bool = False,
) -> dict:
    """Run one load, print its paths and row counts as JSON, and return them.

    `source` overrides the configured source path. Invalid settings or a missing source raise an
    error before anything is written.
    """
    logging.getLogger("wakeline").setLevel(log_level)
    settings = read_settings(spark, settings_file)
    source = files.qualify_path(spark, source or settings.source)
    target_path = files.qualify_path(spark, settings.target)
    if not files.exists(spark, source):
        raise FileNotFoundError(f"The source {source} does not exist")
    if f"{target_path}/".startswith(f"{source}/") or source.startswith(
        f"{target_path}/"
    ):
        raise SettingsError(
            f"The source {source} and the target {target_path} must be separate"
        )

    logger.info("loading %s into %s", source, target_path)
    feed = vessel_feed(settings.limits)
    summary = run_load(
        read_reports(spark, source, settings.source_format),
        get_or_create_target(spark, target_path, feed),
        feed,
        remember_rejects=settings.remember_rejects,
        full_refresh=full_refresh,
    )
    report = {"source": source, "target": target_path, **asdict(summary)}
    print(json.dumps(report))
    return report
