"""Publish a model's evaluation metrics on held-out data."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.runs import publishing

log = logging.getLogger(__name__)


def publish_evaluation(
    spark: SparkSession, metrics: Mapping[str, object], output_dir: str
) -> None:
    """Log the figures and write them as ``evaluation.json``."""
    log.info("Held-out evaluation: %s", dict(metrics))
    with publishing(spark, output_dir) as run_dir:
        Folder(spark, run_dir).create_text(
            "evaluation.json", json.dumps(dict(metrics), indent=2)
        )
