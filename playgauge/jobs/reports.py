"""Short run reports that are logged and saved as JSON alongside the run's output."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from playgauge.sources.folders import read_bytes, write_bytes

_log = logging.getLogger("playgauge")


def write_report(spark: SparkSession, folder: str, report: dict[str, Any]) -> None:
    _log.info("%s: %s", folder, json.dumps(report, ensure_ascii=False))
    write_bytes(
        spark,
        f"{folder}/report.json",
        json.dumps(report, indent=2, ensure_ascii=False).encode(),
    )


def read_report(spark: SparkSession, folder: str) -> dict[str, Any]:
    return json.loads(read_bytes(spark, f"{folder}/report.json"))
