"""Waiting for marker rows to reach a replica.

A writer inserts a marker row after a unit of work; once the marker's key is
in the replica, everything committed before it has been applied too
(batches are applied in offset order).  The check is a left-semi join of
the marker keys against the replica, so the replica is never collected.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame


def markers_present(replica: DataFrame, markers: DataFrame, keys) -> DataFrame:
    """Marker keys that are already in the replica."""
    keys = list(keys)
    return markers.select(*keys).distinct().join(replica.select(*keys), keys, "left_semi")


def await_markers(
    read_replica: Callable[[], DataFrame],
    markers: DataFrame,
    keys,
    retries: int = 7,
    interval_seconds: float = 15.0,
) -> bool:
    """Wait until every marker key is in the replica, checking at most ``retries`` times.

    Returns True once all markers have arrived and False when the retries
    run out, so a caller decides whether a late marker is a failure.  A check
    whose files the stream replaces meanwhile finds nothing; the next one reads
    the new files.
    """
    expected = markers.select(*list(keys)).distinct().count()
    for attempt in range(retries):
        try:
            if markers_present(read_replica(), markers, keys).count() == expected:
                return True
        except PySparkException as error:
            if error.getCondition() != "FAILED_READ_FILE.FILE_NOT_EXIST" and "FILE_NOT_EXIST" not in str(error):
                raise
        if attempt + 1 < retries:
            time.sleep(interval_seconds)
    return False
