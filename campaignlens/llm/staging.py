"""Steps of a long job as written tables."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from campaignlens.session import materialize


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write a large step once, read it back, and let Spark delete the shuffle files behind it.

    Spark drops the shuffle files of a finished plan when the JVM collects the
    plan as garbage, which an idle driver may not do for a long time.
    """
    written = materialize(frame, label)
    del frame
    gc.collect()
    written.sparkSession.sparkContext._jvm.System.gc()
    return written
