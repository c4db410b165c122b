"""Session settings the library relies on, and where it may write scratch tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every query and job needs.  UTC pins how timestamps are rendered
# and truncated; duplicate JSON keys resolve to the last value, as the
# payload rules require.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables.

    Raises when the session names no checkpoint folder: on a cluster this must
    be shared storage, never a machine-local temporary folder.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to shared storage "
                "(or call SparkContext.setCheckpointDir) before running jobs"
            )
        # A single-machine session without a checkpoint folder gets its own.
        base = tempfile.mkdtemp(prefix="quoteforge-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark) or base
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
