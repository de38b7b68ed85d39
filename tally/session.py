"""Session settings the jobs are tuned for, and the shared work folder.

The jobs lean on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions, and turns a sort-merge join into a
broadcast join only after measuring the smaller side at run time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job expects.  ``spark.sql.shuffle.partitions`` is left to the
#: caller: size it so one partition of the largest shuffle fits executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only when adaptive execution has measured it below this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Remove checkpoint files once the DataFrames that read them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tally",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs that cut lineage or keep state write only below this folder, so it
    must be on storage every executor can reach.  Only a session running in
    local mode, where the one machine's disk is that storage, gets a fresh
    folder of its own when none is set.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and context.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="tally-checkpoints-")
        if found:
            context.setCheckpointDir(found)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return found
