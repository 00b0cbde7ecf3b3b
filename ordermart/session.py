"""Session helpers: the recommended configuration and the shared working folder.

Jobs that write intermediate or published data need a folder every executor can reach. On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the session and
never replaced. Only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from runtime sizes,
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only on measured sizes: no broadcast from static file-size estimates; adaptive
    # execution still broadcasts a side whose shuffle output it has measured as small, and the
    # jobs' own broadcast hints follow a bounded row-count check.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # A table in buckets by order_id is joined by (order_id, order_item_id) where it lies.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task: large enough to amortise task start-up, small enough to sort and
# aggregate in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(largest_shuffle_bytes: int, executor_cores_total: int) -> dict[str, str]:
    """Settings sized for a job whose largest shuffle moves ``largest_shuffle_bytes``.

    The initial shuffle partition count gives each reducer about 256 MB (at least three waves of
    the cluster's cores); adaptive execution then coalesces small partitions to the same advisory
    size and splits skewed ones. Input splits are 256 MB as well. For 100 TB of input whose
    largest shuffle moves ~30 TB this gives ~120,000 shuffle partitions.
    """
    partitions = max(3 * executor_cores_total, -(-largest_shuffle_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
    }


def build_session(app_name: str = "ordermart", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    A local session without one gets a new temporary folder, which then also serves as its
    checkpoint folder. Any other session without one is an error: a machine-local folder is
    not visible to the other machines of a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="ordermart-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ordermart/{label}-{uuid.uuid4().hex[:12]}"
