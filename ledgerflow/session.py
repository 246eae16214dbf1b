"""Session helpers: recommended settings and a shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LEAST_STATE_PARTITIONS = 12


def build_session(
    master: str = "local[*]", app_name: str = "ledgerflow", rocksdb_state: bool = False, **conf: str
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``rocksdb_state`` keeps streaming state in RocksDB instead of executor memory: needed
    when per-address state (running and total counts, distinct addresses) outgrows the heap.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    if rocksdb_state:
        defaults["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    for key, value in {**RECOMMENDED_CONF, **defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def map_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started within keep their state in RocksDB, which states made of maps need."""
    return _setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def state_partitions(spark: SparkSession, partitions: int | None = None) -> AbstractContextManager[None]:
    """Queries started within cut their state into ``partitions``.

    Every micro-batch opens and commits each partition of each state, changed or not, so a
    shuffle width that suits a large batch input makes streams slow. By default there is one
    partition per core, but not fewer than ``LEAST_STATE_PARTITIONS`` (a cluster that grows on
    demand has few cores at first) and not more than the session's shuffle width.
    """
    name = "spark.sql.shuffle.partitions"
    if partitions is None:
        partitions = min(int(spark.conf.get(name)), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))
    return _setting(spark, name, str(partitions))


def sized_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans are cut into ``target_partition_bytes`` splits; the initial shuffle width is the
    larger of the input split count and three waves of tasks, so that every shuffle
    partition fits in executor memory before adaptive execution coalesces small ones and
    splits skewed ones.
    """
    splits = max(1, -(-input_bytes // target_partition_bytes))
    shuffle = max(splits, 3 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, the local machine is the
    whole cluster, so a fresh folder under the system temp directory is registered.
    On a real cluster a missing setting is an error: work files must be visible to
    every executor and survive the loss of any one of them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for work files")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
