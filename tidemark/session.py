"""Session settings and the shared working folder.

All reports work in UTC. Jobs that write intermediate tables, streaming sinks or
checkpoints put them under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and RocksDB state."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar days and hours are UTC throughout."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare_streams(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, unless the session names another store of its own, and
    merge the sessions of a key within each task before they are shuffled."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider).endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(provider, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a temporary folder of its own (kept for the
    application and registered as its checkpoint folder), since there every task runs on
    this machine; a cluster session without the setting is an error.
    """
    context = spark.sparkContext
    folder = (spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_FOLDERS.get(context.applicationId)
              or context.getCheckpointDir())
    if not folder:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        app = context.applicationId
        if app not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="tidemark-")
            context.setCheckpointDir(_LOCAL_FOLDERS[app])
        folder = _LOCAL_FOLDERS[app]
    return folder.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tidemark/{purpose}-{uuid.uuid4().hex}"
