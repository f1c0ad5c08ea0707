"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs never invent machine-local folders on a cluster. Outputs and checkpoints go under the
shared folder named by ``spark.tablework.outputDir`` or, failing that, by the cluster's
``spark.checkpoint.dir``. Only a local-mode session without either setting gets a fresh
temporary folder (tests and laptops).
"""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import time
import uuid
import zipfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.tablework.outputDir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write results and checkpoints."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.tablework.outputDir) to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="tablework-")
        spark.conf.set(OUTPUT_DIR_KEY, root)
    return with_file_system(spark, root.rstrip("/"))


def with_file_system(spark: SparkSession, folder: str) -> str:
    """``folder`` with the address of the cluster's default file system, if it names none.

    Spark finds such a folder there by itself, but tasks that write files of their own would take
    it for a folder on their machine.
    """
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    if default.startswith("file:") or not folder.startswith("/"):
        return folder
    return default.rstrip("/") + folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; earlier runs are left untouched."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_root(spark)}/tablework/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def _filesystem(folder: str):
    from pyarrow import fs

    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def store_file(folder: str, name: str, content: bytes) -> str:
    """Write ``content`` to ``folder/name`` through a temporary name and a rename.

    ``folder`` may be a local path or a filesystem URI; a retried writer never leaves a
    half-written file under the final name. Returns ``folder/name``.
    """
    filesystem, base = _filesystem(folder)
    filesystem.create_dir(base, recursive=True)
    tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(content)
    filesystem.move(tmp, f"{base}/{name}")
    return f"{folder.rstrip('/')}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Make ``tablework`` importable in Python workers, once per SparkContext.

    Jobs that run Python inside tasks (pandas functions) need the package on every executor.
    This zips the package into the shared output folder and distributes it with
    ``addPyFile``, as ``spark-submit --py-files`` would; where the package is already installed
    the copy is harmless.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    content = buf.getvalue()
    digest = hashlib.sha256(content).hexdigest()[:16]
    folder = f"{shared_root(spark)}/tablework/python/{digest}"
    sc.addPyFile(store_file(folder, "tablework.zip", content))
    _SHIPPED.add(sc.applicationId)


LARGE_RUN_CONF: dict[str, str] = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join partitions,
    # and turn a join into a broadcast only after measuring the small side.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Large scans: fewer, larger read tasks; shuffles start wide and are coalesced.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    # Streaming state kept on local disk rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
"""Session settings suggested for runs over very large inputs (pass them to the builder)."""
