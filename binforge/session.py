"""Session construction and shared-storage helpers.

Jobs never pick a local temporary folder for state: streaming progress, materialised
results and lineage cuts all live under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that days and instants mean the same on every
# executor, AQE so joins and partition counts adapt to runtime sizes and skew, and a
# window group limit large enough for the planner's 1001 queue positions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1001",
    # Aggregates without a watermark keep every key; RocksDB holds them on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # JSON may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "binforge",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: state kept on one machine's disk would be lost
    with that machine. A local-mode session runs on one machine, so where the setting is
    unset it gets a fresh folder of its own, as tests do.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="binforge-state-"))
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set (tests)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = fallback
        os.makedirs(path, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (the listing parser, the capacity replay) need the package there. When
    it is not installed on the cluster, a zip of it is placed in the shared folder and
    added with ``addPyFile``; doing so twice in one application is a no-op.
    """
    import hashlib

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package_dir):
        return  # imported from a zip, which Spark has sent to the executors already
    digest = hashlib.sha256()
    files = []
    for folder, _, names in sorted(os.walk(package_dir)):
        for name in sorted(names):
            if name.endswith(".py") or name.endswith(".sql"):
                path = os.path.join(folder, name)
                files.append(path)
                with open(path, "rb") as handle:
                    digest.update(path.encode() + handle.read())
    name = f"binforge-{digest.hexdigest()[:16]}.zip"
    target_dir = os.path.join(shared_dir(spark), "binforge", "lib")
    scheme = target_dir.split("://", 1)[0] if "://" in target_dir else "file"
    if scheme == "file":
        local_dir = target_dir[len("file://"):] if target_dir.startswith("file://") else target_dir
        os.makedirs(local_dir, exist_ok=True)
        archive = os.path.join(local_dir, name)
        if not os.path.exists(archive):
            _write_zip(files, package_dir, archive)
    else:
        # A distributed file system: build the zip beside the driver, then publish it.
        import tempfile

        staging = os.path.join(tempfile.mkdtemp(prefix="binforge-zip-"), name)
        _write_zip(files, package_dir, staging)
        jvm = spark.sparkContext._jvm
        archive = f"{target_dir}/{name}"
        target = jvm.org.apache.hadoop.fs.Path(archive)
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(target):
            fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(staging), target)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def _write_zip(files: list[str], package_dir: str, archive: str) -> None:
    """Zip ``files`` under their package-relative names, publishing the archive atomically."""
    import zipfile

    partial = f"{archive}.{os.getpid()}.part"
    with zipfile.ZipFile(partial, "w") as bundle:
        for path in files:
            bundle.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    os.replace(partial, archive)
