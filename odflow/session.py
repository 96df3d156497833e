"""Session helpers: building a session and finding the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "odflow", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run time, and
    its skew handling splits oversized join partitions. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only when neither is set in a local session, a private folder is created and
    registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="odflow-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/odflow-{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop so that any file system works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def move_into_place(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder; False when the target exists, which then stays as it is."""
    old, fs = _fs(spark, source)
    new, _ = _fs(spark, target)
    return not fs.exists(new) and bool(fs.rename(old, new))


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file that must not exist yet; False when it already exists.

    The text goes to a temporary name first and is renamed into place, so readers see the whole
    file or none. Nothing is ever replaced or removed.
    """
    target, fs = _fs(spark, path)
    if fs.exists(target):
        return False
    tmp, _ = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, target))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class CommitLog:
    """An append-only log of commits in a folder: one small file per commit, named by its key.

    A commit is recorded by creating a new file (atomically, see :func:`write_new_text`); the
    latest commit is the file with the largest key. Files are never replaced or removed, so a
    job stopped at any point leaves either the commit or nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def record(self, key: int, text: str) -> None:
        write_new_text(self.spark, f"{self.folder}/{key:012d}", text)

    def latest(self) -> tuple[int, str] | None:
        folder, fs = _fs(self.spark, self.folder)
        if not fs.exists(folder):
            return None
        keys = [st.getPath().getName() for st in fs.listStatus(folder)]
        keys = [k for k in keys if k.isdigit()]
        if not keys:
            return None
        key = max(keys)
        return int(key), read_text(self.spark, f"{self.folder}/{key}") or ""


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder recursively; callers pass only paths they created themselves."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


class RoundTables:
    """Per-round tables of an iterative job, written in the shared folder and read back.

    Reading a written table back cuts both the lineage and the size estimates inherited from
    earlier rounds (a checkpoint keeps the estimates of the plan it came from, and repeated
    joins would multiply them round after round). A lost executor costs at most the current
    round. Tables of superseded rounds are removed as the job moves on; only folders created
    by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_dir(spark, label)
        self._made: list[str] = []
        self._n = 0

    def save(self, df, keep_previous: bool = False):
        path = f"{self.root}/r{self._n:05d}"
        self._n += 1
        df.write.mode("errorifexists").parquet(path)
        if not keep_previous and self._made:
            self._remove(self._made.pop())
        self._made.append(path)
        return self.spark.read.parquet(path)

    def drop_oldest(self) -> None:
        """Remove the oldest round table still held."""
        if len(self._made) > 1:
            self._remove(self._made.pop(0))

    def keep(self, df):
        """Save a table that later rounds keep reading (it is not removed by the next save)."""
        path = f"{self.root}/k{self._n:05d}"
        self._n += 1
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        remove_path(self.spark, path)
