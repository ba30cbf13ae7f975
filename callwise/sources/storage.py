"""Where job outputs live, and how they are replaced whole.

Tables are written under the shared folder the cluster names in
``spark.checkpoint.dir`` (override with ``spark.callwise.output.dir``). A
table is a folder of versions: every write goes to a new version folder, and
Spark's commit protocol drops ``_SUCCESS`` into it only once all tasks have
committed. Readers take the newest version holding ``_SUCCESS``, so a stopped
or failed write is never seen and a rerun replaces the table whole. Older
versions stay for audit until a retention job removes them.

Streams write each micro-batch to a new attempt folder (``BatchFolders``);
readers take one committed attempt per batch. Nothing here deletes or
overwrites earlier output.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.callwise.output.dir"
_SUCCESS = "_SUCCESS"
_COMMIT = "_commit"
GROUP_MARKER = f"{_COMMIT}/{_SUCCESS}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for outputs and checkpoints."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or spark.callwise.output.dir) to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop path object and file system for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_fs(spark, path)
    return fs.exists(p)


def gathered(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt so that a write split by ``column`` makes few files per value; Spark still
    shares a frequent value between tasks."""
    return df.hint("rebalance", F.col(column))


class TableStore:
    """Named tables under one root folder, replaced whole on every write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str, namespace: str = "tables") -> "TableStore":
        """A store for outputs derived from the input tables in ``data_dir``."""
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"{shared_dir(spark)}/callwise/{namespace}/{tag}-{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, split_by: str | None = None, upto: int | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return the rows written.

        With ``split_by``, each value of that column gets a folder of its own. ``upto`` is the last
        stream batch that the version holds; it is part of the version's name, so both are seen together.
        """
        version = f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if upto is not None:
            version += f"-upto{upto}"
        return self._write_new(version, df, split_by)

    def _write_new(self, path: str, df: DataFrame, split_by: str | None) -> DataFrame:
        if split_by is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            df.write.mode("errorifexists").partitionBy(split_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def folders(self, dataset: str, split_by: str) -> dict[str, str]:
        """The folder of each value of ``split_by`` in the dataset at path ``dataset``.

        Rows read from such a folder lack the column that names it.
        """
        p, fs = hadoop_fs(self.spark, dataset)
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return {n.split("=", 1)[1]: f"{dataset}/{n}" for n in names if n.startswith(f"{split_by}=")}

    def newest_folders(self, datasets: list[str], split_by: str) -> dict[str, str]:
        """As ``folders``, each value's folder being that of the first of ``datasets`` that has one."""
        found: dict[str, str] = {}
        for dataset in datasets:
            found = self.folders(dataset, split_by) | found
        return found

    def write_group(self, name: str, parts: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
                    split_by: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Write several datasets as one version of ``name``, visible together.

        Parts are written in order under the new version folder; a part given
        as a function is built from the parts already written (read back from
        their files), so it reuses their results instead of recomputing
        them. ``split_by`` names the parts to split into folders and their column. A final empty commit marker makes the version visible, so a
        reader sees all parts of a version or none of them.
        """
        version = f"{self.path(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        written: dict[str, DataFrame] = {}
        for part, df in parts.items():
            frame = df(dict(written)) if callable(df) else df
            written[part] = self._write_new(f"{version}/{part}", frame, (split_by or {}).get(part))
        self.spark.range(0).write.mode("errorifexists").parquet(f"{version}/{_COMMIT}")
        return written

    def committed_versions(self, name: str, marker: str = _SUCCESS) -> list[str]:
        """Paths of the committed versions of ``name``, newest first."""
        p, fs = hadoop_fs(self.spark, self.path(name))
        if not fs.exists(p):
            return []
        names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
        return [f"{self.path(name)}/{v}" for v in names
                if v.startswith("v") and fs.exists(hadoop_fs(self.spark, f"{self.path(name)}/{v}/{marker}")[0])]

    def current_version(self, name: str, marker: str = _SUCCESS) -> str | None:
        """Path of the newest committed version of ``name``, or None."""
        versions = self.committed_versions(name, marker)
        return versions[0] if versions else None

    def upto(self, name: str) -> int:
        """The last stream batch that the current version of ``name`` holds, -1 if there is none."""
        found = re.search(r"-upto(\d+)$", self.current_version(name) or "")
        return int(found[1]) if found else -1

    def has_part(self, version: str, part: str) -> bool:
        """Whether the committed group version at ``version`` holds ``part``."""
        p, fs = hadoop_fs(self.spark, f"{version}/{part}/{_SUCCESS}")
        return fs.exists(p)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)


class BatchFolders:
    """Per-batch output of a stream under one root, never overwritten.

    Batch ``n`` is written to ``<root>/batch=<n>/attempt=<id>``; a replayed
    batch writes a new attempt beside the old one. Readers take, per batch,
    the newest attempt holding Spark's ``_SUCCESS`` marker. All committed
    attempts of a batch hold the same rows, because a replay reads the same
    input offsets and the same operator state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = f"a{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/batch={batch_id}/attempt={attempt}")

    def committed(self, after: int = -1) -> list[tuple[int, str]]:
        """(batch, newest committed attempt path) for batches after ``after``."""
        root, fs = hadoop_fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for b in fs.listStatus(root):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith("batch=")):
                continue
            batch = int(name.split("=", 1)[1])
            if batch <= after:
                continue
            attempts = sorted((a.getPath().getName() for a in fs.listStatus(b.getPath()) if a.isDirectory()),
                              reverse=True)
            for a in attempts:
                path = f"{self.root}/{name}/{a}"
                if a.startswith("attempt=") and fs.exists(hadoop_fs(self.spark, f"{path}/{_SUCCESS}")[0]):
                    out.append((batch, path))
                    break
        return sorted(out)

    def read(self, after: int = -1, schema=None) -> DataFrame | None:
        """Rows of the committed batches after ``after``, with a ``batch``
        column; an empty frame of ``schema`` (or None) when there are none."""
        found = self.committed(after)
        if not found:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))
        rows = self.spark.read.option("basePath", self.root).parquet(*[p for _, p in found])
        return rows.drop("attempt")
