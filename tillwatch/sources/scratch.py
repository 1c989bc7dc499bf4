"""Scratch directories on the cluster's shared storage."""

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

from tillwatch.sources.files import Location


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without: it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A scratch directory on shared storage, uniquely named to isolate it from other writers."""

    def __init__(self, spark: SparkSession, prefix: str):
        name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(
            spark, posixpath.join(get_shared_folder(spark), "tillwatch", name)
        )

    def discard(self) -> None:
        """Delete the directory recursively. Call this only after all readers have finished."""
        fs, path = self._resolve()
        fs.delete(path, True)
