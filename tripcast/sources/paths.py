"""Path checks through Hadoop's file-system API, so they work on any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    qa, qb = qualified(spark, a), qualified(spark, b)
    return qa == qb or qa.startswith(qb + "/") or qb.startswith(qa + "/")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging copy); never call it on a caller's path."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _fs_path(spark, source)
    if not fs.rename(p, _fs_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def swap_in(spark: SparkSession, replacements: list[tuple[str, str]], suffix: str) -> None:
    """Rename each finished folder to its live path, keeping what was there as ``<live path>.<suffix>``.

    If a rename fails, all earlier ones are undone in reverse order and the error is raised.
    """
    done = []
    try:
        for finished, live in replacements:
            live = live.rstrip("/")
            steps = [(live, f"{live}.{suffix}")] if exists(spark, live) else []
            for step in [*steps, (finished, live)]:
                _rename(spark, *step)
                done.append(step)
    except Exception:
        for source, target in reversed(done):
            _rename(spark, target, source)
        raise


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in a folder (hidden and marker files left out)."""
    fs, p = _fs_path(spark, path)
    return sorted(
        str(s.getPath().getName())
        for s in fs.listStatus(p)
        if s.isFile() and not str(s.getPath().getName()).startswith(("_", "."))
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
