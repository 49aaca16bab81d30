"""Session helpers: UTC time, scratch space for written tables, file listings."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are epoch milliseconds in UTC and every derived calendar part
    (hour, day, weekday, ...) is defined in UTC, so each job calls this first.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the only place jobs write tables of
    their own).  In local mode, when nothing is set, a fresh folder is created
    and registered so that ``DataFrame.checkpoint()`` works too.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        # A remote (Connect) session: the setting is all there is.
        if configured:
            return configured
        if str(spark.conf.get("spark.master", "")).startswith("local"):
            spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="starloom-"))
            return spark.conf.get("spark.checkpoint.dir")
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(path: str) -> bool:
    scheme = re.match(r"^([A-Za-z][A-Za-z0-9+.-]+):", path)
    return scheme is None or scheme.group(1).lower() == "file"


def _hadoop(spark: SparkSession, path: str):
    # Local paths are listed natively (one call instead of a JVM round trip per entry).
    sc = _context(spark)
    if sc is None or _is_local(path):
        return None, None
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether Spark keeps ``path`` on a local or mounted file system."""
    sc = _context(spark)
    if sc is None:
        return path.startswith("file:")
    fs = sc._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.getUri().getScheme() == "file"


def arrow_path(path: str):
    """The file system of a path (any URI scheme) and the path inside it, for use in tasks."""
    import pyarrow.fs as pafs
    if _is_local(path):
        return pafs.LocalFileSystem(), local_path(path)
    return pafs.FileSystem.from_uri(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the file system of the path (any URI scheme)."""
    fs, jpath = _hadoop(spark, path)
    if fs is not None:
        return bool(fs.exists(jpath))
    import pyarrow.fs as pafs
    afs, inner = arrow_path(path)
    return afs.get_file_info(inner).type != pafs.FileType.NotFound


def _listing(spark: SparkSession, path: str, recursive: bool = False) -> list[tuple[str, str, bool]]:
    """(full path, name, is_dir) of the entries below ``path``."""
    fs, jpath = _hadoop(spark, path)
    if fs is not None:
        if recursive:
            it, out = fs.listFiles(jpath, True), []
            while it.hasNext():
                p = it.next().getPath()
                out.append((p.toString(), p.getName(), False))
            return out
        return [(st.getPath().toString(), st.getPath().getName(), bool(st.isDirectory()))
                for st in fs.listStatus(jpath)]
    import pyarrow.fs as pafs
    afs, inner = arrow_path(path)
    infos = afs.get_file_info(pafs.FileSelector(inner, recursive=recursive))
    prefix = path[: len(path) - len(inner)] if path.endswith(inner) else ""
    return [(prefix + i.path, i.base_name, i.type == pafs.FileType.Directory) for i in infos
            if not (recursive and i.type == pafs.FileType.Directory)]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    return sorted(name for _, name, is_dir in _listing(spark, path) if is_dir)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly inside ``path`` (sorted)."""
    if not path_exists(spark, path):
        return []
    return sorted(full for full, _, is_dir in _listing(spark, path) if not is_dir)


def list_files_recursive(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of all files below ``path`` ending in ``suffix`` (file-system metadata only)."""
    if not path_exists(spark, path):
        return []
    return sorted(full for full, name, _ in _listing(spark, path, recursive=True)
                  if name.endswith(suffix) and not name.startswith((".", "_")))


def run_parallel(*tasks) -> list:
    """Run independent Spark actions from threads so the scheduler can overlap their jobs.

    Each task is a no-argument callable; results come back in order and the
    first failure is raised after all tasks have finished.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size in bytes of the files below ``paths`` (file-system metadata only)."""
    total = 0
    for p in paths:
        fs, jpath = _hadoop(spark, p)
        if fs is not None:
            if fs.exists(jpath):
                total += fs.getContentSummary(jpath).getLength()
            continue
        import pyarrow.fs as pafs
        afs, inner = arrow_path(p)
        info = afs.get_file_info(inner)
        if info.type == pafs.FileType.File:
            total += info.size
        elif info.type == pafs.FileType.Directory:
            total += sum(i.size or 0 for i in afs.get_file_info(pafs.FileSelector(inner, recursive=True))
                         if i.type == pafs.FileType.File)
    return int(total)


def size_shuffle_partitions(spark: SparkSession, paths: list[str], bytes_per_partition: int = 256 << 20,
                            expansion: float = 2.0) -> int:
    """Set ``spark.sql.shuffle.partitions`` so a shuffle partition holds about ``bytes_per_partition``.

    Compressed Parquet grows when decoded, hence ``expansion``.  The setting is
    only ever raised (AQE coalesces partitions that turn out small), and AQE's
    advisory size is aligned with the same target so skewed partitions are
    split at that size.
    """
    wanted = int(input_bytes(spark, paths) * expansion / bytes_per_partition) + 1
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(current, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(bytes_per_partition))
    return n
