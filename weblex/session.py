"""Session-level helpers: building a session, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a reference list (labels, label pairs, log sources, stop words)
# may hold before we refuse to ship it to every task.
SMALL_TABLE_MAX_ROWS = 100_000


def build_session(
    master: str | None = None,
    app_name: str = "weblex",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on.

    AQE stays on so joins against the per-word model tables become broadcast joins when
    their measured size allows it and skewed partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: jobs store tables and streaming state there,
    so it has to survive the loss of any executor. Only in local mode, where every task
    runs in one process, an unset value is replaced by a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="weblex-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/weblex/{job}-{uuid.uuid4().hex[:12]}"


def checked_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame is returned
    unchanged, so the join falls back to a shuffle join (or AQE's own size-based choice).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def collect_bounded(df: DataFrame, max_rows: int = SMALL_TABLE_MAX_ROWS, what: str = "rows"):
    """Collect a reference list that is known to be small, refusing if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {what}, found more")
    return rows


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage, so later stages restart from stored
    files instead of recomputing, and a lost executor costs only the tasks of one stage.
    The write fails if ``path`` already exists: stored stages go to fresh folders
    (``new_run_dir``), and existing data is never replaced.
    """
    # Folder names can't tell an empty text from null, so texts stay in the files as well.
    texts = [c for c in partition_by or () if dict(df.dtypes)[c] == "string"]
    folders = [f"{c}_folder" if c in texts else c for c in partition_by or ()]
    writer = df.select("*", *[F.col(c).alias(f"{c}_folder") for c in texts]).write.mode("errorifexists")
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)
    # Partition columns come back last; restore the written column order. The schema keeps the
    # types of partition columns and lets a table without rows be read.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Independent table writes submitted at once by ``store_tables``.
PARALLEL_WRITES = 4


def store_tables(
    tables: dict[str, DataFrame | tuple[DataFrame, list[str]]], parallel: int = PARALLEL_WRITES
) -> dict[str, DataFrame]:
    """Store several independent tables (``path -> frame`` or ``path -> (frame, partition
    columns)``) as ``store_table`` does, with up to ``parallel`` Spark jobs submitted at once;
    returns the tables read back, by path.

    Small jobs spend much of their time in planning and scheduling. Running independent ones
    side by side keeps the executors busy meanwhile; large ones simply share the cluster.
    The first failure is raised once all writes have ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {path: pool.submit(_store_one, path, spec) for path, spec in tables.items()}
        return {path: future.result() for path, future in futures.items()}


def _store_one(path: str, spec: DataFrame | tuple[DataFrame, list[str]]) -> DataFrame:
    df, partition_by = spec if isinstance(spec, tuple) else (spec, None)
    return store_table(df, path, partition_by=partition_by)
