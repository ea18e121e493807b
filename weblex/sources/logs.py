"""Raw access-log folders: read every listed source folder as text, tagged by site and server."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.session import collect_bounded

# Most log sources a single job reads; the source list is configuration, not data.
MAX_SOURCES = 10_000
# Files may be copied with their old times or land after an outage; none is too old.
MAX_FILE_AGE = "36500d"


def source_folders(sources: DataFrame, root: str) -> list[tuple[str, str, str]]:
    """``(site, server, folder)`` for every listed source, with folders under ``root``."""
    rows = collect_bounded(sources.select("site", "server", "path"), MAX_SOURCES, "log sources")
    return [(r["site"], r["server"], f"{root.rstrip('/')}/{r['path'].lstrip('/')}") for r in rows]


def _glob(root: str, paths: list[str]) -> str:
    """One pattern for all source folders; unlike a list of paths it may name missing ones."""
    escaped = [re.sub(r"([\\*?\[\]{},])", r"\\\1", path) for path in paths]
    return f"{root}/{{{','.join(escaped)}}}"


def _tag_lines(lines: DataFrame, folders: list[tuple[str, str, str]], root: str) -> DataFrame:
    """Name the site and server of each line by the folder its file is in."""
    below = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", root).lstrip("/") + "/"
    sources = F.create_map(
        *[
            part
            for site, server, folder in folders
            for part in (
                F.lit(folder[len(root) + 1 :]),
                F.struct(F.lit(site).alias("site"), F.lit(server).alias("server")),
            )
        ]
    )
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    parent = F.regexp_replace(F.substring_index(file, below, -1), "/[^/]*$", "")
    return lines.select(sources[parent].alias("source"), F.col("value").alias("line")).select(
        "source.site", "source.server", "line"
    )


def read_log_folders(spark: SparkSession, sources: DataFrame, root: str, line_sep: str = "\n") -> DataFrame:
    """``site, server, line``: one row per text line in each listed source folder.

    Lines end at ``line_sep`` only, so other control characters stay inside the line. A folder
    that is empty or missing contributes no rows: object stores keep no empty folders.
    """
    root, folders = root.rstrip("/"), source_folders(sources, root)
    paths = [folder[len(root) + 1 :] for _, _, folder in folders]
    try:
        lines = spark.read.option("lineSep", line_sep).text(_glob(root, paths)) if paths else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = None
    if lines is None:
        return spark.createDataFrame([], "site string, server string, line string")
    return _tag_lines(lines, folders, root)


def read_log_stream(spark: SparkSession, sources: DataFrame, root: str, line_sep: str = "\n",
                    files_per_trigger: int | None = None) -> DataFrame:
    """Streaming version of ``read_log_folders``: new files landing in any listed folder are
    picked up once each (tracked in the query's checkpoint), however old they are.

    All folders are one source, so a restart accepts a changed or reordered source list.
    """
    root, folders = root.rstrip("/"), source_folders(sources, root)
    reader = spark.readStream.format("text").option("lineSep", line_sep).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(_glob(root, [folder[len(root) + 1 :] for _, _, folder in folders]))
    return _tag_lines(lines, folders, root)
