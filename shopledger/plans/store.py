"""A folder of tables that readers never see half-written.

Each write of a table goes to a new version folder below
``<root>/<name>/``; only after Spark has committed that write is a commit
record appended to ``<root>/<name>/_commits``.  Readers take the newest
committed version, so a job that stops midway leaves the previous version in
place, and rerunning it simply commits a fresh version.  Commit records may
carry a ``tag`` (for example a streaming batch id) so that a restarted job can
tell which of its writes already landed.  ``append`` commits a part instead of
a whole version; a read returns the newest whole version plus every part
committed after it.  Tags may share a folder (``stream/0``, ``stream/1``): a part
appended with ``redo`` takes the place of all parts of its folder, for a job
that had to decide its earlier batches again.

``drop`` commits that a table is gone (reads and ``exists`` then see no
table) without deleting any file.

A table that was never written through the store but exists as a plain
``<base>/<name>.parquet`` file or folder (``base`` defaults to the root) is
read as is, and parts appended to it add to it, which lets the store sit on
top of an existing extract without copying it.  Old versions are kept; the store never
deletes anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("kind", T.StringType()),
])


def tag_folder(tag: str) -> str:
    return tag.rsplit("/", 1)[0] + "/"


def _carries(record: dict, tag: str) -> bool:
    """Whether a commit has ``tag``, or a tag in it if ``tag`` is a folder (ends in ``/``)."""
    own = record["tag"]
    return own == tag or (own is not None and tag.endswith("/") and own.startswith(tag))


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        """``base``: a folder of plain ``<name>.parquet`` tables the store starts from (read only)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = (base or root).rstrip("/")
        # Commit records per table as this instance knows them: read from the log
        # once, then extended by this instance's own commits (one writer per store).
        self._known: dict[str, list] = {}
        self._plain: dict[str, bool] = {}

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _plain_path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self._commits_path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _records(self, name: str) -> list:
        if name not in self._known:
            commits = self.commits(name)
            self._known[name] = ([] if commits is None else
                                 [r.asDict() for r in commits.orderBy("committed_at", "version").collect()])
        return self._known[name]

    def _ordered(self, name: str, without_tag: str | None = None) -> list:
        records = self._records(name)
        if without_tag is not None:
            records = [r for r in records if not _carries(r, without_tag)]
        return records

    def _plain_exists(self, name: str) -> bool:
        if name not in self._plain:
            try:
                self.spark.read.parquet(self._plain_path(name)).schema
                self._plain[name] = True
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._plain[name] = False
        return self._plain[name]

    def live_paths(self, name: str, without_tag: str | None = None) -> list[str]:
        """Folders making up the current contents: the newest whole version and later parts.

        ``without_tag`` leaves out the commits carrying that tag, or any tag of
        that folder, giving the contents as they were before a tagged job wrote.
        """
        records = self._ordered(name, without_tag)
        parts: list[dict] = []
        if (not records or records[0]["kind"] in ("append", "redo")) and self._plain_exists(name):
            parts = [{"version": self._plain_path(name), "tag": None}]
        for record in records:
            if record["kind"] == "append":
                parts.append(record)
            elif record["kind"] == "redo":
                parts = [p for p in parts if not _carries(p, tag_folder(record["tag"]))] + [record]
            elif record["kind"] == "drop":
                parts = []
            else:
                parts = [record]
        return [p["version"] for p in parts]

    def latest_version(self, name: str) -> str | None:
        records = [r for r in self._ordered(name) if r["kind"] not in ("append", "redo")]
        return records[-1]["version"] if records and records[-1]["kind"] != "drop" else None

    def has_tag(self, name: str, tag: str) -> bool:
        return any(r["tag"] == tag for r in self._records(name))

    def exists(self, name: str) -> bool:
        records = self._ordered(name)
        if records:
            return records[-1]["kind"] != "drop"
        return self._plain_exists(name)

    def read(self, name: str, schema: T.StructType | None = None, without_tag: str | None = None) -> DataFrame:
        paths = self.live_paths(name, without_tag)
        # Parts may have been written before a column was added; no part's column is lost.
        reader = self.spark.read.option("mergeSchema", "true") if schema is None else self.spark.read.schema(schema)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no data in {self.root}")
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*paths)

    def read_tagged(self, name: str, tag: str) -> DataFrame:
        """The rows committed under ``tag``."""
        return self.spark.read.parquet(*[r["version"] for r in self._records(name) if r["tag"] == tag])

    def _commit(self, name: str, version: str, stamp: dt.datetime, tag: str | None, kind: str) -> None:
        known = self._records(name)
        row = (version, stamp.replace(tzinfo=None), tag, kind)
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            self._commits_path(name))
        known.append(dict(zip(COMMIT_SCHEMA.fieldNames(), row)))

    def _new_folder(self, name: str) -> tuple[str, dt.datetime]:
        stamp = dt.datetime.now(dt.timezone.utc)
        return f"{self.root}/{name}/v-{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", stamp

    def write(self, df: DataFrame, name: str, tag: str | None = None, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> str:
        """Write ``df`` as the new whole version of ``name`` and commit it; returns its folder."""
        version, stamp = self._new_folder(name)
        df.write.format(fmt).options(**(options or {})).save(version)
        self._commit(name, version, stamp, tag, "replace")
        return version

    def drop(self, name: str, tag: str | None = None) -> None:
        """Commit that ``name`` no longer exists; its folders stay on disk untouched."""
        if self.exists(name):
            version, stamp = self._new_folder(name)
            self._commit(name, version, stamp, tag, "drop")

    def append(self, df: DataFrame, name: str, tag: str | None = None, redo: bool = False) -> str:
        """Commit ``df`` as rows added to ``name``; returns the part's folder.

        With ``redo`` the rows take the place of all parts whose tags share the folder of ``tag``.
        """
        version, stamp = self._new_folder(name)
        df.write.parquet(version)
        self._commit(name, version, stamp, tag, "redo" if redo else "append")
        return version
