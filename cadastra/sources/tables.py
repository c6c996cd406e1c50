"""Load the published model (one Parquet table per model table)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cadastra import contract
from cadastra.sources import snapshots
from cadastra.sources.paths import path_exists

# The region table is published under a plural file name.
DEFAULT_FILE_NAMES: Mapping[str, str] = {"region": "regions"}


class Model:
    """Lazy access to the seven model tables stored below one folder.

    ``model["bien"]`` returns the table as a DataFrame read from Parquet, so
    Catalyst prunes columns and pushes filters into each scan.  A missing
    table gives ``None`` from :meth:`get` so checks can report it.  Where the
    folder holds snapshots, the tables are those of the newest one.
    """

    def __init__(self, spark: SparkSession, base_dir: str,
                 file_names: Mapping[str, str] | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 declared: bool = True):
        self.spark = spark
        self.declared = declared
        self._inferred: dict[str, DataFrame | None] = {}
        self.base_dir = base_dir.rstrip("/") if base_dir else base_dir
        self.file_names = dict(DEFAULT_FILE_NAMES if file_names is None
                               else file_names)
        self._frames: dict[str, DataFrame | None] = dict(frames or {})
        self._folders = snapshots.folders(spark, self.base_dir) if self.base_dir else None

    @classmethod
    def from_frames(cls, spark: SparkSession,
                    frames: Mapping[str, DataFrame]) -> "Model":
        """A model over DataFrames built elsewhere (tests, raw preparation)."""
        model = cls(spark, "", {}, frames)
        for table in contract.TABLES:
            model._frames.setdefault(table, None)
        return model

    def paths(self, table: str) -> list[str]:
        """The folders or files that hold the table's rows; none if it is missing."""
        if self._folders is not None:
            return self._folders.get(table, [])
        path = f"{self.base_dir}/{self.file_names.get(table, table)}.parquet"
        return [path] if self.base_dir and path_exists(self.spark, path) else []

    def get(self, table: str) -> DataFrame | None:
        """The table read with its declared schema (no footer inference), or
        None when missing."""
        if table not in self._frames:
            paths = self.paths(table)
            reader = self.spark.read
            if self.declared and table in contract.SCHEMAS:
                reader = reader.schema(contract.SCHEMAS[table])
            self._frames[table] = reader.parquet(*paths) if paths else None
        return self._frames[table]

    def inferred(self, table: str) -> DataFrame | None:
        """The table with the columns and types its files really hold, for
        the checks that compare them with the contract."""
        if not self.base_dir:
            return self.get(table)
        if table not in self._inferred:
            paths = self.paths(table)
            self._inferred[table] = self.spark.read.parquet(*paths) if paths else None
        return self._inferred[table]

    def inferred_frames(self) -> dict[str, DataFrame | None]:
        return {t: self.inferred(t) for t in contract.TABLES}

    def __getitem__(self, table: str) -> DataFrame:
        frame = self.get(table)
        if frame is None:
            raise FileNotFoundError(f"model table {table!r} is missing")
        return frame

    def frames(self) -> dict[str, DataFrame | None]:
        return {t: self.get(t) for t in contract.TABLES}
