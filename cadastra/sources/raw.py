"""Raw extracts: the sale lines, the geography and the municipal population.

Every cell is read as text; ``source_row`` keeps each row's position in its
extract and is the only row order the jobs rely on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW = "source_row"

# Source names in reporting order, with their required columns.
REQUIRED: dict[str, tuple[str, ...]] = {
    "dvf": ("code_departement", "code_commune", "code_type_local",
            "type_local", "no_voie", "btq", "type_de_voie", "voie",
            "code_postal", "surface_carrez_du_1er_lot", "surface_reelle_bati",
            "nombre_pieces_principales", "no_disposition", "date_mutation",
            "nature_mutation", "valeur_fonciere", "nombre_de_lots"),
    "population": ("CODDEP", "CODCOM", "PMUN", "PCAP", "PTOT"),
    "geography": ("reg_code", "reg_nom", "dep_code", "dep_nom", "com_code",
                  "com_nom"),
}

# Default file names of the three extracts.
SOURCE_FILES = {"dvf": "dvf_source", "population": "population_source",
                "geography": "geo_source"}


class MissingColumnsError(ValueError):
    """A raw extract lacks required columns."""


def read_text_table(spark: SparkSession, path: str,
                    multiline: bool = False) -> DataFrame:
    """Read one extract with every cell as text (``source_row`` as bigint).

    Parquet keeps its stored types; CSV is read with a header and no type
    inference, so leading zeros survive.  CSV is read line by line so a
    large file splits over many tasks; ``multiline`` accepts quoted cells
    holding line breaks at the cost of one task per file.
    """
    if path.endswith(".csv") or path.endswith(".csv/"):
        frame = (spark.read.option("header", True).option("inferSchema", False)
                 .option("multiLine", multiline).option("escape", '"')
                 .csv(path))
    else:
        frame = spark.read.parquet(path)
    kinds = {c: "bigint" if c == ROW else "string" for c in frame.columns}
    # Columns of the right type keep their identity: Spark's planner repeats a
    # condition over many columns for every combination of renamed ones.
    frame = frame.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()
                               if frame.schema[c].dataType.simpleString() != kind})
    return spread(frame)


def spread(frame: DataFrame) -> DataFrame:
    """Spread a frame that arrives in fewer partitions than there are cores.

    Line-by-line cleaning is CPU-bound; an extract stored as one file with
    one row group would otherwise be cleaned by a single task.  Large
    extracts arrive in many partitions and are left as they are.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < cores:
        return frame.repartition(cores)
    return frame


def require_columns(frame: DataFrame, columns, source_name: str) -> None:
    """Fail naming the missing columns in sorted order."""
    missing = sorted(set(columns) - set(frame.columns))
    if missing:
        raise MissingColumnsError(
            f"missing columns in {source_name}: {', '.join(missing)}")


def drop_empty_rows(frame: DataFrame) -> DataFrame:
    """Drop rows whose every column other than ``source_row`` is null."""
    cells = [c for c in frame.columns if c != ROW]
    return frame.dropna(how="all", subset=cells) if cells else frame


def ingest(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Check required columns of the three extracts and drop empty rows."""
    out = {}
    for name, required in REQUIRED.items():
        if name not in frames or frames[name] is None:
            raise FileNotFoundError(f"raw source {name!r} is missing")
        require_columns(frames[name], required, name)
        out[name] = drop_empty_rows(frames[name])
    return out


def read_sources(spark: SparkSession, paths: Mapping[str, str]
                 ) -> dict[str, DataFrame]:
    """Read and check the three extracts from ``{"dvf": path, ...}``."""
    frames = {}
    for name in REQUIRED:
        if name not in paths:
            raise FileNotFoundError(f"no path given for raw source {name!r}")
        try:
            frames[name] = read_text_table(spark, paths[name])
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise FileNotFoundError(paths[name]) from exc
            raise
    return ingest(frames)


def source_paths(data_dir: str, ext: str = "parquet") -> dict[str, str]:
    base = data_dir.rstrip("/")
    return {name: f"{base}/{file}.{ext}" for name, file in SOURCE_FILES.items()}


def ingest_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows read and rows kept per extract, in the order dvf, population,
    geography."""
    parts = []
    for i, name in enumerate(REQUIRED):
        raw = read_text_table(spark, paths[name])
        require_columns(raw, REQUIRED[name], name)
        cells = [c for c in raw.columns if c != ROW]
        empty = F.lit(True)
        for c in cells:
            empty = empty & F.col(c).isNull()
        parts.append(raw.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_read"),
            F.count_if(~empty).cast("bigint").alias("rows_kept"))
            .select(F.lit(name).alias("source_name"), "rows_read",
                    "rows_kept", F.lit(i).alias("_ord")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("_ord").drop("_ord")


def buyer_free_sales(dvf: DataFrame) -> DataFrame:
    """Only ``source_row`` and the allow-listed sale columns, values as in
    the source, so buyer identity never leaves the extract."""
    require_columns(dvf, REQUIRED["dvf"], "dvf")
    return dvf.select(ROW, *REQUIRED["dvf"])
