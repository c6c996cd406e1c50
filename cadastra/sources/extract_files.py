"""Source extracts as delimited text files, with the headers they come with.

An extract is a file, or a folder of files that continue each other in the order of
their names.  Its lines carry no number, so a line's place in the extract is found
from the stretch of the file that was read and the line's place in that stretch; no
line moves for it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.session import staged
from cadastra.sources import raw as R
from cadastra.sources.paths import path_exists

#: Headers of the sale extract, by the column they fill.  The other extracts use
#: their column names as headers.
SALE_HEADERS = {
    "code_departement": "Code departement",
    "code_commune": "Code commune",
    "code_type_local": "Code type local",
    "type_local": "Type local",
    "no_voie": "No voie",
    "btq": "B/T/Q",
    "type_de_voie": "Type de voie",
    "voie": "Voie",
    "code_postal": "Code postal",
    "surface_carrez_du_1er_lot": "Surface Carrez du 1er lot",
    "surface_reelle_bati": "Surface reelle bati",
    "nombre_pieces_principales": "Nombre pieces principales",
    "no_disposition": "No disposition",
    "date_mutation": "Date mutation",
    "nature_mutation": "Nature mutation",
    "valeur_fonciere": "Valeur fonciere",
    "nombre_de_lots": "Nombre de lots",
}


def headers(name: str) -> dict[str, str]:
    """Headers of the required columns of extract ``name``."""
    return SALE_HEADERS if name == "dvf" else {c: c for c in R.REQUIRED[name]}


def _with_place(lines: DataFrame) -> DataFrame:
    """Number the staged lines 1, 2, ... through all files."""
    stretches = lines.groupBy("file", "start").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    # One row for each stretch of a file that one task read.
    ahead = F.sum("n").over(Window.orderBy("file", "start")) - F.col("n")
    stretches = staged(stretches.select("file", "start", (ahead - F.col("first") + 1).alias("shift")),
                       "stretches")
    return lines.join(stretches, ["file", "start"]).withColumn(
        R.ROW, F.col("at") + F.col("shift")).drop("file", "start", "at", "shift")


def read_extract(spark: SparkSession, path: str, name: str, separator: str = ";") -> DataFrame:
    """The required columns of one extract as text, with ``source_row``.

    Columns may stand in any order, the same in all files of an extract; each file
    has its header.  Empty cells are null.  Columns that are not required, the buyer's
    name among them, are never read.  Raises when the path is missing
    (``FileNotFoundError``) or headers are (``MissingColumnsError``, naming them).
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    try:
        # With enforceSchema off, a file whose header differs from the first one's fails.
        frame = spark.read.options(header=True, sep=separator, escape='"', enforceSchema=False).csv(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise R.MissingColumnsError(f"no header in {path}") from error
    wanted = headers(name)
    R.require_columns(frame, wanted.values(), path)
    place = frame.metadataColumn("_metadata")
    lines = frame.select(
        *[frame[f"`{header}`"].alias(column) for column, header in wanted.items()],
        place["file_path"].alias("file"), place["file_block_start"].alias("start"),
        F.monotonically_increasing_id().alias("at"))
    return _with_place(staged(lines, f"extract-{name}"))


def read_extracts(spark: SparkSession, paths: Mapping[str, str], separator: str = ";"
                  ) -> dict[str, DataFrame]:
    """The three extracts, named as in ``raw.REQUIRED``, ready for preparation."""
    missing = [name for name in R.REQUIRED if name not in paths]
    missing += [path for path in paths.values() if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(", ".join(missing))
    return R.ingest({name: read_extract(spark, paths[name], name, separator) for name in R.REQUIRED})
