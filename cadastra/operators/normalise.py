"""From cleaned raw extracts to the seven model tables.

The builders return unordered tables; :func:`in_key_order` sorts one for
output (dimensions by key, facts by id), so checks that only aggregate never
pay for a global sort.

First-row-wins deduplication uses ``min_by(..., source_row)`` inside a
grouped aggregation, so it is exact whatever the partitioning and it
combines map-side (a region or a department holds thousands of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.functions import cleaning as C
from cadastra.session import staged
from cadastra.sources.raw import ROW

# Sale lines are counted in source_row ranges of this width; the table of these
# counts travels to all tasks.
BUCKET_ROWS = 1 << 14
# Lines that one task sorts or numbers, at most (and one range more): more lines take
# more tasks, not larger ones.
TASK_ROWS = 1 << 18


def rows_per_task(spark: SparkSession, rows: int) -> int:
    """How many of ``rows`` each task takes when all cores share them."""
    cores = max(1, spark.sparkContext.defaultParallelism)
    return max(1 << 10, min(TASK_ROWS, -(-rows // cores)))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows`` rows."""
    return -(-rows // rows_per_task(spark, rows)) or 1


def in_key_order(table: str, frame: DataFrame) -> DataFrame:
    """``frame`` sorted by the primary key of model table ``table``."""
    key = F.col(contract.PRIMARY_KEYS[table]).asc_nulls_first()
    if table not in contract.FACTS:
        return frame.orderBy(key)
    tasks = tasks_for(frame.sparkSession, frame.count())
    return frame.repartitionByRange(tasks, key).sortWithinPartitions(key)


def _first_by_row(frame: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: ``columns`` of the smallest source_row."""
    first = F.min_by(F.struct(*columns), F.col(ROW)).alias("_first")
    return (frame.where(F.col(key).isNotNull())
            .groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def dim_region(geo: DataFrame) -> DataFrame:
    """Regions: reg_code cleaned at width 2, the first row's name untouched."""
    frame = geo.select(ROW, C.clean_code("reg_code", 2).alias("code_region"),
                       F.col("reg_nom").alias("nom_region"))
    return _first_by_row(frame, "code_region", ["nom_region"])


def dim_departement(geo: DataFrame) -> DataFrame:
    """Departments with the first row's name and region code."""
    frame = geo.select(ROW,
                       C.clean_code("dep_code", 2).alias("code_departement"),
                       F.col("dep_nom").alias("nom_departement"),
                       C.clean_code("reg_code", 2).alias("code_region"))
    return _first_by_row(frame, "code_departement",
                         ["nom_departement", "code_region"])


def dim_commune(geo: DataFrame) -> DataFrame:
    """Communes: com_code cleaned at width 5; the first row's department and
    name win, so a later renamed repeat never does."""
    frame = geo.select(ROW, C.clean_code("com_code", 5).alias("id_commune"),
                       C.clean_code("dep_code", 2).alias("code_departement"),
                       F.col("com_nom").alias("nom_commune"))
    first = _first_by_row(frame, "id_commune",
                          ["code_departement", "nom_commune"])
    return first.select("id_commune", "code_departement",
                        C.last_three("id_commune").alias("code_commune"),
                        "nom_commune")


def dim_population(population: DataFrame, commune: DataFrame) -> DataFrame:
    """Populations of known communes, the first row per commune winning.

    Unknown communes are dropped by a semi-join against the (bounded)
    commune ids before the deduplication.
    """
    frame = population.select(
        ROW, C.commune_key("CODDEP", "CODCOM").alias("id_commune"),
        C.clean_integer("PMUN").alias("population_municipale"),
        C.clean_integer("PCAP").alias("population_comptee_a_part"),
        C.clean_integer("PTOT").alias("population_totale"))
    known = frame.join(commune.select("id_commune"),
                       "id_commune", "left_semi")
    return _first_by_row(known, "id_commune",
                         ["population_municipale", "population_comptee_a_part",
                          "population_totale"])


def with_commune_key(dvf: DataFrame) -> DataFrame:
    """Sale lines with the commune id that ``commune_key`` gives them."""
    parts = C.with_clean_text(dvf.withColumns(
        {"_dep": F.col("code_departement"), "_com": F.col("code_commune")}), ("_dep", "_com"))
    return parts.withColumn("id_commune", F.concat_ws(
        "", C.parse_code("_dep", 2), C.parse_code("_com", 3))).drop("_dep", "_com")


def known_commune_flags(dvf: DataFrame, commune: DataFrame) -> DataFrame:
    """Each sale line's commune id and whether the geography knows it.

    Comparison is exact text, so ``971101`` (three-digit department) never
    matches a five-character ``97101``.
    """
    known = (commune.select("id_commune").distinct()
             .withColumn("_known", F.lit(True)))
    return (with_commune_key(dvf).select(ROW, "id_commune")
            .join(known, "id_commune", "left")
            .select(ROW, "id_commune",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("kept")))


def kept_sales(dvf: DataFrame, commune: DataFrame) -> DataFrame:
    """Sale lines whose commune is known, with their ``id_commune``."""
    return with_commune_key(dvf).join(
        commune.select("id_commune"), "id_commune", "left_semi")


def rejected_sales(dvf: DataFrame, commune: DataFrame) -> DataFrame:
    """Sale lines whose commune is unknown (returned, not only counted)."""
    return with_commune_key(dvf).join(
        commune.select("id_commune"), "id_commune", "left_anti")


def dim_property_type(lines: DataFrame) -> DataFrame:
    """One row per type code; the greatest label in code-point order wins,
    an empty one falls back to the fixed label of the code.

    ``lines`` are cleaned sale lines (see :func:`clean_sale_lines`).
    """
    frame = lines.select(
        "code_type_local",
        F.coalesce(F.col("libelle_type_local"), F.lit("")).alias("_label"))
    return (frame.where(F.col("code_type_local").isNotNull())
            .distinct()  # few labels are left to compare for each code
            .groupBy("code_type_local").agg(F.max("_label").alias("_label"))
            .select("code_type_local",
                    C.type_label("code_type_local", "_label")
                    .alias("libelle_type_local")))


def number_rows(frame: DataFrame, id_column: str = "id_vente",
                bucket_rows: int | None = None) -> DataFrame:
    """Number rows 1..N by ``source_row`` without gaps, in parallel.

    Rows are counted in fixed ``source_row`` ranges.  The running sum of these counts
    deals the ranges out to tasks of about equal size and gives each task its first
    number.  No step sorts all rows in one task and nothing is collected.  The rows
    come in the order of their numbers.
    """
    spark = frame.sparkSession
    bucketed = frame.withColumn("_bucket", F.floor(F.col(ROW) / F.lit(bucket_rows or BUCKET_ROWS)))
    counts = staged(bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_bucket").isNotNull()), "line-counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    each = rows_per_task(spark, total)
    ahead = F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")
    dealt = (counts.select("_bucket", ahead.alias("_ahead"))
             .withColumn("_task", F.floor(F.col("_ahead") / F.lit(each)).cast("int"))
             .withColumn("_offset", F.min("_ahead").over(Window.partitionBy("_task")))
             .drop("_ahead"))
    # One row per source_row range: small by construction.
    return (bucketed.join(F.broadcast(dealt), "_bucket")
            .repartitionById(total // each + 1, "_task")
            .withColumn(id_column, (F.col("_offset") + F.row_number().over(
                Window.partitionBy("_task").orderBy(ROW))).cast("bigint"))
            .drop("_bucket", "_task", "_offset"))


def clean_sale_lines(kept: DataFrame) -> DataFrame:
    """Every cleaned column the property, sale and type tables need, computed
    line by line in the scan tasks (before any numbering shuffle)."""
    texts = C.with_clean_text(kept, [c for c in kept.columns if c not in (ROW, "id_commune")])
    return texts.select(
        ROW, "id_commune",
        C.parse_integer("no_voie").alias("numero_voie"), "btq",
        F.col("type_de_voie").alias("type_voie"), "voie",
        C.parse_code("code_postal", 5).alias("code_postal"),
        C.parse_decimal("surface_carrez_du_1er_lot", 10).alias("surface_carrez"),
        C.parse_decimal("surface_reelle_bati", 10).alias("surface_reelle_bati"),
        C.parse_integer("nombre_pieces_principales")
        .alias("nombre_pieces_principales"),
        C.parse_integer("code_type_local").alias("code_type_local"),
        F.col("type_local").alias("libelle_type_local"),
        C.parse_integer("no_disposition").alias("numero_disposition"),
        C.parse_date("date_mutation").alias("date_mutation"),
        "nature_mutation",
        C.parse_decimal("valeur_fonciere", 14).alias("valeur_fonciere"),
        C.parse_integer("nombre_de_lots").alias("nombre_lots"))


PROPERTY_COLUMNS = ("id_commune", "numero_voie", "btq", "type_voie", "voie",
                    "code_postal", "surface_carrez", "surface_reelle_bati",
                    "nombre_pieces_principales", "code_type_local")
SALE_COLUMNS = ("numero_disposition", "date_mutation", "nature_mutation",
                "valeur_fonciere", "nombre_lots")


def fact_property(numbered: DataFrame, id_column: str = "id_vente"
                  ) -> DataFrame:
    """Property rows of numbered, cleaned sale lines, sorted by id."""
    return numbered.select(F.col(id_column).alias("id_bien"),
                           *PROPERTY_COLUMNS)


def fact_sale(numbered: DataFrame, id_column: str = "id_vente") -> DataFrame:
    """Sale rows of numbered, cleaned sale lines (``id_vente = id_bien``)."""
    return numbered.select(F.col(id_column).alias("id_vente"),
                           F.col(id_column).alias("id_bien"),
                           *SALE_COLUMNS)
