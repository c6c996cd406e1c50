"""Market analyses over the seven-table model.

Shared rules:

* every join is an inner equality join, so repeated rows multiply and null
  or orphan keys drop out;
* *priced* rows have a sale value and a built area above zero;
* a price per square metre is a ratio of sums (sum of values over sum of
  areas), never a mean of ratios, rounded half up to two places exactly.

Plan shape: the small dimensions (regions, departments, communes, types,
populations) are joined to ``bien`` first with size-checked broadcasts, which
keeps those joins map-side; ``bien`` and ``vente`` are then joined once on
``id_bien`` (the only shuffle join, on narrow projections), and aggregation
runs partial-then-final so a hot commune never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.functions.rounding import exact_ratio, ratio_round2
from cadastra.sources.tables import Model

APARTMENT = "Appartement"
HOUSE = "Maison"


def _date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _types(model: Model, label: str) -> DataFrame:
    """Type codes carrying exactly ``label`` (case-sensitive)."""
    return (model["type_local"]
            .where(F.col("libelle_type_local") == F.lit(label))
            .select("code_type_local"))


def _with_geo(model: Model, frame: DataFrame, level: str,
              departments: Sequence[str] | None = None,
              region: str | None = None) -> DataFrame:
    """Join ``frame`` (which carries ``id_commune``) to its commune, its
    department and, for ``level='region'``, its region.

    Spark broadcasts each dimension that is small enough, so the joins then
    stay map-side in one stage; repeated dimension rows multiply as an
    inner join must.  Department and region filters are applied to the
    dimensions before they are broadcast.
    """
    commune = model["commune"].select("id_commune", "code_departement",
                                      "nom_commune")
    departement = model["departement"].select(
        "code_departement", "nom_departement", "code_region")
    if departments is not None:
        wanted = list(departments)
        commune = commune.where(F.col("code_departement").isin(wanted))
        departement = departement.where(
            F.col("code_departement").isin(wanted))
    if region is not None:
        departement = departement.where(F.col("code_region") == F.lit(region))
    joined = frame.join(commune, "id_commune").join(departement, "code_departement")
    if level == "region":
        regions = model["region"].select("code_region", "nom_region")
        if region is not None:
            regions = regions.where(F.col("code_region") == F.lit(region))
        joined = joined.join(regions, "code_region")
    return joined


def _named(model: Model, table: str, code: str, name: str) -> DataFrame:
    """Distinct (code, name) pairs of a dimension with the number of rows
    carrying each, for attaching names after aggregation; multiplying an
    additive measure by that number gives what an inner join of every
    dimension row would give."""
    dim = model[table].select(code, name)
    return dim.groupBy(code, name).agg(F.count(F.lit(1)).alias("_copies"))


def _with_parent_code(model: Model, frame: DataFrame, level: str) -> DataFrame:
    """Join ``frame`` (with ``id_commune``) to its commune and, for
    ``level='region'``, its department's region code; keep only rows whose
    top-level code exists in the dimension (a broadcast semi-join, so names
    are attached after aggregation and never travel through the shuffle)."""
    commune = model["commune"].select("id_commune", "code_departement")
    joined = frame.join(commune, "id_commune")
    if level == "region":
        departement = model["departement"].select("code_departement",
                                                  "code_region")
        joined = joined.join(departement, "code_departement")
        codes = model["region"].select("code_region")
        return joined.join(codes, "code_region", "left_semi")
    codes = model["departement"].select("code_departement")
    return joined.join(codes, "code_departement", "left_semi")


# --------------------------------------------------------------------------
# Counts of apartment sales


def apartment_sales_count(model: Model, label: str = APARTMENT,
                          start=contract.PERIOD_START,
                          end=contract.PERIOD_END) -> DataFrame:
    """Number of sales of properties of type ``label`` dated in [start, end]."""
    bien = (model["bien"].select("id_bien", "code_type_local")
            .join(_types(model, label), "code_type_local")
            .select("id_bien"))
    vente = (model["vente"]
             .where(F.col("date_mutation").between(_date(start), _date(end)))
             .select("id_bien"))
    return (vente.join(bien, "id_bien")
            .agg(F.count(F.lit(1)).alias("nombre_appartements_vendus")))


def apartment_sales_by_region(model: Model, label: str = APARTMENT,
                              start=contract.PERIOD_START,
                              end=contract.PERIOD_END) -> DataFrame:
    """Sales of type ``label`` in [start, end] per region, largest first."""
    bien = (model["bien"].select("id_bien", "id_commune", "code_type_local")
            .join(_types(model, label), "code_type_local"))
    bien = (_with_parent_code(model, bien, "region")
            .select("id_bien", "code_region"))
    vente = (model["vente"]
             .where(F.col("date_mutation").between(_date(start), _date(end)))
             .select("id_bien"))
    counts = (vente.join(bien, "id_bien").groupBy("code_region")
              .agg(F.count(F.lit(1)).alias("_n"))
              .join(_named(model, "region", "code_region", "nom_region"),
                    "code_region")
              .select("code_region", "nom_region",
                      (F.col("_n") * F.col("_copies"))
                      .alias("nombre_ventes_appartements")))
    return (counts.orderBy(F.col("nombre_ventes_appartements").desc(),
                           F.col("code_region").asc(),
                           F.col("nom_region").asc_nulls_first())
            .select("nom_region", "nombre_ventes_appartements"))


def apartment_room_share(model: Model, label: str = APARTMENT,
                         start=contract.PERIOD_START,
                         end=contract.PERIOD_END) -> DataFrame:
    """Share of ``label`` sales in [start, end] per number of main rooms.

    A null room count is its own group and counts in the total.  The total
    is a window over the grouped rows (a handful of room counts), never over
    the sales themselves.
    """
    bien = (model["bien"]
            .select("id_bien", "code_type_local", "nombre_pieces_principales")
            .join(_types(model, label), "code_type_local")
            .select("id_bien", "nombre_pieces_principales"))
    vente = (model["vente"]
             .where(F.col("date_mutation").between(_date(start), _date(end)))
             .select("id_bien"))
    grouped = (vente.join(bien, "id_bien")
               .groupBy(F.col("nombre_pieces_principales")
                        .alias("nombre_pieces"))
               .agg(F.count(F.lit(1)).alias("nombre_ventes")))
    total = F.sum("nombre_ventes").over(Window.partitionBy())
    return (grouped
            .withColumn("proportion_pourcentage",
                        ratio_round2(F.col("nombre_ventes") * F.lit(100), total))
            .orderBy(F.col("nombre_pieces").asc_nulls_first()))


# --------------------------------------------------------------------------
# Prices per square metre


def _priced_sales(model: Model) -> DataFrame:
    return (model["vente"].where(F.col("valeur_fonciere").isNotNull())
            .select("id_bien", "valeur_fonciere"))


def _priced_bien(model: Model) -> DataFrame:
    return model["bien"].where(F.col("surface_reelle_bati") > 0)


def _price_sums():
    return [F.sum("valeur_fonciere").alias("_sum_value"),
            F.sum("surface_reelle_bati").alias("_sum_area")]


def top_departments_price_m2(model: Model, k: int = 10) -> DataFrame:
    """The ``k`` departments with the highest price per m² over priced sales
    of every type, ties broken by department code."""
    bien = _with_parent_code(model, _priced_bien(model).select(
        "id_bien", "id_commune", "surface_reelle_bati"), "departement")
    bien = bien.select("id_bien", "surface_reelle_bati", "code_departement")
    grouped = (_priced_sales(model).join(bien, "id_bien")
               .groupBy("code_departement")
               .agg(*_price_sums())
               .withColumn("prix_moyen_m2",
                           ratio_round2("_sum_value", "_sum_area"))
               .join(_named(model, "departement", "code_departement",
                            "nom_departement"), "code_departement"))
    return (grouped.orderBy(F.col("prix_moyen_m2").desc(),
                            F.col("code_departement").asc(),
                            F.col("nom_departement").asc_nulls_first())
            .limit(k)
            .select("code_departement", "nom_departement", "prix_moyen_m2"))


def region_house_price_m2(model: Model, label: str = HOUSE,
                          region: str = "11") -> DataFrame:
    """Price per m² of priced ``label`` sales in one region; one row, null
    when nothing matches."""
    bien = (_priced_bien(model)
            .select("id_bien", "id_commune", "code_type_local",
                    "surface_reelle_bati")
            .join(_types(model, label), "code_type_local"))
    bien = (_with_geo(model, bien, "region", region=region)
            .select("id_bien", "surface_reelle_bati"))
    return (_priced_sales(model).join(bien, "id_bien")
            .agg(*_price_sums())
            .select(ratio_round2("_sum_value", "_sum_area")
                    .alias("prix_moyen_m2_maison_idf")))


def top_apartment_sales(model: Model, label: str = APARTMENT,
                        k: int = 10) -> DataFrame:
    """The ``k`` most expensive ``label`` sales with commune, region and area.

    Sort and limit stay adjacent so Spark keeps only ``k`` rows per task
    before the final merge.
    """
    bien = (model["bien"]
            .select("id_bien", "id_commune", "code_type_local",
                    "surface_reelle_bati")
            .join(_types(model, label), "code_type_local"))
    bien = (_with_geo(model, bien, "region")
            .select("id_bien", "nom_commune", "nom_region",
                    F.col("surface_reelle_bati").alias("surface_m2")))
    vente = (model["vente"].where(F.col("valeur_fonciere").isNotNull())
             .select("id_vente", "id_bien", "valeur_fonciere"))
    return (vente.join(bien, "id_bien")
            .orderBy(F.col("valeur_fonciere").desc(),
                     F.col("id_vente").asc_nulls_last(),
                     F.col("nom_commune").asc_nulls_first(),
                     F.col("nom_region").asc_nulls_first(),
                     F.col("surface_m2").asc_nulls_first())
            .limit(k)
            .select("id_vente", "nom_commune", "nom_region", "surface_m2",
                    "valeur_fonciere"))


def quarter_bounds(start, end):
    """First quarter [start, start + 3 months) and second [.., end]."""
    first = _date(start)
    month = first.month + 3
    second = first.replace(year=first.year + (month - 1) // 12,
                           month=(month - 1) % 12 + 1)
    return first, second, _date(end)


def quarter_counts(vente: DataFrame, start=contract.PERIOD_START,
                   end=contract.PERIOD_END) -> DataFrame:
    """One row: sales of the period's first and second quarter."""
    first, second, last = quarter_bounds(start, end)
    d = F.col("date_mutation")
    in_t1 = (d >= F.lit(first)) & (d < F.lit(second))
    in_t2 = (d >= F.lit(second)) & (d <= F.lit(last))
    return (vente.where(d.between(first, last))
            .agg(F.count_if(in_t1).alias("ventes_t1"),
                 F.count_if(in_t2).alias("ventes_t2")))


def with_growth(counts: DataFrame) -> DataFrame:
    """Add the growth from the first to the second quarter, in percent."""
    return counts.select(
        F.col("ventes_t1").cast("bigint").alias("ventes_t1"),
        F.col("ventes_t2").cast("bigint").alias("ventes_t2"),
        ratio_round2((F.col("ventes_t2") - F.col("ventes_t1")) * F.lit(100),
                     F.col("ventes_t1")).alias("taux_evolution_pourcentage"))


def quarter_sales_growth(model: Model, start=contract.PERIOD_START,
                         end=contract.PERIOD_END) -> DataFrame:
    """Sales in the two quarters of the half-year and the growth between
    them; reads ``vente`` alone so every row counts."""
    return with_growth(quarter_counts(model["vente"], start, end))


def region_rank_large_flats(model: Model, label: str = APARTMENT,
                            rooms_above: int = 4) -> DataFrame:
    """Regions by price per m² of priced ``label`` sales with more than
    ``rooms_above`` main rooms, highest first."""
    bien = (_priced_bien(model)
            .where(F.col("nombre_pieces_principales") > rooms_above)
            .select("id_bien", "id_commune", "code_type_local",
                    "surface_reelle_bati")
            .join(_types(model, label), "code_type_local"))
    bien = (_with_parent_code(model, bien, "region")
            .select("id_bien", "code_region", "surface_reelle_bati"))
    grouped = (_priced_sales(model).join(bien, "id_bien")
               .groupBy("code_region")
               .agg(F.count(F.lit(1)).alias("_n"), *_price_sums())
               .join(_named(model, "region", "code_region", "nom_region"),
                     "code_region")
               .withColumn("nombre_ventes", F.col("_n") * F.col("_copies"))
               .withColumn("prix_moyen_m2",
                           ratio_round2("_sum_value", "_sum_area")))
    return (grouped.orderBy(F.col("prix_moyen_m2").desc(),
                            F.col("code_region").asc(),
                            F.col("nom_region").asc_nulls_first())
            .select("nom_region", "nombre_ventes", "prix_moyen_m2"))


def active_communes_q1(model: Model, start="2020-01-01", end="2020-03-31",
                       min_sales: int = 50) -> DataFrame:
    """Communes with at least ``min_sales`` sales of any type in [start, end].

    Sales are counted per commune id before the commune names are attached
    (repeated commune rows multiply the count, as a join would).
    """
    bien = (model["bien"].select("id_bien", "id_commune")
            .join(model["commune"].select("id_commune"),
                  "id_commune", "left_semi"))
    vente = (model["vente"]
             .where(F.col("date_mutation").between(_date(start), _date(end)))
             .select("id_bien"))
    counts = (vente.join(bien, "id_bien").groupBy("id_commune")
              .agg(F.count(F.lit(1)).alias("_n"))
              .join(_named(model, "commune", "id_commune", "nom_commune"),
                    "id_commune")
              .select("id_commune", "nom_commune",
                      (F.col("_n") * F.col("_copies")).alias("nombre_ventes_t1"))
              .where(F.col("nombre_ventes_t1") >= min_sales))
    return counts.orderBy(F.col("nombre_ventes_t1").desc(),
                          F.col("id_commune").asc(),
                          F.col("nom_commune").asc_nulls_first())


def room_price_gap(model: Model, label: str = APARTMENT,
                   rooms=(2, 3)) -> DataFrame:
    """Price per m² of priced ``label`` sales with exactly ``rooms[0]`` and
    ``rooms[1]`` main rooms, and the gap between them in percent.

    The gap uses the unrounded prices, to twelve places; dividing before
    multiplying keeps the sums of very large tables within range.
    """
    low, high = rooms
    bien = (_priced_bien(model)
            .where(F.col("nombre_pieces_principales").isin(low, high))
            .select("id_bien", "code_type_local", "surface_reelle_bati",
                    "nombre_pieces_principales")
            .join(_types(model, label), "code_type_local")
            .drop("code_type_local"))
    rooms_col = F.col("nombre_pieces_principales")
    sums = (_priced_sales(model).join(bien, "id_bien")
            .agg(F.sum(F.when(rooms_col == low, F.col("valeur_fonciere")))
                 .alias("v2"),
                 F.sum(F.when(rooms_col == low, F.col("surface_reelle_bati")))
                 .alias("a2"),
                 F.sum(F.when(rooms_col == high, F.col("valeur_fonciere")))
                 .alias("v3"),
                 F.sum(F.when(rooms_col == high, F.col("surface_reelle_bati")))
                 .alias("a3")))
    v2, a2, v3, a3 = (F.col(c) for c in ("v2", "a2", "v3", "a3"))
    low_price, high_price = ((v / a).cast("decimal(26,12)") for v, a in ((v2, a2), (v3, a3)))
    gap = ratio_round2((high_price - low_price) * F.lit(100), low_price)
    return sums.select(
        ratio_round2(v2, a2).alias("prix_m2_2_pieces"),
        ratio_round2(v3, a3).alias("prix_m2_3_pieces"),
        F.when(a2.isNull() | a3.isNull() | (v2 == 0), F.lit(None))
        .otherwise(gap).cast("double").alias("difference_pourcentage"))


def top_communes_per_department(model: Model,
                                departments=("06", "13", "33", "59", "69"),
                                k: int = 3) -> DataFrame:
    """In each listed department, the ``k`` communes with the highest plain
    mean sale value, ranked on the unrounded mean.

    The departments filter the commune dimension before the join, so only
    their properties reach the shuffle; the ranking window runs over one
    row per commune, partitioned by department.
    """
    bien = (_with_geo(model, model["bien"].select("id_bien", "id_commune"),
                      "departement", departments=departments)
            .select("id_bien", "id_commune", "nom_commune",
                    "code_departement", "nom_departement"))
    means = (_priced_sales(model).join(bien, "id_bien")
             .groupBy("code_departement", "nom_departement", "id_commune",
                      "nom_commune")
             .agg(F.sum("valeur_fonciere").alias("_sum_value"),
                  F.count(F.lit(1)).alias("_n")))
    order = Window.partitionBy("code_departement").orderBy(
        exact_ratio(F.col("_sum_value"), F.col("_n")).desc(),
        F.col("id_commune").asc(),
        F.col("nom_commune").asc_nulls_first(),
        F.col("nom_departement").asc_nulls_first())
    ranked = (means.withColumn("rang", F.row_number().over(order))
              .where(F.col("rang") <= k))
    return (ranked
            .select("code_departement", "nom_departement",
                    F.col("rang").cast("int").alias("rang"), "nom_commune",
                    ratio_round2("_sum_value", "_n")
                    .alias("valeur_fonciere_moyenne"))
            .orderBy("code_departement", "rang"))


def sales_per_thousand_residents(model: Model, population_above: int = 10000,
                                 k: int = 20) -> DataFrame:
    """Communes with the most sales per 1,000 residents among those with more
    than ``population_above`` residents.

    Sales are counted per commune before the population join, so the join
    sees one row per commune instead of one per sale.
    """
    bien = (model["bien"].select("id_bien", "id_commune")
            .join(model["commune"].select("id_commune"),
                  "id_commune", "left_semi"))
    counts = (model["vente"].select("id_bien").join(bien, "id_bien")
              .groupBy("id_commune").agg(F.count(F.lit(1)).alias("_n"))
              .join(_named(model, "commune", "id_commune", "nom_commune"),
                    "id_commune")
              .select("id_commune", "nom_commune",
                      (F.col("_n") * F.col("_copies"))
                      .alias("nombre_transactions")))
    population = (model["population_commune"]
                  .where(F.col("population_totale") > population_above)
                  .select("id_commune", "population_totale"))
    rated = (counts.join(population,
                         "id_commune")
             .withColumn("transactions_pour_1000_habitants",
                         ratio_round2(F.col("nombre_transactions")
                                      * F.lit(1000),
                                      F.col("population_totale"))))
    return (rated.orderBy(F.col("transactions_pour_1000_habitants").desc(),
                          F.col("id_commune").asc(),
                          F.col("population_totale").desc(),
                          F.col("nom_commune").asc_nulls_first())
            .limit(k)
            .select("id_commune", "nom_commune", "population_totale",
                    "nombre_transactions", "transactions_pour_1000_habitants"))


def properties_by_type(model: Model) -> DataFrame:
    """Number of properties per property type, largest first.

    ``bien`` is counted per type code before the join, so the join touches
    one row per code.
    """
    counts = (model["bien"].groupBy("code_type_local")
              .agg(F.count(F.lit(1)).alias("_n")))
    joined = (counts.join(model["type_local"], "code_type_local")
              .groupBy("code_type_local", "libelle_type_local")
              .agg(F.sum("_n").cast("bigint").alias("nombre_biens")))
    return (joined.orderBy(F.col("nombre_biens").desc(),
                           F.col("code_type_local").asc(),
                           F.col("libelle_type_local").asc_nulls_first())
            .select("libelle_type_local", "nombre_biens"))


def price_m2_by_department_month(model: Model) -> DataFrame:
    """Price per m² of priced sales of every type per department and sale
    month (``yyyy-MM``), with the number of priced sales.

    Grouping is by department code and month only; names are attached to
    the aggregated rows.  Ordered by department code, then month.
    """
    bien = _with_parent_code(model, _priced_bien(model).select(
        "id_bien", "id_commune", "surface_reelle_bati"), "departement")
    bien = bien.select("id_bien", "surface_reelle_bati", "code_departement")
    sales = (model["vente"].where(F.col("valeur_fonciere").isNotNull())
             .select("id_bien", "valeur_fonciere",
                     F.date_format("date_mutation", "yyyy-MM")
                     .alias("sale_month")))
    grouped = (sales.join(bien, "id_bien")
               .groupBy("code_departement", "sale_month")
               .agg(F.count(F.lit(1)).alias("_n"), *_price_sums())
               .join(_named(model, "departement", "code_departement",
                            "nom_departement"), "code_departement"))
    return (grouped
            .select("code_departement", "nom_departement", "sale_month",
                    (F.col("_n") * F.col("_copies")).alias("nombre_ventes"),
                    ratio_round2("_sum_value", "_sum_area")
                    .alias("prix_moyen_m2"))
            .orderBy(F.col("code_departement").asc(),
                     F.col("sale_month").asc_nulls_first(),
                     F.col("nom_departement").asc_nulls_first()))


# The twelve market questions, by the name each answer is published under.
MARKET_QUESTIONS = {
    "apartment_sales_count": apartment_sales_count,
    "apartment_sales_by_region": apartment_sales_by_region,
    "apartment_room_share": apartment_room_share,
    "top_departments_price_m2": top_departments_price_m2,
    "region_house_price_m2": region_house_price_m2,
    "top_apartment_sales": top_apartment_sales,
    "quarter_sales_growth": quarter_sales_growth,
    "region_rank_large_flats": region_rank_large_flats,
    "active_communes_q1": active_communes_q1,
    "room_price_gap": room_price_gap,
    "top_communes_per_department": top_communes_per_department,
    "sales_per_thousand_residents": sales_per_thousand_residents,
}


# --------------------------------------------------------------------------
# Jobs over a folder of model tables: (spark, data_dir) -> DataFrame


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model(spark, data_dir)


def apartment_sales_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apartment_sales_count(_model(spark, data_dir))


def apartment_sales_by_region_job(spark: SparkSession,
                                  data_dir: str) -> DataFrame:
    return apartment_sales_by_region(_model(spark, data_dir))


def apartment_room_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apartment_room_share(_model(spark, data_dir))


def top_departments_price_m2_job(spark: SparkSession,
                                 data_dir: str) -> DataFrame:
    return top_departments_price_m2(_model(spark, data_dir))


def region_house_price_m2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_house_price_m2(_model(spark, data_dir))


def top_apartment_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_apartment_sales(_model(spark, data_dir))


def quarter_sales_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_sales_growth(_model(spark, data_dir))


def region_rank_large_flats_job(spark: SparkSession,
                                data_dir: str) -> DataFrame:
    return region_rank_large_flats(_model(spark, data_dir))


def active_communes_q1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_communes_q1(_model(spark, data_dir))


def room_price_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_price_gap(_model(spark, data_dir))


def top_communes_per_department_job(spark: SparkSession,
                                    data_dir: str) -> DataFrame:
    return top_communes_per_department(_model(spark, data_dir))


def sales_per_thousand_residents_job(spark: SparkSession,
                                     data_dir: str) -> DataFrame:
    return sales_per_thousand_residents(_model(spark, data_dir))


def properties_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return properties_by_type(_model(spark, data_dir))


def price_m2_by_department_month_job(spark: SparkSession,
                                     data_dir: str) -> DataFrame:
    return price_m2_by_department_month(_model(spark, data_dir))
