"""Estimates of what a property sells for, learned from earlier sales.

The logarithm of a price per square metre is taken apart into the country's level and
what the department, the commune and the kind of property add to it.  What few sales
say about a place is pulled towards the level above, so that an unknown commune falls
back on its department and an unknown department on the country.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import new_work_path, staged
from cadastra.sources.tables import Model

CUT_OFF = dt.date(2020, 6, 1)
#: Sales that weigh as much as the level above.
PULL = 10
#: Prices further than this factor from the median count as if they were this far.
FACTOR = 10
#: What adds to the price, from the first level to the last.
LEVELS = (("code_departement",), ("code_departement", "id_commune"), ("code_type_local", "size", "rooms"))


@dataclass
class PriceModel:
    """The country's median price, its mean log price, and what each level adds."""

    median: float
    base: float
    levels: list[DataFrame]


def properties(model: Model) -> DataFrame:
    """One row for each property with a built area: what its price depends on."""
    places = model["commune"].groupBy("id_commune").agg(F.min("code_departement").alias("code_departement"))
    area = F.col("surface_reelle_bati").cast("double")
    found = (model["bien"].where("id_bien is not null and surface_reelle_bati > 0").groupBy("id_bien")
             .agg(F.min(F.struct("id_commune", "code_type_local", "surface_reelle_bati",
                                 "nombre_pieces_principales")).alias("p")).select("id_bien", "p.*"))
    return found.join(places, "id_commune", "left").select(
        "id_bien", area.alias("area"), *[
            F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
            for c in ("code_departement", "id_commune", "code_type_local")],
        F.round(2 * F.log(area)).cast("string").alias("size"),
        F.coalesce(F.least("nombre_pieces_principales", F.lit(6)).cast("string"), F.lit("")).alias("rooms"))


def learn(sales: DataFrame) -> PriceModel | None:
    """Fit the model to ``sales`` (properties with ``valeur_fonciere``).

    Sales are read once for the median and once to sum them by place and kind; the
    levels are fitted to these sums.  None without any priced sale.
    """
    price = F.col("valeur_fonciere").cast("double") / F.col("area")
    priced = sales.where("valeur_fonciere > 0")
    median = priced.agg(F.percentile_approx(price, 0.5, 10_000)).first()[0]
    if not median:
        return None
    bound = math.log(FACTOR)
    shift = F.greatest(F.lit(-bound), F.least(F.lit(bound), F.log(price / median)))
    keys = sorted({c for level in LEVELS for c in level})
    cells = staged(priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(shift).alias("left")), "prices")
    base = cells.agg(F.sum("left") / F.sum("n")).first()[0]
    cells = cells.withColumn("left", F.col("left") - F.col("n") * base)
    levels = []
    for i, level in enumerate(LEVELS):
        adds = staged(cells.groupBy(*level).agg(
            (F.sum("left") / (F.sum("n") + PULL)).alias(f"adds{i}")), f"price-level-{i}")
        cells = cells.join(adds, list(level)).withColumn(
            "left", F.col("left") - F.col("n") * F.col(f"adds{i}")).drop(f"adds{i}")
        levels.append(adds)
    return PriceModel(median, base, levels)


def estimated(sales: DataFrame, fitted: PriceModel | None) -> DataFrame:
    """``sales`` with ``valeur_estimee``; null where the area is unknown or nothing
    was learned."""
    if fitted is None:
        return sales.withColumn("valeur_estimee", F.lit(None).cast("double"))
    total: Column = F.lit(fitted.base)
    for i, (level, adds) in enumerate(zip(LEVELS, fitted.levels)):
        sales = sales.join(adds, list(level), "left")
        total = total + F.coalesce(f"adds{i}", F.lit(0.0))
    return sales.withColumn("valeur_estimee", F.col("area") * fitted.median * F.exp(total))


def median_errors(estimates: DataFrame, fitted: PriceModel) -> DataFrame:
    """Median relative error of the estimates and of the plain guess: built area
    times the country's median price."""
    value = F.col("valeur_fonciere").cast("double")

    def error(guess: Column) -> Column:
        return F.percentile_approx(F.abs(guess - value) / value, 0.5, 10_000)
    return estimates.where("valeur_fonciere > 0 and valeur_estimee is not null").agg(
        F.count(F.lit(1)).alias("sales"), error(F.col("valeur_estimee")).alias("median_error"),
        error(F.col("area") * fitted.median).alias("plain_median_error"))


def estimate_sale_values(model: Model, report: str, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """Estimate the value of every sale dated on or after ``cut_off`` from the sales
    before it; write the median errors to ``report``.

    Returns the sales with ``valeur_estimee``, null only for properties without a
    built area.
    """
    sales = model["vente"].select("id_vente", "id_bien", "date_mutation", "valeur_fonciere").join(
        properties(model), "id_bien", "left")
    fitted = learn(sales.where((F.col("date_mutation") < F.lit(cut_off)) & F.col("area").isNotNull()))
    later = staged(estimated(sales.where(F.col("date_mutation") >= F.lit(cut_off)), fitted), "estimates")
    if fitted is not None:
        median_errors(later, fitted).write.parquet(report)
    return later.select("id_vente", "id_bien", "date_mutation", "valeur_fonciere", "valeur_estimee")


def estimate_sale_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_sale_values(Model(spark, data_dir), new_work_path(spark, "estimate-errors"))
