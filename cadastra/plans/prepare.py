"""Preparation: three raw extracts to the validated seven-table model.

The cleaned, numbered sale lines are staged once in the shared folder, the publish
gate runs on the tables derived from them, and only then is the model written.  A
failed gate publishes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra import contract
from cadastra.functions import cleaning as C
from cadastra.operators import normalise as N
from cadastra.operators.transactions import sale_transactions
from cadastra.plans import analytics
from cadastra.plans.validation import enforce_gate
from cadastra.session import new_work_path, staged
from cadastra.sources import raw as R
from cadastra.sources.extract_files import read_extracts
from cadastra.sources.publish import publish_model
from cadastra.sources.tables import Model


@dataclass
class PreparedModel:
    """The seven derived tables plus the rejected sale lines."""

    tables: dict[str, DataFrame]
    rejected: DataFrame

    def model(self, spark: SparkSession) -> Model:
        return Model.from_frames(spark, self.tables)


def build_model(sources: Mapping[str, DataFrame]) -> PreparedModel:
    """Derive the seven tables from ingested extracts (see ``raw.ingest``).

    The numbered, cleaned sale lines are written once to the shared folder as
    Parquet, so the checks and the writes that follow read only their columns
    and do not repeat the cleaning; so are the small dimensions.
    """
    dvf = R.buyer_free_sales(sources["dvf"])
    geo = sources["geography"]
    commune = staged(N.dim_commune(geo), "commune")
    numbered = staged(N.number_rows(N.clean_sale_lines(N.kept_sales(dvf, commune))), "sale-lines")
    tables = {
        "region": staged(N.dim_region(geo), "region"),
        "departement": staged(N.dim_departement(geo), "departement"),
        "commune": commune,
        "population_commune": staged(N.dim_population(sources["population"], commune), "population"),
        "type_local": staged(N.dim_property_type(numbered), "type"),
        "bien": N.fact_property(numbered),
        "vente": N.fact_sale(numbered),
    }
    return PreparedModel(tables, N.rejected_sales(dvf, commune))


def write_model(prepared: PreparedModel, out_dir: str) -> DataFrame:
    """Publish the tables as a new version below ``out_dir`` (dimensions
    sorted by key, facts by id); they become visible together, only once
    all seven are written.  Returns the rows written per table."""
    ordered = {t: N.in_key_order(t, prepared.tables[t]) for t in contract.TABLES}
    return publish_model(ordered, out_dir)


def publish_prepared(sources: Mapping[str, DataFrame], out_dir: str) -> tuple[DataFrame, int]:
    """Prepare, validate and publish the model of ingested extracts.

    Returns the table row counts and the number of rejected sale lines.  Raises
    before any table is published when the publish gate fails.
    """
    prepared = build_model(sources)
    enforce_gate(prepared.model(prepared.rejected.sparkSession))
    counts = write_model(prepared, out_dir)
    return counts, write_rejected_count(prepared.rejected, out_dir)


def prepare_clean_model(spark: SparkSession, paths: Mapping[str, str],
                        out_dir: str) -> tuple[DataFrame, int]:
    """:func:`publish_prepared` for extracts stored as tables with ``source_row``.

    Raises when a source or a required column is missing.  The published model is
    read with ``publish.read_published(spark, out_dir)``.
    """
    return publish_prepared(R.read_sources(spark, paths), out_dir)


def prepare_source_files(spark: SparkSession, paths: Mapping[str, str], out_dir: str,
                         separator: str = ";") -> tuple[DataFrame, int]:
    """:func:`publish_prepared` for extracts as they come: delimited text files with
    their original headers (see ``sources.extract_files``)."""
    return publish_prepared(read_extracts(spark, paths, separator), out_dir)


def write_rejected_count(rejected: DataFrame, out_dir: str) -> int:
    """Write the number of rejected sale lines to ``rejected_lines`` below
    ``out_dir`` and return it."""
    path = f"{out_dir}/rejected_lines"
    rejected.agg(F.count(F.lit(1)).alias("rejected_lines")).write.parquet(path)
    return rejected.sparkSession.read.parquet(path).first()[0]


# --------------------------------------------------------------------------
# Jobs over a folder holding the raw extracts


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return R.read_sources(spark, R.source_paths(data_dir))


def _dvf_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_text_table(spark, R.source_paths(data_dir)["dvf"])


def raw_source_ingest_job(spark, data_dir):
    return R.ingest_counts(spark, R.source_paths(data_dir))


def buyer_column_removal_job(spark, data_dir):
    return R.buyer_free_sales(_dvf_all_rows(spark, data_dir))


def clean_text_cells_job(spark, data_dir):
    return _dvf_all_rows(spark, data_dir).select(
        R.ROW,
        C.clean_text("nature_mutation").alias("nature_mutation"),
        C.clean_text("type_local").alias("libelle_type_local"),
        C.clean_text("voie").alias("voie"),
        C.clean_text("type_de_voie").alias("type_voie"),
        C.clean_text("btq").alias("btq"),
        C.clean_text("commune").alias("commune"))


def clean_code_cells_job(spark, data_dir):
    return _dvf_all_rows(spark, data_dir).select(
        R.ROW,
        C.clean_code("code_departement", 2).alias("code_departement"),
        C.clean_code("code_commune", 3).alias("code_commune"),
        C.clean_code("code_postal", 5).alias("code_postal"))


def clean_integer_cells_job(spark, data_dir):
    return _dvf_all_rows(spark, data_dir).select(
        R.ROW,
        C.clean_integer("no_voie").alias("numero_voie"),
        C.clean_integer("nombre_pieces_principales")
        .alias("nombre_pieces_principales"),
        C.clean_integer("code_type_local").alias("code_type_local"),
        C.clean_integer("no_disposition").alias("numero_disposition"),
        C.clean_integer("nombre_de_lots").alias("nombre_lots"))


def clean_decimal_cells_job(spark, data_dir):
    return _dvf_all_rows(spark, data_dir).select(
        R.ROW,
        C.clean_decimal("valeur_fonciere", 14).alias("valeur_fonciere"),
        C.clean_decimal("surface_carrez_du_1er_lot", 10).alias("surface_carrez"),
        C.clean_decimal("surface_reelle_bati", 10).alias("surface_reelle_bati"))


def clean_date_cells_job(spark, data_dir):
    return _dvf_all_rows(spark, data_dir).select(
        R.ROW, C.clean_date("date_mutation").alias("date_mutation"))


def commune_key_build_job(spark, data_dir):
    return _dvf_all_rows(spark, data_dir).select(
        R.ROW, C.commune_key("code_departement", "code_commune")
        .alias("id_commune"))


def dim_region_build_job(spark, data_dir):
    geo = _raw(spark, data_dir)["geography"]
    return N.in_key_order("region", N.dim_region(geo))


def dim_departement_build_job(spark, data_dir):
    geo = _raw(spark, data_dir)["geography"]
    return N.in_key_order("departement", N.dim_departement(geo))


def dim_commune_build_job(spark, data_dir):
    geo = _raw(spark, data_dir)["geography"]
    return N.in_key_order("commune", N.dim_commune(geo))


def dim_population_build_job(spark, data_dir):
    sources = _raw(spark, data_dir)
    population = N.dim_population(sources["population"],
                                  N.dim_commune(sources["geography"]))
    return N.in_key_order("population_commune", population)


def known_commune_filter_job(spark, data_dir):
    sources = _raw(spark, data_dir)
    commune = N.dim_commune(sources["geography"])
    write_rejected_count(N.rejected_sales(sources["dvf"], commune),
                         new_work_path(spark, "known-communes"))
    return N.known_commune_flags(sources["dvf"], commune)


def _kept(spark, data_dir):
    sources = _raw(spark, data_dir)
    return N.kept_sales(R.buyer_free_sales(sources["dvf"]),
                        N.dim_commune(sources["geography"]))


def dim_property_type_build_job(spark, data_dir):
    lines = N.clean_sale_lines(_kept(spark, data_dir))
    return N.in_key_order("type_local", N.dim_property_type(lines))


def sale_surrogate_ids_job(spark, data_dir):
    return (N.number_rows(_kept(spark, data_dir).select(R.ROW))
            .select(R.ROW, "id_vente"))


def fact_property_build_job(spark, data_dir):
    return N.fact_property(N.number_rows(N.clean_sale_lines(_kept(spark, data_dir))))


def fact_sale_build_job(spark, data_dir):
    return N.fact_sale(N.number_rows(N.clean_sale_lines(_kept(spark, data_dir))))


def sale_transactions_build_job(spark, data_dir):
    numbered = staged(N.number_rows(N.clean_sale_lines(_kept(spark, data_dir))), "sale-lines")
    transactions = staged(sale_transactions(numbered), "transactions",
                          N.tasks_for(spark, numbered.count()))
    return N.in_key_order("vente", transactions)


def prepare_clean_model_job(spark, data_dir):
    counts, _ = prepare_clean_model(spark, R.source_paths(data_dir),
                                    new_work_path(spark, "model"))
    return counts


def raw_top_departments_price_m2_job(spark, data_dir):
    """Top departments by price per m² straight from the raw extracts; the
    model is prepared and gated on the way but never written."""
    prepared = build_model(_raw(spark, data_dir))
    model = prepared.model(spark)
    enforce_gate(model)
    return analytics.top_departments_price_m2(model)
