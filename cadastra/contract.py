"""The seven-table property model, declared once.

Every job reads table names, column order, types, primary keys and the six
foreign-key relations from here instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Model tables in load order: parents before children.
TABLES = ("region", "departement", "commune", "population_commune",
          "type_local", "bien", "vente")

DIMENSIONS = ("region", "departement", "commune", "population_commune",
              "type_local")
FACTS = ("bien", "vente")

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "region": T.StructType([
        T.StructField("code_region", _S), T.StructField("nom_region", _S)]),
    "departement": T.StructType([
        T.StructField("code_departement", _S),
        T.StructField("nom_departement", _S),
        T.StructField("code_region", _S)]),
    "commune": T.StructType([
        T.StructField("id_commune", _S), T.StructField("code_departement", _S),
        T.StructField("code_commune", _S), T.StructField("nom_commune", _S)]),
    "population_commune": T.StructType([
        T.StructField("id_commune", _S),
        T.StructField("population_municipale", _L),
        T.StructField("population_comptee_a_part", _L),
        T.StructField("population_totale", _L)]),
    "type_local": T.StructType([
        T.StructField("code_type_local", _L),
        T.StructField("libelle_type_local", _S)]),
    "bien": T.StructType([
        T.StructField("id_bien", _L), T.StructField("id_commune", _S),
        T.StructField("numero_voie", _L), T.StructField("btq", _S),
        T.StructField("type_voie", _S), T.StructField("voie", _S),
        T.StructField("code_postal", _S),
        T.StructField("surface_carrez", T.DecimalType(10, 2)),
        T.StructField("surface_reelle_bati", T.DecimalType(10, 2)),
        T.StructField("nombre_pieces_principales", _L),
        T.StructField("code_type_local", _L)]),
    "vente": T.StructType([
        T.StructField("id_vente", _L), T.StructField("id_bien", _L),
        T.StructField("numero_disposition", _L),
        T.StructField("date_mutation", _D),
        T.StructField("nature_mutation", _S),
        T.StructField("valeur_fonciere", T.DecimalType(14, 2)),
        T.StructField("nombre_lots", _L)]),
}

COLUMNS: dict[str, list[str]] = {t: s.fieldNames() for t, s in SCHEMAS.items()}

PRIMARY_KEYS: dict[str, str] = {
    "region": "code_region",
    "departement": "code_departement",
    "commune": "id_commune",
    "population_commune": "id_commune",
    "type_local": "code_type_local",
    "bien": "id_bien",
    "vente": "id_vente",
}


@dataclass(frozen=True)
class Relation:
    """A foreign key: ``child.child_column`` refers to ``parent.parent_column``."""

    child: str
    child_column: str
    parent: str
    parent_column: str
    optional: bool = False

    @property
    def name(self) -> str:
        return (f"{self.child}.{self.child_column} -> "
                f"{self.parent}.{self.parent_column}")


# The six relations in checking order; only the property type is optional.
RELATIONS: tuple[Relation, ...] = (
    Relation("departement", "code_region", "region", "code_region"),
    Relation("commune", "code_departement", "departement", "code_departement"),
    Relation("population_commune", "id_commune", "commune", "id_commune"),
    Relation("bien", "id_commune", "commune", "id_commune"),
    Relation("bien", "code_type_local", "type_local", "code_type_local",
             optional=True),
    Relation("vente", "id_bien", "bien", "id_bien"),
)

# Row counts of the published half-year extract, used as the default
# expectation of the row-count checks.
EXPECTED_ROWS: dict[str, int] = {
    "region": 19,
    "departement": 109,
    "commune": 38916,
    "population_commune": 34991,
    "type_local": 2,
    "bien": 34169,
    "vente": 34169,
}

# Declared NOT NULL columns of the relational schema.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "region": ("code_region", "nom_region"),
    "departement": ("code_departement", "nom_departement", "code_region"),
    "commune": ("id_commune", "code_departement", "code_commune",
                "nom_commune"),
    "population_commune": ("id_commune",),
    "type_local": ("code_type_local", "libelle_type_local"),
    "bien": ("id_bien", "id_commune"),
    "vente": ("id_vente", "id_bien", "date_mutation", "nature_mutation"),
}

# Declared maximum text lengths, in characters, by column name.
MAX_LENGTH: dict[str, int] = {
    "code_region": 2,
    "code_departement": 3,
    "id_commune": 6,
    "code_commune": 3,
    "code_postal": 5,
    "btq": 10,
    "type_voie": 30,
    "nature_mutation": 80,
    "nom_region": 100,
    "nom_departement": 100,
    "libelle_type_local": 100,
    "voie": 150,
    "nom_commune": 150,
}

# Expected property types: code and label.
EXPECTED_TYPES: dict[int, str] = {1: "Maison", 2: "Appartement"}

# Column-name fragments that betray buyer identity (lower case).
SENSITIVE_PATTERNS = ("acqu", "prenom", "acheteur", "buyer")

# The half-year the extract covers.
PERIOD_START = "2020-01-01"
PERIOD_END = "2020-06-30"
FIRST_SALE_DATE = "2020-01-02"
LAST_SALE_DATE = "2020-06-30"
