"""Column names and table schemas. The French names match the open data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven certificate columns.
ID = "numero_dpe"
EXPIRY_DATE = "date_fin_validite_dpe"
LABEL = "etiquette_dpe"
BUILDING_TYPE = "type_batiment"
YEAR_BUILT = "annee_construction"
AREA = "surface_habitable_logement"
COMMUNE = "nom_commune_ban"
POSTCODE = "code_postal_ban"
DEPARTMENT = "code_departement_ban"
CONSUMPTION = "conso_5_usages_par_m2_ep"
BILL = "cout_total_5_usages"

# Columns added by the scoring model.
COST = "cout_travaux"
RENT = "gain_financier"
SAVING = "gain_ecologique_euros"
SCORE = "score_priorite"

# The dashboard's five KPIs.
DWELLING_COUNT = "nombre_logements"
TOTAL_COST = "budget_total"
TOTAL_RENT = "gain_financier_total"
TOTAL_SAVING = "gain_ecologique_total"
MEAN_SCORE = "score_moyen"

# Additional columns in the open-data download.
ISSUE_DATE = "date_etablissement_dpe"
REPLACED_ID = "numero_dpe_remplace"
STREET = "adresse_ban"
ADDRESS_COMPLEMENT = "complement_adresse"
COMMUNE_CODE = "code_insee_ban"
HEATING = "energie_chauffage"
INSULATION = "isolation_murs"

# Foreign keys between input tables: (table, column, referenced table, referenced key).
FOREIGN_KEYS = [
    ("dwellings", ID, "dpe_final", ID),
    ("leases", "dwelling_id", "dwellings", "dwelling_id"),
    ("renovations", ID, "dpe_final", ID),
    ("dpe_portal", REPLACED_ID, "dpe_portal", ID),
    ("dpe_portal", COMMUNE_CODE, "communes", "code_insee"),
]


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CERTIFICATE_TYPES = {
    ID: StringType(),
    EXPIRY_DATE: DateType(),
    LABEL: StringType(),
    BUILDING_TYPE: StringType(),
    YEAR_BUILT: ShortType(),
    AREA: DoubleType(),
    COMMUNE: StringType(),
    POSTCODE: StringType(),
    DEPARTMENT: StringType(),
    CONSUMPTION: DoubleType(),
    BILL: DoubleType(),
}
CERTIFICATE_COLUMNS = list(CERTIFICATE_TYPES)
DETAIL_COLUMNS = CERTIFICATE_COLUMNS[1:]

# Declared maximum lengths of the string columns, in code points.
MAX_LENGTHS = {
    ID: 50,
    LABEL: 10,
    BUILDING_TYPE: 50,
    COMMUNE: 100,
    POSTCODE: 10,
    DEPARTMENT: 10,
}

# Certificate columns exposed to reporting, followed by the computed metrics.
REPORTING_COLUMNS = [ID, COMMUNE, POSTCODE, DEPARTMENT, LABEL, AREA, CONSUMPTION]
METRIC_COLUMNS = [COST, RENT, SAVING, SCORE]

TEXT_TYPES = dict.fromkeys(CERTIFICATE_COLUMNS, StringType())

TYPED_SCHEMA = build_schema(CERTIFICATE_TYPES)
STAGING_SCHEMA = build_schema(
    TEXT_TYPES | {"source_file": StringType(), "import_row": LongType()}
)
FILE_STAGING_SCHEMA = build_schema({"file_name": StringType()} | TEXT_TYPES)
SCORED_SCHEMA = build_schema(
    {name: CERTIFICATE_TYPES[name] for name in REPORTING_COLUMNS}
    | dict.fromkeys(METRIC_COLUMNS, DoubleType())
)
FEED_SCHEMA = build_schema(
    {
        "message_id": LongType(),
        "sent_at": TimestampType(),
        "changed_at": TimestampType(),
        "withdrawn": BooleanType(),
        **CERTIFICATE_TYPES,
        REPLACED_ID: StringType(),
    }
)
FINISHED_WORKS_SCHEMA = build_schema(
    {"work_id": LongType(), ID: StringType(), "completed_at": TimestampType()}
)


def get_feed_column_types(*names: str) -> dict[str, DataType]:
    """Map the given feed columns to their data types, for building a derived table's schema."""
    return {name: FEED_SCHEMA[name].dataType for name in names}


def with_text_column(schema: StructType, name: str) -> StructType:
    """Return a copy of ``schema`` with a string column appended."""
    return StructType([*schema.fields, StructField(name, StringType())])
