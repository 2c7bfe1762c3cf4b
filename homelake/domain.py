"""Domain constants: energy classes, default study scope and raw field names."""

from datetime import date

# Energy classes from best to worst, and the groups that the analyses compare.
ENERGY_CLASSES = ("A", "B", "C", "D", "E", "F", "G")
EFFICIENT_CLASSES = ("A", "B")
INEFFICIENT_CLASSES = ("F", "G")
BASE_CLASS = "D"

# Residential property types; sales and certificates use the same values.
HOUSE = "Maison"
FLAT = "Appartement"
HOME_TYPES = (HOUSE, FLAT)

# Default scope of the study.
STUDY_DEPTS = ("34", "59", "92")
STUDY_YEARS = (2020, 2021)
STUDY_START = date(2020, 1, 1)
STUDY_END = date(2021, 6, 30)
BASE_QUARTER = "2020Q1"

# Maps sales register columns to their header names in the yearly sales files.
SALES_HEADERS = {
    "date_mutation": "Date mutation",
    "valeur_fonciere": "Valeur fonciere",
    "code_departement": "Code departement",
    "code_commune": "Code commune",
    "type_local": "Type local",
    "surface_reelle_bati": "Surface reelle bati",
}

# Maps raw certificate string fields, as named in the register and its JSON pages, to cleaned column names.
CERT_FIELDS = {
    "numero_dpe": "cert_id",
    "date_etablissement_dpe": "issued_on",
    "code_insee_commune_actualise": "commune",
    "classe_consommation_energie": "energy_class",
    "classe_estimation_ges": "ghg_class",
    "tr002_type_batiment_description": "building_type",
    "tv016_departement_code": "dept",
}

# Spellings of the energy class field seen in the JSON pages, canonical name first.
CLASS_FIELD_SPELLINGS = (
    "classe_consommation_energie",
    "classe_consommation_enerrgie",
    "classe_consommation_ennergie",
)

# Label for rollup rows across all departments or all periods.
ALL = "all"


def class_column(energy_class: str) -> str:
    """Return the name of the gold column holding the certificate count for an energy class."""
    return f"class_{energy_class.lower()}"


CLASS_COLUMNS = tuple(class_column(energy_class) for energy_class in ENERGY_CLASSES)
