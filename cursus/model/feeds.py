"""File layouts and input schemas for the raw feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Feed:
    """The file layout of a feed. Use ``dataclasses.replace`` to define another version."""

    name: str
    table: str
    # The column that identifies a file's year or degree.
    tag: str
    # Zero-based position of each column to read; columns are not matched by header name.
    positions: Mapping[str, int]
    measures: tuple[str, ...]
    min_columns: int
    expected_headers: tuple[str, ...]
    # Header substrings that suggest a subject-of-study column.
    subject_hints: tuple[str, ...]


# Column positions and header names of the published admission files.
ADMISSIONS = Feed(
    name="admissions",
    table="admission_feed",
    tag="file_year",
    positions={
        "row_year": 0,
        "status": 1,
        "code": 2,
        "name": 3,
        "department_code": 4,
        "department": 5,
        "region": 6,
        "academy": 7,
        "city": 8,
        "selectivity": 10,
        "track": 11,
        "raw_level": 13,
        "label": 15,
        "capacity": 17,
        "applications": 18,
        "admitted": 46,
        "pct_women": 76,
        "pct_scholarship": 80,
        "pct_honours": 86,
        "access_rate": 112,
    },
    measures=(
        "capacity",
        "applications",
        "admitted",
        "access_rate",
        "pct_honours",
        "pct_scholarship",
        "pct_women",
    ),
    min_columns=1,
    expected_headers=(
        "cod_uai",
        "g_ea_lib_vx",
        "dep_lib",
        "region_etab_aff",
        "acad_mies",
        "fili",
        "lib_for_voe_ins",
        "capa_fin",
        "nb_voe_pp",
        "acc_tot",
        "taux_acces",
        "pct_din_fem",
        "pct_din_bour",
        "pct_din_pro",
    ),
    subject_hints=("fili", "domaine", "lib_for"),
)

# Column positions and header names of the published graduate-survey files.
SURVEYS = Feed(
    name="survey",
    table="survey_feed",
    tag="degree",
    positions={
        "survey_year": 0,
        "code": 2,
        "name": 3,
        "academy": 6,
        "raw_field_code": 7,
        "raw_field": 8,
        "discipline": 10,
        "situation": 11,
        "respondents": 13,
        "employment_rate": 16,
        "pct_managerial": 19,
        "pct_stable": 20,
        "pct_full_time": 21,
        "median_salary": 22,
    },
    measures=(
        "respondents",
        "employment_rate",
        "pct_managerial",
        "pct_full_time",
        "median_salary",
    ),
    min_columns=3,
    expected_headers=(
        "diplome",
        "domaine",
        "annee",
        "situation",
        "nombre_de_reponses",
        "taux_dinsertion",
        "emplois_cadre",
        "emplois_stables",
        "emplois_a_temps_plein",
        "salaire_net_median_des_emplois_a_temps_plein",
        "salaire_brut_annuel_estime",
    ),
    subject_hints=("domaine", "diplome", "disc"),
)

FEEDS = (ADMISSIONS, SURVEYS)

# File metadata columns, available without reading the file.
FILE_COLUMNS = ("file_id", "file_name", "feed", "file_year", "degree")

# Values treated as null in files: the common spreadsheet and DataFrame missing-value markers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _feed_schema(feed: Feed, tag_type: DataType) -> StructType:
    raw_columns = dict.fromkeys(feed.positions, StringType())
    return _schema(
        row_id=LongType(),
        published_at=TimestampType(),
        **{feed.tag: tag_type},
        **raw_columns
    )


INPUT_SCHEMAS = {
    ADMISSIONS.table: _feed_schema(ADMISSIONS, IntegerType()),
    SURVEYS.table: _feed_schema(SURVEYS, StringType()),
    "feed_files": _schema(
        file_id=LongType(),
        file_name=StringType(),
        feed=StringType(),
        file_year=IntegerType(),
        degree=StringType(),
        content=BinaryType(),
    ),
    "catalog_lookups": _schema(
        lookup_id=LongType(),
        file_name=StringType(),
        slug=StringType(),
        keyword=StringType(),
        http_status=IntegerType(),
        body=StringType(),
    ),
    "closure_requests": _schema(code=StringType(), requested_at=TimestampType()),
}
