"""Schemas and constraints for the warehouse's four dimensions and two yearly fact tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MAX_INT = 2**31 - 1
FIRST_CAMPAIGN_YEAR = 2018
LAST_CAMPAIGN_YEAR = 2030
DEFAULT_REPORT_YEAR = 2023

# Placeholders stored for a missing label, a missing institution name and an unclassified value.
LABEL_PLACEHOLDER = "Non renseigne"
NAME_PLACEHOLDER = "Inconnu"
OTHER = "Autre"

# Allowed values for the three enum columns.
KINDS = (
    "Université",
    "IUT",
    "BTS",
    "CPGE",
    "École ingénieur",
    "École commerce",
    "Institut",
    "Autre",
)
SECTORS = ("Sciences", "Lettres & SHS", "Droit & Éco", "Santé", "Arts", "Autre")
LEVELS = ("Licence", "Licence Pro", "Master", "BTS", "BUT", "CPGE", "Autre")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Nulls pass every check except ``required``."""

    name: str
    data_type: DataType
    comment: str
    required: bool = False
    bounds: tuple[int, int] | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    # Foreign key: the referenced table, whose column of the same name must contain the value.
    parent: str | None = None
    cascades: bool = False
    bookkeeping: bool = False

    @property
    def places(self) -> int:
        """The decimal scale of the column, or 0 for non-decimal types."""
        return getattr(self.data_type, "scale", 0)


@dataclass(frozen=True)
class Table:
    """A table definition with its natural ``key`` and, for a dimension, its surrogate key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    id_column: str | None = None
    partition_by: str | None = None

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        """The public column names, excluding internal bookkeeping columns."""
        return [field.name for field in self.fields if not field.bookkeeping]

    @property
    def measures(self) -> list[str]:
        """The measures of a fact table: its public, non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema, with comments and constraints as column metadata."""
        return StructType(
            [
                StructField(
                    field.name, field.data_type, not field.required, self._rules(field)
                )
                for field in self.fields
            ]
        )

    def _rules(self, field: Field) -> dict[str, object]:
        metadata = {
            "comment": field.comment,
            "required": field.required,
            "primary_key": field.name == self.id_column,
            "natural_key": field.name in self.key,
            "bounds": list(field.bounds or ()),
            "max_length": field.max_length,
            "allowed": list(field.allowed),
            "parent": field.parent,
            "cascades": field.cascades,
            "bookkeeping": field.bookkeeping,
        }
        return {key: value for key, value in metadata.items() if value}


def _id_field(name: str, comment: str, **constraints) -> Field:
    return Field(name, LongType(), comment, required=True, **constraints)


def _string_field(name: str, comment: str, **constraints) -> Field:
    return Field(name, StringType(), comment, **constraints)


def _integer_field(name: str, comment: str, minimum: int) -> Field:
    return Field(name, IntegerType(), comment, bounds=(minimum, MAX_INT))


def _percentage_field(name: str, comment: str) -> Field:
    return Field(name, DecimalType(5, 2), comment, bounds=(0, 100))


INSTITUTION = Table(
    "institution",
    (
        _id_field("institution_id", "A lower id was created earlier"),
        _string_field(
            "code",
            "National code; starts with I if made up",
            required=True,
            max_length=8,
        ),
        _string_field("name", "Name when first seen", required=True, max_length=255),
        _string_field("city", "Town", max_length=100),
        _string_field("department", "Administrative department", max_length=100),
        _string_field("region", "Administrative region", max_length=100),
        _string_field("academy", "Education district", max_length=100),
        _string_field("kind", "Kind of institution", allowed=KINDS),
    ),
    key=("code",),
    id_column="institution_id",
)

STUDY_FIELD = Table(
    "study_field",
    (
        _id_field("field_id", "Id of the study field"),
        _string_field(
            "code", "Short code that keyword rules yield", required=True, max_length=20
        ),
        _string_field("label", "Display name", required=True, max_length=150),
        _string_field("sector", "Broad group of fields", allowed=SECTORS),
    ),
    key=("code",),
    id_column="field_id",
)

CAMPAIGN = Table(
    "campaign",
    (
        _id_field("campaign_id", "Id of the campaign"),
        Field(
            "year",
            IntegerType(),
            "Year of an admission campaign",
            required=True,
            bounds=(FIRST_CAMPAIGN_YEAR, LAST_CAMPAIGN_YEAR),
        ),
    ),
    key=("year",),
    id_column="campaign_id",
)

PROGRAMME = Table(
    "programme",
    (
        _id_field("programme_id", "A lower id was created earlier"),
        _id_field(
            "institution_id",
            "Institution that offers it",
            parent="institution",
            cascades=True,
        ),
        Field("field_id", LongType(), "Study field, if known", parent="study_field"),
        _string_field(
            "label",
            "Title, unique within the institution",
            required=True,
            max_length=255,
        ),
        _string_field(
            "level", "Degree that it leads to", required=True, allowed=LEVELS
        ),
    ),
    key=("institution_id", "label"),
    id_column="programme_id",
)

FACT_KEY = ("programme_id", "year")
_FACT_KEY_FIELDS = (
    _id_field("programme_id", "Programme measured", parent="programme", cascades=True),
    Field("year", IntegerType(), "Campaign year", required=True, parent="campaign"),
)

ADMISSION = Table(
    "admission",
    (
        *_FACT_KEY_FIELDS,
        _integer_field("capacity", "Places offered", minimum=1),
        _integer_field("applications", "Applications received", minimum=0),
        _integer_field("admitted", "Students admitted", minimum=0),
        _percentage_field(
            "access_rate", "Applicants who got an offer; lower is more selective"
        ),
        _percentage_field("pct_honours", "Admitted students with top school honours"),
        _percentage_field("pct_scholarship", "Admitted students with a scholarship"),
        _percentage_field("pct_women", "Women among the admitted students"),
        Field(
            "row_id",
            LongType(),
            "Feed row behind the measures, if known",
            bookkeeping=True,
        ),
    ),
    key=FACT_KEY,
    partition_by="year",
)

OUTCOME = Table(
    "outcome",
    (
        *_FACT_KEY_FIELDS,
        _percentage_field(
            "employment_rate", "Graduates in work 18 months after the degree"
        ),
        _percentage_field("pct_managerial", "Jobs at managerial level"),
        _percentage_field(
            "pct_permanent", "Jobs with a permanent contract; loads never set it"
        ),
        _percentage_field("pct_full_time", "Full-time jobs"),
        _integer_field("median_salary", "Median net pay in euros a month", minimum=1),
        _integer_field(
            "respondents", "Graduates who answered; a guide to reliability", minimum=0
        ),
    ),
    key=FACT_KEY,
    partition_by="year",
)

# In dependency order: parent tables before child tables.
WAREHOUSE_TABLES = {
    table.name: table
    for table in (INSTITUTION, STUDY_FIELD, CAMPAIGN, PROGRAMME, ADMISSION, OUTCOME)
}

# The headcount measure of each fact table.
HEADCOUNT_COLUMNS = {"admission": "admitted", "outcome": "respondents"}

# Institution attributes supplied by the admission feed.
INSTITUTION_ATTRIBUTES = ("name", "city", "department", "region", "academy")
