"""Builders for small test tables. All names, codes and figures are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cursus.model.feeds import ADMISSIONS, INPUT_SCHEMAS, SURVEYS
from cursus.model.seeds import CAMPAIGNS, STUDY_FIELDS
from cursus.model.tables import CAMPAIGN, LEVELS, STUDY_FIELD, WAREHOUSE_TABLES

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
PUBLISHED_AT = datetime(2023, 3, 1, 23, 30, tzinfo=UTC)


def write_tables(folder, **rows):
    """Write all tables as Parquet. Omitted tables use their default seed data or are empty."""
    rows.setdefault(
        "study_field", [dict(zip(STUDY_FIELD.columns, row)) for row in STUDY_FIELDS]
    )
    rows.setdefault("campaign", [dict(zip(CAMPAIGN.columns, row)) for row in CAMPAIGNS])
    schemas = INPUT_SCHEMAS | {
        name: table.schema for name, table in WAREHOUSE_TABLES.items()
    }
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        columns = (
            WAREHOUSE_TABLES[name].columns if name in WAREHOUSE_TABLES else schema.names
        )
        pq.write_table(table.select(columns), folder / f"{name}.parquet")
    return str(folder)


def read_table(folder, name):
    """Read a Parquet table from ``folder`` as a list of dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def admission_row(row_id, **overrides):
    defaults = {
        "file_year": 2023,
        "code": "0000001A",
        "name": "Université de Valmer",
        "label": "Droit",
    }
    return {"row_id": row_id, "published_at": PUBLISHED_AT, **defaults, **overrides}


def survey_row(row_id, **overrides):
    defaults = {
        "degree": "master",
        "survey_year": "2023",
        "name": "Université de Valmer",
        "discipline": "Droit",
        "situation": "18 mois après le diplôme",
    }
    return {"row_id": row_id, "published_at": PUBLISHED_AT, **defaults, **overrides}


def institution_row(institution_id, name, **overrides):
    code = f"{institution_id:07d}A"
    return {"institution_id": institution_id, "code": code, "name": name, **overrides}


def programme_row(programme_id, institution_id, label, **overrides):
    ids = {
        "programme_id": programme_id,
        "institution_id": institution_id,
        "field_id": 6,
    }
    return {**ids, "label": label, "level": "Master", **overrides}


def file_row(file_id, content, feed="admissions"):
    metadata = {"file_year": 2023} if feed == "admissions" else {"degree": "master"}
    name = f"{file_id}.csv"
    return {
        "file_id": file_id,
        "file_name": name,
        "feed": feed,
        "content": content,
        **metadata,
    }


def to_csv_bytes(feed, rows, encoding="utf-8"):
    """Serialize feed rows to semicolon-delimited CSV bytes."""
    names_by_position = {position: name for name, position in feed.positions.items()}
    header = [
        names_by_position.get(i, f"other_{i}")
        for i in range(max(names_by_position) + 2)
    ]
    lines = [
        header,
        *([_quote_csv_field(row.get(name)) for name in header] for row in rows),
    ]
    return "".join(";".join(fields) + "\r\n" for fields in lines).encode(
        encoding, "replace"
    )


def generate_edge_case_tables(seed=1):
    """Generate random table rows with deliberately malformed, tied and boundary values."""
    rng = random.Random(seed)
    admissions = [
        _generate_admission_row(rng, row_id)
        for row_id in rng.sample(range(-50, 10**12), 500)
    ]
    surveys = [
        _generate_survey_row(rng, row_id) for row_id in rng.sample(range(10**6), 700)
    ]
    admissions += [{**row, "row_id": row["row_id"] + 10**12} for row in admissions[:40]]
    files = [
        file_row(1, to_csv_bytes(ADMISSIONS, admissions[:60])),
        {
            **file_row(2, to_csv_bytes(ADMISSIONS, admissions[60:120], "latin-1")),
            "file_year": 2021,
        },
        {
            **file_row(3, to_csv_bytes(ADMISSIONS, admissions[120:140])),
            "file_year": None,
        },
        {
            **file_row(4, to_csv_bytes(SURVEYS, surveys[:80], "utf-8-sig"), "survey"),
            "degree": None,
        },
        file_row(5, to_csv_bytes(SURVEYS, surveys[80:160]), "survey"),
        *(
            file_row(10 + n, content)
            for n, content in enumerate(EDGE_CASE_FILE_CONTENTS)
        ),
        *(
            file_row(50 + n, content, "survey")
            for n, content in enumerate(EDGE_CASE_FILE_CONTENTS)
        ),
    ]
    closure_codes = (
        "0000002A",
        "\t0000003A ",
        "0000003A",
        "0000004a",
        "9999999Z",
        None,
    )
    return {
        **_generate_warehouse_tables(rng),
        "admission_feed": admissions,
        "survey_feed": surveys,
        "feed_files": files,
        "catalog_lookups": _generate_lookup_rows(rng),
        "closure_requests": [{"code": code} for code in closure_codes],
    }


EDGE_CASE_FILE_CONTENTS = (
    None,
    b"",
    b"\n\r\n\n",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf\r\nfili;FILI;fili",
    b"a;b\n1;2\n",
    b"a,b,c\n1,2,3",
    b'\xef\xbb\xbf"do;maine";"two\nlines";"say ""hi"""\r\n'
    + b'1;2.5;x\r\n\r\n"3";;"NA"\r\n4\r\n5;6;7;8;9',
    b"ann\xe9e;annee_bis;Disc\n"
    + b'5" pipe;"open\r\n\n\r\n;still ""open""\n";a"b"c\n"";" ";\n \n1e3; 7 ;+.5\n',
    b'x;y;z\n"a\n";"b\n";"c\n"\n";";"""";"\n"""\n'
    + b"1;0.1;\n" * 13
    + b"2;0.1;1e999\n",
)

_INSTITUTION_NAMES = (
    "Université de Valmer",
    "UNIVERSITÉ DE VALMER",
    f"Universite{COMBINING_ACUTE} de Valmer",
    "Univerité de Valmer",
    "Université de Valmer - campus du port",
    "Université de Valmer - campus des dunes",
    "I.U.T de Corvelle",
    'Lycée "Prépa"; annexe\nnord',
    "Lycée prepa 100% réussite",
    "Lyc_e prepa",
    "Faculté libre de Brissonne - Collège des hautes terres du sud",
    "Collège des hautes terres du sud - Fondation des arts de la côte",
    "Fondation des arts de la côte - Pôle des savoirs de la vallée",
    "Pôle des savoirs de la vallée",
    "\N{GRADUATION CAP} École des caps " * 30,
    "al",
    "z",
    " ",
    "nan",
    "",
)
_SUBJECTS = (
    "Droit",
    "droit",
    f"{NO_BREAK_SPACE}Droit\t",
    "Licence Pro Économie",
    "BTS Distribution",
    "MASTER SANTÉ",
    "CPGE Physique",
    "Enseignement premier degré",
    "x" * 255 + " informatique",
    "x" * 255 + " biologie",
    "Non renseigne",
    "nan",
    "",
    None,
)
_EDGE_CASE_NUMBERS = (
    "0",
    "0.4",
    "0.5",
    "-0.4",
    "-0.5",
    "-0.004",
    "100.004",
    "100.005",
    "41.005",
    "1000",
    "+40",
    ".5",
    "60.",
    "5E1",
    "1e-400",
    "1e400",
    "1e25",
    "2147483647.4",
    "2147483647.5",
    "\t7 ",
    f"7{NO_BREAK_SPACE}",
    "100.00499999999999999",
    "12,5",
    "1 970",
    f"1{NO_BREAK_SPACE}970",
    "1.850,50",
    "1d",
    "0x1F",
    "inf",
    "NaN",
    "ns",
    "-",
    ".",
    "",
    "\N{ARABIC-INDIC DIGIT FIVE}",
    None,
)
_LOCATIONS = (
    "Valmer",
    " valmer",
    "Zed",
    "École",
    "all",
    "Non renseigne",
    "v" * 150,
    "nan",
    None,
)
_INSTITUTION_CODES = (
    *("0000001A",) * 6,
    *(f"{number:07d}A" for number in range(2, 22)),
    f"{NO_BREAK_SPACE}0000002A\n",
    "0000001a",
    "000001A",
    "I0000007",
    "",
    None,
)


def _quote_csv_field(value):
    needs_quotes = value and any(char in value for char in ';"\r\n')
    return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""


def _generate_numeric_string(rng):
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.2
        else str(rng.randint(25, 60))
    )


def _generate_admission_row(rng, row_id):
    return admission_row(
        row_id,
        published_at=PUBLISHED_AT + timedelta(hours=rng.randint(-50, 50)),
        file_year=rng.randint(2020, 2024),
        row_year=rng.choice(("2021", "2022.9", "-1.5", "3e9", "2021-2022", None)),
        code=rng.choice(_INSTITUTION_CODES),
        name=rng.choice((*_INSTITUTION_NAMES, None)),
        track=rng.choice(_SUBJECTS),
        label=rng.choice(_SUBJECTS),
        **{
            column: rng.choice(_LOCATIONS)
            for column in ("city", "department", "region", "academy")
        },
        **{measure: _generate_numeric_string(rng) for measure in ADMISSIONS.measures},
    )


def _generate_survey_row(rng, row_id):
    situations = (
        "à 18 mois",
        "18 mois",
        "30 mois",
        "18 mois et 30 mois",
        "18 MOIS",
        None,
    )
    years = ("2010", "2 022,7", "2022", "2024", "2147483647", "2009,9", "3e9", None)
    return survey_row(
        row_id,
        degree=rng.choice(("master", "master", "licence", "Master")),
        survey_year=rng.choice(years),
        code=rng.choice(_INSTITUTION_CODES),
        name=rng.choice(
            (
                *_INSTITUTION_NAMES,
                *_INSTITUTION_NAMES[:1] * 8,
                "Institut de nulle part",
                None,
            )
        ),
        discipline=rng.choice(_SUBJECTS),
        situation=rng.choice(situations),
        **{measure: _generate_numeric_string(rng) for measure in SURVEYS.measures},
    )


def _generate_warehouse_tables(rng):
    def sample_percentage():
        percentages = ("0", "0.05", "10", "10", "33.35", "80.04", "100")
        return rng.choice((None, *map(Decimal, percentages)))

    def sample_count(*boundary_values):
        return rng.choice((None, *boundary_values))

    locations = [
        location for location in _LOCATIONS if location is None or len(location) <= 100
    ]
    institutions = [
        institution_row(
            institution_id,
            rng.choice((*_INSTITUTION_NAMES[4:9], "")),
            academy=rng.choice(locations),
            region=rng.choice(locations),
        )
        for institution_id in range(1, 12)
    ]
    institutions.append(institution_row(40, "Institut créé", code="I9999998"))
    institutions.append(
        institution_row(41, "Hors règles", kind="Lycée", city="v" * 101)
    )
    labels = sorted({subject[:255] for subject in _SUBJECTS if subject})
    programmes = [
        programme_row(
            100 * institution_id + n,
            institution_id,
            label,
            field_id=rng.choice((None, 6, 6, *range(1, 13))),
            level=rng.choice(LEVELS),
        )
        for institution_id in range(1, 11)
        for n, label in enumerate(rng.sample(labels, 8))
    ]
    fact_keys = [
        {"programme_id": programme["programme_id"], "year": year}
        for programme in programmes
        for year in (2021, 2022, 2023)
    ]
    fields = [dict(zip(STUDY_FIELD.columns, row)) for row in STUDY_FIELDS]
    fields[5]["label"] = "Droit et institutions"
    fields[2] |= {"label": fields[1]["label"], "sector": None}
    return {
        "study_field": fields,
        "institution": institutions,
        "programme": programmes,
        "admission": [
            key
            | {name: sample_percentage() for name in ADMISSIONS.measures[3:]}
            | {
                "capacity": sample_count(1, 30),
                "admitted": sample_count(0, 25, 2**31 - 1),
            }
            | {"applications": sample_count(0, 10, 11, 50, 51, 900, 2**31 - 1)}
            for key in rng.sample(fact_keys, 190)
        ],
        "outcome": [
            key
            | {
                name: sample_percentage()
                for name in (*SURVEYS.measures[1:4], "pct_permanent")
            }
            | {"median_salary": sample_count(1, 1875, 2500, 2501, 2**31 - 1)}
            | {"respondents": sample_count(4, 5, 19, 20, 29, 30, 30, 60, 90, 2**31 - 1)}
            for key in rng.sample(fact_keys, 190)
        ],
    }


def _generate_lookup_rows(rng):
    host = "https://files.example"

    def generate_resource():
        fields = {
            "title": rng.choice(("Données 2023", "ÉDITION Master", None)),
            "format": rng.choice(("csv", "Text/CSV", " csv", "pdf", None)),
            "url": rng.choice((f"{host}/A.CSV", f"{host}/2023", "", None)),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def generate_response_body():
        valid_body = json.dumps(
            {
                "resources": [generate_resource() for _ in range(rng.randint(0, 5))],
                "n": 1,
            }
        )
        malformed_bodies = (
            valid_body[:-1],
            valid_body + "x",
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
        )
        malformed_bodies += ("{}", "<html>", "", None)
        wrong_schema_bodies = (
            '{"resources": 3}',
            '{"resources": [3, null, [], {"title": 7, "url": "a.csv"}]}',
        )
        return rng.choice((valid_body,) * 12 + malformed_bodies + wrong_schema_bodies)

    lookups = [
        {
            "lookup_id": lookup_id,
            "file_name": f"{rng.randint(1, 14)}.csv",
            "slug": "data-set",
            "keyword": rng.choice(("2023", "édition", "CSV", "absent", "", None)),
            "http_status": rng.choice((200, 200, 200, 200, 399, 400, None)),
            "body": generate_response_body(),
        }
        for lookup_id in range(150)
    ]
    return lookups + lookups[:10]
