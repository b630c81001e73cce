"""Test survey-to-admission programme linking and column mapping repair."""

import csv
import io
import re
import unicodedata
from collections import defaultdict

import pytest

from cursus.model.feeds import ADMISSIONS, FEEDS
from cursus.plans.column_maps import repair_column_maps, scan_repaired_files
from cursus.plans.linking import STOP_WORDS, link_survey_programmes
from tests.support import samples
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_files import read_valid_feed_files
from tests.support.samples import programme_row, read_table


def test_links_to_most_specific_discipline_within_institution(spark, tmp_path):
    survey_labels = {
        1: "Droit",
        2: "Droit de la santé",
        3: "Chimie",
        4: "Non renseigne",
    }
    admission_labels = {
        11: "Licence - DROIT",
        12: "Master SANTE et droit",
        13: "Adroit",
        14: "Non renseigné 2",
    }
    programmes = [
        programme_row(n, 1, label)
        for n, label in (survey_labels | admission_labels).items()
    ]
    input_dir = samples.write_tables(
        tmp_path,
        programme=[*programmes, programme_row(15, 2, "Droit")],
        outcome=[
            {"programme_id": n, "year": 2021, "median_salary": n} for n in survey_labels
        ],
        admission=[
            {"programme_id": programme_id, "year": year, "admitted": year}
            for programme_id in (*admission_labels, 15)
            for year in (2021, 2022)
        ],
    )
    links_df = link_survey_programmes(spark, input_dir)
    assert_same_rows(
        links_df.select(
            "survey_programme_id", "programme_id", "admitted", "median_salary"
        ).collect(),
        [(1, 11, 2022, 1), (2, 12, 2022, 2), (3, None, None, 3), (4, None, None, 4)],
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_links_match_brute_force_search(spark, request, tables):
    def tokenize(label):
        normalized = re.sub(
            r"[^\w\s]", lambda m: "" if unicodedata.combining(m[0]) else " ", label
        )
        tokens = set(normalized.split()) - set(STOP_WORDS)
        return set() if label in ("non renseigne", "autre") else tokens

    input_dir = request.getfixturevalue(tables)
    admission_programme_ids, survey_programme_ids = (
        {row["programme_id"] for row in read_table(input_dir, fact_table)}
        for fact_table in ("admission", "outcome")
    )
    programmes = read_table(input_dir, "programme")
    disciplines_by_institution = defaultdict(list)
    for row in programmes:
        row["words"] = tokenize(unicodedata.normalize("NFD", row["label"].lower()))
        if row["programme_id"] in survey_programme_ids:
            disciplines_by_institution[row["institution_id"]].append(row)
    expected = []
    for row in programmes:
        sort_keys = [
            (candidate is not row, -len(candidate["words"]))
            + (
                candidate["level"] != row["level"],
                candidate["field_id"] != row["field_id"],
            )
            + (candidate["programme_id"],)
            for candidate in disciplines_by_institution[row["institution_id"]]
            if candidate is row
            or (candidate["words"] and candidate["words"] <= row["words"])
        ]
        if sort_keys and row["programme_id"] in admission_programme_ids:
            expected.append((min(sort_keys)[-1], row["programme_id"]))
    expected += [
        (programme_id, None)
        for programme_id in survey_programme_ids - dict(expected).keys()
    ]
    links_df = link_survey_programmes(spark, input_dir).select(
        "survey_programme_id", "programme_id"
    )
    assert_same_rows(links_df.collect(), expected)


def test_column_map_repair_recovers_rows_after_schema_drift(spark, tmp_path):
    rows = [
        samples.admission_row(
            n, capacity=f"2{n}", applications=f"90{n}", access_rate=f"4{n}.5"
        )
        for n in range(8)
    ]
    original_csv = samples.to_csv_bytes(ADMISSIONS, rows)
    lines = [line.split(b";") for line in original_csv.splitlines()]
    for cells in lines:
        cells[2], cells[3] = cells[3], cells[2]
        cells.insert(16, b"oui")
    lines[0][16], lines[0][19], lines[0][113] = (
        b"internat",
        b"demandes",
        b"Access-Rate (%)",
    )
    drifted_csv = b"\n".join(map(b";".join, lines))
    truncated_csv = b"\n".join(
        b";".join(line.split(b";")[:50]) for line in original_csv.splitlines()
    )
    contents = [original_csv, original_csv, original_csv, drifted_csv, truncated_csv]
    files = [
        samples.file_row(file_id, content) for file_id, content in enumerate(contents)
    ]
    input_dir = samples.write_tables(tmp_path, feed_files=files)

    proposals_df = repair_column_maps(spark, input_dir)
    evidence = {
        (row.file_id, row.column_name): row.evidence for row in proposals_df.collect()
    }
    assert {file_id for file_id, _ in evidence} == {3, 4}
    assert evidence[3, "label"] == "in_place"
    assert evidence[3, "code"] == "moved"
    assert evidence[3, "applications"] == "renamed"
    assert evidence[4, "access_rate"] == "missing"
    staged_df = scan_repaired_files(spark, input_dir)
    original, repaired = (
        staged_df.filter(f"file_id = {n}").drop("file_id").collect() for n in (0, 3)
    )
    assert len(original) == 8
    assert_same_rows(repaired, original)


def test_text_column_positions_are_inferred_from_values(spark, medium_tables, tmp_path):
    largest_file = max(
        read_valid_feed_files(medium_tables, "admissions"),
        key=lambda file: len(file.records),
    )
    n_cols = len(largest_file.header)
    reversed_csv = io.StringIO()
    csv.writer(reversed_csv, delimiter=";").writerows(
        [
            range(n_cols),
            *(record[::-1] for record in largest_file.records if len(record) == n_cols),
        ]
    )
    files = [
        *read_table(medium_tables, "feed_files"),
        samples.file_row(0, reversed_csv.getvalue()),
    ]
    proposals_df = repair_column_maps(
        spark, samples.write_tables(tmp_path, feed_files=files)
    )
    positions = dict(
        collect_rows(
            proposals_df.filter("file_id = 0").select(
                "column_name", "proposed_position"
            )
        )
    )
    for name in ("status", "code", "name", "department", "region", "academy", "track"):
        assert positions[name] == n_cols - 1 - ADMISSIONS.positions[name]


def test_proposals_handle_inserted_column_and_renamed_headers(spark, medium_tables):
    files = read_valid_feed_files(medium_tables)
    headers = {file.file_id: list(map(str.lower, file.header)) for file in files}
    proposals = repair_column_maps(spark, medium_tables).collect()
    assert {row.feed for row in proposals} == {feed.name for feed in FEEDS}
    for row in proposals:
        header = headers[row.file_id]
        position = row.usual_position + ("internat" in header[: row.usual_position + 1])
        assert row.proposed_position == (
            position if position < len(header) > 1 else None
        )
