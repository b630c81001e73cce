"""Tests for reading and profiling semicolon-delimited files, using Python's csv as a reference."""

import random
import statistics
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from cursus.jobs.files import (
    explore_files,
    explore_folder,
    profile_numeric,
    scan_admission_files,
    scan_survey_files,
)
from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS
from cursus.plans import headers
from cursus.plans.file_profiles import (
    column_profile,
    summarise_columns,
    preview_files,
    scan_file_status,
    preview_from_summaries,
    shapes_from_summaries,
)
from cursus.sources import large_files
from cursus.sources.files import FeedFiles
from cursus.sources.landing import Landing
from cursus.sources.tables import open_tables
from tests.support import samples
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_files import (
    read_feed_files,
    parse_decimal,
    read_valid_feed_files,
)

LAYOUTS = {feed.name: feed for feed in FEEDS}
LEVELS = {"master": "Master"}


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def expected_file_statuses(folder):
    return [
        (
            (
                file.file_id,
                file.status,
                file.encoding,
                len(file.header),
                len(file.records),
            )
            if file.encoding
            else (file.file_id, "absent", None, None, None)
        )
        for file in read_feed_files(folder)
    ]


def columns(folder):
    for file in read_valid_feed_files(folder):
        for position, name in enumerate(file.header):
            yield file.file_id, position, name, file.column(position)


def inferred_type(cells):
    non_null = [cell for cell in cells if cell is not None]
    if not cells or any(parse_decimal(cell) is None for cell in non_null):
        return "text"
    is_integer = non_null == cells and not any(
        char in cell for cell in cells for char in ".eE"
    )
    return "integer" if is_integer else "float"


def expected_previews(folder):
    return [
        (file_id, row_no, position, name, cell)
        for file_id, position, name, cells in columns(folder)
        for row_no, cell in enumerate(cells[:3], 1)
    ]


def expected_column_profiles(folder):
    return [
        (
            *column_info,
            inferred_type(cells),
            len(cells),
            cells.count(None),
            (
                float(round(Fraction(100 * cells.count(None), len(cells)), 1))
                if cells
                else None
            ),
            next((cell for cell in cells if cell is not None), "N/A"),
        )
        for *column_info, cells in columns(folder)
    ]


def test_file_scan_reports_status_encoding_and_shape(spark, folder):
    assert_same_rows(
        scan_file_status(spark, folder).collect(), expected_file_statuses(folder)
    )


def test_admission_files_are_staged_by_position(spark, folder):
    expected = [
        (file.file_id, row_no, file.about["file_year"], *row.values())
        for file in read_valid_feed_files(folder, "admissions")
        for row_no, row in enumerate(file.feed_rows(ADMISSIONS), 1)
    ]
    assert_same_rows(scan_admission_files(spark, folder).collect(), expected)


def test_survey_files_are_staged_with_degree_level(spark, folder):
    expected = [
        (file.file_id, row_no, degree, LEVELS.get(degree, "Licence Pro"), *row.values())
        for file in read_valid_feed_files(folder, "survey")
        for degree in [file.about["degree"]]
        for row_no, row in enumerate(file.feed_rows(SURVEYS), 1)
    ]
    assert_same_rows(scan_survey_files(spark, folder).collect(), expected)


def test_positions_are_configurable_and_skipped_files_are_reported(
    spark, tmp_path, caplog
):
    files = map(samples.file_row, (1, 2, 3), (b"a;b\n1;2;3", None, b""))
    folder = samples.write_tables(tmp_path, feed_files=list(files))
    layout = replace(ADMISSIONS, positions={"code": 1, "name": 2})
    staged_df = scan_admission_files(
        spark, folder, layout=layout, output=tmp_path / "out"
    )
    assert collect_rows(staged_df) == [(1, 1, 2023, "2", None)]
    skipped_df = open_tables(spark, tmp_path / "out")["skipped_file"].select(
        "file_name", "status"
    )
    assert sorted(collect_rows(skipped_df)) == [("2.csv", "absent"), ("3.csv", "empty")]
    assert "absent files skipped: 1" in caplog.text


def test_landing_zone_distinguishes_empty_and_absent_files(spark, tmp_path):
    folder = tmp_path / "in box+1"
    folder.mkdir()
    contents = {
        "admissions_2022.csv": b"",
        "survey_master.csv": b"a;b;c\n1",
        "unwanted.csv": b"x",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    landing = Landing.standard(spark, str(folder), [2022])
    assert sorted(collect_rows(scan_file_status(spark, landing))) == [
        (1, "empty", "utf-8", 0, 0),
        (2, "ok", "utf-8", 3, 1),
        (3, "absent", None, None, None),
    ]


def test_preview_shows_the_first_three_records(spark, folder):
    assert_same_rows(preview_files(spark, folder).collect(), expected_previews(folder))


def test_explore_files_profiles_every_column_and_publishes_all_tables(
    spark, folder, tmp_path
):
    profile_df = explore_files(spark, folder, output=tmp_path)
    assert_same_rows(profile_df.collect(), expected_column_profiles(folder))
    published = open_tables(spark, tmp_path)
    assert len(published) == 7
    assert not any(table.isEmpty() for table in published.values())


def test_numeric_profile_is_exact(spark, folder, tmp_path):
    expected = []
    for *column_info, cells in columns(folder):
        if inferred_type(cells) == "text":
            continue
        values = [parse_decimal(cell) for cell in cells if cell is not None]
        stats = [None] * 7
        if values:
            stddev = statistics.stdev(values) if len(values) > 1 else None
            quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
            stats = [statistics.fmean(values), stddev, *quantiles]
        expected.append((*column_info, len(values), *stats))
    assert_same_rows(
        profile_numeric(spark, folder, output=tmp_path).collect(), expected
    )
    means = [
        row.mean
        for row in open_tables(spark, tmp_path)["numeric_profile"].dropna().collect()
    ]
    assert means and all(mean == round(mean, 2) for mean in means)


def test_missing_headers_get_suggestions(spark, folder):
    def suggest_columns(name, header):
        return "|".join(cell for cell in header if name[:4] in cell.lower()) or None

    expected = [
        (
            file.file_id,
            name,
            name in file.header,
            None if name in file.header else suggest_columns(name, file.header),
        )
        for file in read_valid_feed_files(folder)
        for name in LAYOUTS[file.feed].expected_headers
    ]
    assert_same_rows(headers.schema_missing_columns(spark, folder).collect(), expected)


def test_common_columns_ignore_case(spark, folder):
    admissions, surveys = (
        Counter(
            name
            for f in read_valid_feed_files(folder, feed)
            for name in set(map(str.lower, f.header))
        )
        for feed in LAYOUTS
    )
    expected = [
        (name, admissions[name], surveys[name]) for name in admissions & surveys
    ]
    assert_same_rows(headers.schema_common_columns(spark, folder).collect(), expected)


def test_join_key_candidates_preserve_original_column_names(spark, folder):
    counts = Counter(
        (file.feed, name)
        for file in read_valid_feed_files(folder)
        for name in set(file.header)
        if any(hint in name.lower() for hint in LAYOUTS[file.feed].subject_hints)
    )
    expected = [(*candidate, n) for candidate, n in counts.items()]
    assert_same_rows(headers.schema_join_candidates(spark, folder).collect(), expected)


def test_schema_drift_uses_most_common_header_as_baseline(spark, folder):
    expected = []
    for feed, layout in LAYOUTS.items():
        file_headers = {
            file.file_id: dict(enumerate(map(str.lower, file.header)))
            for file in read_valid_feed_files(folder, feed)
        }
        for position in layout.positions.values():
            counts = Counter(
                header[position]
                for header in file_headers.values()
                if position in header
            )
            baseline = min(counts, key=lambda name: (-counts[name], name), default=None)
            for file_id, header in file_headers.items():
                if counts and header.get(position) != baseline:
                    moved_to = min(
                        (idx for idx in header if header[idx] == baseline), default=None
                    )
                    expected.append(
                        (file_id, position, baseline, header.get(position), moved_to)
                    )
    assert_same_rows(headers.schema_drift(spark, folder).collect(), expected)


@pytest.mark.parametrize("whole_file_bytes", [2**20, 0], ids=["whole", "in_blocks"])
def test_parser_matches_csv_module_on_fuzzed_input(spark, tmp_path, whole_file_bytes):
    # Deliberately malformed synthetic input, with quotes and line breaks at random positions.
    rng = random.Random(7)
    tokens = [b'"', b'"', b'""', b";", b";", b"\n", b"\r\n", b"a", b" ", "é".encode()]
    suffixes = [b'x";', b'x";\xe9']
    contents = [
        b"".join([b"h;" * 30, b"\n", *rng.choices(tokens, k=300), rng.choice(suffixes)])
        for _ in range(12)
    ]
    rows = [
        samples.file_row(*file)
        for file in enumerate([*contents, *samples.EDGE_CASE_FILE_CONTENTS])
    ]
    folder = samples.write_tables(tmp_path / "tables", feed_files=rows)
    landing = Landing.unpack(
        open_tables(spark, folder)["feed_files"], str(tmp_path / "in box+1")
    )
    landing = replace(landing, whole_file_bytes=whole_file_bytes, block_bytes=7)
    files = FeedFiles.open(spark, landing)
    assert (files.contents.pieces is not None) == (whole_file_bytes == 0)
    assert_same_rows(
        scan_file_status(spark, files).collect(), expected_file_statuses(folder)
    )
    expected = [
        (file_id, row_no, position, cell)
        for file_id, position, _, cells in columns(folder)
        for row_no, cell in enumerate(cells, 1)
        if cell is not None
    ]
    assert_same_rows(files.cells().collect(), expected)
    assert_same_rows(preview_files(spark, files).collect(), expected_previews(folder))
    summaries = summarise_columns(files)
    assert_same_rows(
        column_profile(summaries).collect(), expected_column_profiles(folder)
    )
    assert_same_rows(
        preview_from_summaries(summaries).collect(), expected_previews(folder)
    )
    assert_same_rows(shapes_from_summaries(summaries).collect(), files.shapes.collect())


# Synthetic edge cases: file name -> (content, expected header, expected records).
PARSING_EDGE_CASES = {
    "marked.csv": (
        b'\xef\xbb\xbf"a;b";c\n\xe9;2;3\n',
        ['ï»¿"a', 'b"', "c"],
        [["é", "2", "3"]],
    ),
    "lone return.csv": (b"a;b\n1;2\r", ["a", "b"], [["1", "2\r"]]),
    "open quote.csv": (b'a\n"x\ny\n', ["a"], [["x\ny\n"]]),
    "adm[1].csv": (b"a\n1\n", ["a"], [["1"]]),
    "_adm.csv": (b"a\n2\n", ["a"], [["2"]]),
    ".hidden/a:b {50%}*.csv": (b"a\n3\n", ["a"], [["3"]]),
}


@pytest.mark.parametrize("whole_file_bytes", [2**20, 0], ids=["whole", "in_blocks"])
def test_parsed_output_is_independent_of_file_size_and_name(
    spark, tmp_path, whole_file_bytes
):
    folder = tmp_path / "in"
    (folder / ".hidden").mkdir(parents=True)
    (tmp_path / "outside.csv").write_bytes(b"a\n4\n")
    for name, (content, _, _) in PARSING_EDGE_CASES.items():
        (folder / name).write_bytes(content)
    absent = ["../outside.csv", ".hidden", "adm1.csv"]
    names = [*PARSING_EDGE_CASES, *absent]
    rows = [
        {**samples.file_row(n, None), "file_name": name} for n, name in enumerate(names)
    ]
    manifest_df = open_tables(spark, samples.write_tables(tmp_path, feed_files=rows))[
        "feed_files"
    ]
    files = FeedFiles.open(
        spark, Landing(manifest_df, str(folder), whole_file_bytes, block_bytes=3)
    )

    shapes = {row.file_name: (row.status, row.header) for row in files.shapes.collect()}
    present = {
        name: ("ok", header) for name, (_, header, _) in PARSING_EDGE_CASES.items()
    }
    assert shapes == present | dict.fromkeys(absent, ("absent", None))
    actual = files.head(5).orderBy("file_id").collect()
    assert [[row["values"]] for row in actual] == [
        records for _, _, records in PARSING_EDGE_CASES.values()
    ]


def test_oversized_record_marks_only_its_file_unreadable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_PIECE_BYTES", 100)
    (tmp_path / "admissions_2021.csv").write_bytes(b'a\n"never closed' + b"\n1" * 200)
    (tmp_path / "admissions_2022.csv").write_bytes(b"a" + b"\n1" * 200)
    landing = replace(
        Landing.discover(spark, str(tmp_path)), whole_file_bytes=0, block_bytes=20
    )
    files = FeedFiles.open(spark, landing)
    status_by_year = dict(collect_rows(files.shapes.select("file_year", "status")))
    assert status_by_year == {2021: "unreadable", 2022: "ok"}
    assert files.staged(ADMISSIONS).count() == 200


def test_explore_folder_discovers_files_without_a_manifest(spark, tmp_path):
    long_csv = b"cod_uai;n;late\n" + b"x;1;\n" * 700 + b"x;NA;text\n"
    contents = {
        "admissions/lot 1/admissions_2022.csv": long_csv,
        "admissions/_copy": long_csv,
        "survey.csv": b"a;b\n1;2",
        "survey[2].csv": b"annee;diplome;\xe9\n",
        ".Survey": b"",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    expected = [
        ("admissions", len(long_csv), "ok", "utf-8", 3, 701, 1, 701, 13),
        (None, len(long_csv), "ok", "utf-8", 3, 701, 1, 701, 0),
        ("survey", 7, "too_narrow", "utf-8", 2, 1, None, None, None),
        ("survey", 16, "ok", "latin-1", 3, 0, 0, 0, 9),
        (None, 0, "empty", "utf-8", 0, 0, None, None, None),
    ]
    actual = explore_folder(spark, tmp_path / "in", output=tmp_path / "out").collect()
    assert {row.file_name: row[1:] for row in actual} == dict(
        zip(contents, expected, strict=True)
    )
    published = open_tables(spark, tmp_path / "out")
    assert len(published) == 8
    assert (
        collect_rows(published["numeric_profile"].select("n_values", "mean"))
        == [(700, 1.0)] * 2
    )
    assert published["preview"].count() == 2 * 3 * 3


def test_large_cell_does_not_cause_stack_overflow(spark, tmp_path):
    content = b'note\n"' + b'a""\n;' * 100_000 + b'"\n'
    folder = samples.write_tables(tmp_path, feed_files=[samples.file_row(1, content)])
    (cell,) = FeedFiles.open(spark, folder).cells().collect()
    assert cell.value == 'a"\n;' * 100_000
