"""Parse semicolon-delimited files with Python's csv module as a reference for the Spark readers."""

import csv
import io
import math
import re
from dataclasses import dataclass

from cursus.model.feeds import MISSING_TOKENS
from tests.support.samples import read_table


@dataclass
class ParsedFeedFile:
    about: dict
    encoding: str | None
    header: list
    records: list

    @property
    def file_id(self):
        return self.about["file_id"]

    @property
    def feed(self):
        return self.about["feed"]

    @property
    def status(self):
        if self.encoding is None:
            return "absent"
        if not self.header:
            return "empty"
        return "too_narrow" if self.feed == "survey" and len(self.header) <= 2 else "ok"

    def row_id(self, row_number):
        """Return a row ID that sorts by file ID, then by row number."""
        return self.file_id * 10**6 + row_number

    def column(self, position):
        """Return the column values at ``position``, with None for missing values."""
        return [
            (
                record[position]
                if position < min(len(record), len(self.header))
                and record[position] not in MISSING_TOKENS
                else None
            )
            for record in self.records
        ]

    def feed_rows(self, layout):
        """Return the records as dictionaries of the columns selected by ``layout``."""
        columns = map(self.column, layout.positions.values())
        return [dict(zip(layout.positions, values)) for values in zip(*columns)]


def parse_feed_file(file_row):
    content = file_row["content"]
    if content is None:
        return ParsedFeedFile(file_row, None, [], [])
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    rows = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]
    return ParsedFeedFile(file_row, encoding, rows[0] if rows else [], rows[1:])


def read_feed_files(folder):
    return [parse_feed_file(file_row) for file_row in read_table(folder, "feed_files")]


def read_valid_feed_files(folder, feed=None):
    return [
        f
        for f in read_feed_files(folder)
        if f.status == "ok" and feed in (None, f.feed)
    ]


def parse_decimal(text):
    """Parse a decimal string as a float, returning None if it is invalid or not finite."""
    if not re.fullmatch(r"\s*[-+.0-9eE]+\s*", text, re.ASCII):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None
