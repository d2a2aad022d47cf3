"""CSV line ingest against a plain Python parse of the same lines."""

import csv
import io
import re

import duckdb
import pytest
from starload.plans.model import INTEGER_COLUMNS, SOURCE_COLUMNS

HEADER = ",".join(SOURCE_COLUMNS)
PLAIN = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?[0-9]+\.[0-9]+$")


def _python_parse(lines):
    """(accepted rows, problems) by the ingest rules, using the csv module."""
    accepted, problems = [], []
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if text.strip() == "" or line_no == 1:
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) != 18:
            problems.append((file_name, line_no, None, "field_count", text))
            continue
        row = {}
        for name, value in zip(SOURCE_COLUMNS, fields):
            value = None if value in ("", "NA") else value
            if name in INTEGER_COLUMNS and value is not None:
                if PLAIN.match(value):
                    row[name] = int(value)
                elif DECIMAL.match(value):
                    row[name] = int(value.split(".")[0])
                    problems.append((file_name, line_no, name, "truncated", value))
                else:
                    row[name] = None
                    problems.append((file_name, line_no, name, "not_a_number", value))
            else:
                row[name] = value
        accepted.append((file_name, line_no, *[row[c] for c in SOURCE_COLUMNS]))
    return accepted, problems


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def delivered(data_root):
    return duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{data_root}/sf0.01/entry_files.parquet'"
    ).fetchall()


def test_event_dimension_export_reads_back_unchanged(spark, work_dir):
    from starload.sources.csv_files import csv_export, csv_scan
    # Invented event names covering commas, quotes, a line break, empty and NULL.
    rows = [('Row "Pairs", Open', "Row", 1), ("Judo\nOpen", "Judo", 2), ("", None, 3),
            (None, "x", 4), ("Ümlaut  spaced ", "Ü", 5), ("Row 'A'", "Row", 6)]
    df = spark.createDataFrame(rows, "event string, sport string, dim_event_key bigint")
    csv_export(df, f"{work_dir}/events")
    back = csv_scan(spark, f"{work_dir}/events", "event string, sport string, dim_event_key bigint")
    assert sorted(map(tuple, back.collect()), key=_key) == sorted(rows, key=_key)
    header = spark.read.text(f"{work_dir}/events").first()[0]
    assert header == "event,sport,dim_event_key"
