"""Tests for reading a single CSV file in parallel. The edge-case note values are synthetic."""

import csv
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise import train_folds
from foldwise.sources import csv_records, tables
from foldwise.sources.tables import read_csv, read_numbered_csv
from tests import brute_force

NOTES = [
    None,
    "",
    "NULL",
    "NaN",
    " a, b ",
    '"',
    '""\n"',
    "a\nb",
    "a\r\nb\r",
    "\n\n\n",
    "é\\",
    '\n1,2.0,"x"\n',
]
NOTES += ["#", "x\n" * 150]


def field(value):
    return (
        ""
        if value is None
        else (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value)
        )
    )


def write(path, rows, ending="\n", header="id,x,note"):
    path.write_bytes(
        ending.join([header, *(",".join(map(field, row)) for row in rows)]).encode()
    )
    return str(path)


def make_rows_with_notes(n_rows, first=0):
    return [
        (first + i, i / 4, note)
        for i, note in enumerate(random.Random(first).choices(NOTES, k=n_rows))
    ]


@pytest.fixture
def split_every(spark):
    """Yield a setter for the input split size, and shrink Arrow batches so records also span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    yield lambda n_bytes: spark.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    ("n_bytes", "ending"), [(97, "\n"), (256, "\r\n"), (10**6, "\n")]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, split_every, n_bytes, ending
):
    split_every(n_bytes)
    rows = make_rows_with_notes(70)
    df = read_numbered_csv(spark, write(tmp_path / "one.csv", rows, ending), "position")
    assert sorted(df.collect()) == [(*row, row[0]) for row in rows]


def test_numbers_records_across_files_and_skips_blank_lines(
    spark, tmp_path, split_every
):
    split_every(300)
    write(tmp_path / "a.csv", make_rows_with_notes(20), ending="\n\n")
    write(tmp_path / "b.csv", [])
    write(tmp_path / "c.csv", make_rows_with_notes(20, first=20))
    df = read_numbered_csv(spark, str(tmp_path), "position")
    assert sorted(df.collect()) == [
        (*row, row[0])
        for row in make_rows_with_notes(20) + make_rows_with_notes(20, first=20)
    ]

    write(tmp_path / "d.csv", [], header="x,id,note")
    with pytest.raises(ValueError, match="does not name the columns"):
        read_numbered_csv(spark, str(tmp_path), "position")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_embedded_quote_parsing_matches_single_task_read(
    spark, tmp_path, split_every, ending
):
    fields = [
        '70"',
        'a""b',
        'say "hi"',
        ' "x',
        '"a"b',
        '"a"b"c',
        '"a" "b',
        '"a,"',
        '"\n"',
        '"x"",\n""y"',
        '""',
        "",
    ]
    rng = random.Random(0)
    path = tmp_path / "inches.csv"
    records = [",".join([str(i), *rng.choices(fields, k=2), "end"]) for i in range(150)]
    path.write_bytes(ending.join(["id,height,note,last", *records]).encode())
    expected = read_csv(spark, str(path)).collect()
    assert len(expected) == 150 and '70"' in {row.height for row in expected}
    split_every(400)
    assert sorted(read_numbered_csv(spark, str(path), "position").collect()) == [
        (*row, row.id) for row in expected
    ]


@given(st.text('",a\n'))
def test_record_boundaries_match_stdlib_csv_reader(text):
    lines = text.split("\n")
    reader = csv.reader([f"{line}\n" for line in [*lines, "after"]])
    record_starts = {0, *(reader.line_num for _ in reader)}
    unquoted, quoted = csv_records._starts_quoted(pa.array(lines, pa.binary()))
    assert unquoted.tolist() == [i not in record_starts for i in range(len(lines) + 1)]
    assert (
        quoted.tolist()
        == csv_records._starts_quoted(pa.array(['"', *lines], pa.binary()))[0][
            1:
        ].tolist()
    )


def test_rejects_unterminated_quote(spark, tmp_path):
    (path := tmp_path / "open.csv").write_text('id,note\n1,"a\n2,b\n')
    with pytest.raises(ValueError, match="never closed"):
        read_numbered_csv(spark, str(path), "position")


def test_only_oversized_files_are_split_at_record_boundaries(
    spark, tmp_path, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    for file_no in range(n_cores):
        (tmp_path / f"{file_no}.csv").write_text(
            "id,note\n" + '1,"a\nb"\n' * (100 if file_no else 130)
        )
    monkeypatch.setattr(tables, "MAX_WHOLE_FILE_BYTES", 0)
    assert not tables._has_oversized_file(spark, str(tmp_path))
    assert read_csv(spark, str(tmp_path)).groupBy("id", "note").count().collect() == [
        (1, "a\nb", 100 * n_cores + 30)
    ]
    assert tables._has_oversized_file(spark, str(tmp_path / "0.csv")) == (n_cores > 1)
