import math
from datetime import datetime

import pytest

from foldwise.runtime import create_small_dataframe
from foldwise.sources.tables import read_csv, write_csv
from tests.builders import collect_values_by_id

LAYOUT = {"id": "bigint", "Name": "string", "x": "double", "flag": "boolean"}
# All CSV lines in this module, including the corrupted ones, are synthetic test data.
LINES = {
    '1,"a,""b""", 1.5e1 ,TRUE': ("ok", 1, 'a,"b"', 15.0, True),
    '+2, ,".5",0': ("ok", 2, " ", 0.5, False),
    '"",, ,': ("ok", None, None, None, None),
    '3,"' + 'x""' * 20_000 + '",1.,1': ("ok", 3, 'x"' * 20_000, 1.0, True),
    "": "malformed",
    "1,a,1": "malformed",
    "1,a,1,1,": "malformed",
    '1,"a,1,1': "malformed",
    '1,a"b,1,1': "malformed",
    '1,"a"b,1,1': "malformed",
    "9223372036854775808,a,1,1": "bad_value",
    "1.0,a,1,1": "bad_value",
    "１,a,1,1": "bad_value",
    "1,a,1d,1": "bad_value",
    "1,a,NaN,1": "bad_value",
    "1,a,1e999,1": "bad_value",
    "1,a,\t1,1": "bad_value",
    '1,a,"1,5",1': "bad_value",
    "1,a,1,yes": "bad_value",
    "id,Name,x,flag": "bad_value",
}


def make_lines_and_headers(spark, files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]
    lines_df = create_small_dataframe(
        spark, rows, "file_id bigint, line_no bigint, line_text string"
    )
    return lines_df.filter("line_no > 1"), lines_df.filter("line_no = 1")


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    strings = [
        None,
        "",
        " ",
        "NULL",
        "NaN",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        " a, ",
        "\t#",
        "é",
        "🚴\0",
    ]
    numbers = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        0.1 + 0.2,
        1.7976931348623157e308,
    ]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2024, 3, 31, 2, 30, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    rows = [
        (text, i, numbers[i % 8], timestamps[i % 4], text)
        for i, text in enumerate(strings)
    ]
    df = create_small_dataframe(
        spark, rows, "first string, id int, x double, at timestamp_ntz, last string"
    )
    for _ in range(2):
        write_csv(df, str(tmp_path))
    reloaded_df = read_csv(spark, str(tmp_path), df.schema, multiline=True)
    assert repr(reloaded_df.toArrow().sort_by("id").to_pylist()) == repr(
        df.toArrow().to_pylist()
    )


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="'notes.txt' is not earlier output"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_infers_schema_and_rejects_ragged_rows(spark, tmp_path):
    lines = ["id,x,flag,name", '1,-Infinity,true,""', '2,"",False,', '3,nan,,"a ""b"""']
    (tmp_path / "good.csv").write_bytes("\r\n".join(lines).encode())
    df = read_csv(spark, str(tmp_path / "good.csv"))
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,x:double,flag:boolean,name:string>"
    )
    assert repr(collect_values_by_id(df, "x")) == "[-inf, None, nan]"
    assert collect_values_by_id(df, "name") == ["", None, 'a "b"']
    (tmp_path / "ragged.csv").write_text("id,x\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "ragged.csv")).collect()
