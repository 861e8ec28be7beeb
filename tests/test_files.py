"""Test reading source files. All file contents, including malformed lines, are synthetic."""

import csv
import gzip

import pytest

from parcelmill.sources import delimited
from parcelmill.sources.files import read_table, read_tables, write_table
from parcelmill.sources.tables import Sources
from tests.helpers import LARGE_DATA_CONFIG, configured, rows


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = ["" if n % 50 == 0 else f"line {n}" for n in range(1, 2001)]
    file_names = ["a b+c%.csv", "d.txt"]
    for name in file_names:
        (tmp_path / name).write_text("\n".join(texts) + "\n")
    with configured(
        spark, {**LARGE_DATA_CONFIG, "spark.sql.files.maxPartitionBytes": "3000"}
    ):
        lines_df = delimited.read_lines(spark, str(tmp_path))
        actual = rows(lines_df, "file_name", "line_no", "line_text")
    assert actual == [
        (name, n, text) for name in file_names for n, text in enumerate(texts, start=1)
    ]


def test_unions_files_by_column_name(spark, tmp_path):
    input_dir = tmp_path / "prices.csv"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text('\nA.;b\n007;"x;""y"""\n\n1,5\n NA ;"NA"\n')
    (input_dir / "2.txt").write_text(
        'note\r\n"c";"A."\r\n3;1\r\n', encoding="utf-8-sig"
    )
    (input_dir / "3.csv.gz").write_bytes(gzip.compress(b"note\nb\npacked"))
    df = read_table(spark, str(input_dir), skip_rows=1)
    assert rows(df, "`A.`", "b", "c") == [
        (None, "packed", None),
        (" NA ", None, None),
        ("007", 'x;"y"', None),
        ("1", None, "3"),
        ("1,5", None, None),
    ]


@pytest.mark.parametrize("skip_rows", [0, 1])
@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ("1;2;3", "too many fields"),
        ('5" disk;x\n"two\nlines";y', "stray quote"),
        ('1;"open\n2;3', "stray quote"),
    ],
)
def test_malformed_records_raise_with_file_and_line(
    spark, tmp_path, skip_rows, records, complaint
):
    (tmp_path / "t.csv").write_text('a "note\n' * skip_rows + f"a;b\n{records}\n")
    with pytest.raises(
        Exception, match=f"t.csv at line {2 + skip_rows} has .*{complaint}"
    ):
        read_table(spark, tmp_path / "t.csv", skip_rows).count()


def test_preserves_multiline_quoted_fields_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "_STRETCH_LINES", 7)
    values = [f'{n}\r\n\n"\n;' * (n % 3) + "x" for n in range(300)]
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file, delimiter=";").writerows(
            [("n", "text"), *enumerate(values, start=1000)]
        )
    with configured(
        spark, {**LARGE_DATA_CONFIG, "spark.sql.files.maxPartitionBytes": "900"}
    ):
        df = read_table(spark, tmp_path / "t.csv")
        assert [text for _, text in rows(df)] == values


def test_export_round_trips_and_overwrites_previous_output(spark, frame, tmp_path):
    values = [
        " 007 ",
        "a\rb",
        "a\r",
        "\n",
        '"',
        'x";\\',
        "\N{BYTE ORDER MARK}#",
        "\0",
        "na",
        "a",
    ]
    df = frame(
        "a string, b string", *zip(values, values), ("a", "b"), (None, None), ("", "NA")
    )
    path = str(tmp_path / "t.csv")
    write_table(df.limit(0), path)
    assert read_table(spark, path).columns == ["a", "b"]
    write_table(df.repartition(3), path)
    assert rows(read_table(spark, path)) == rows(df.replace(["", "NA"], None))


def test_customer_master_written_by_pandas_keeps_row_count(spark, small, tmp_path):
    groups = Sources(spark, small)["customer_groups"]
    groups.toPandas().to_csv(tmp_path / "groups.csv", sep=";", index=False)
    assert read_table(spark, tmp_path / "groups.csv").count() == groups.count()


def test_headerless_file_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "plain.txt").write_text('note\n007\n"a;b";NA;c\n')
    df = read_table(spark, tmp_path / "plain.txt", skip_rows=1, header=False)
    assert rows(df) == [("007", None, None), ("a;b", None, "c")]


def test_long_quoted_field_is_not_truncated(frame):
    remark = 'a;"' * 100_000
    line = '1;"' + remark.replace('"', '""') + '"'
    lines_df = frame(
        "price_extract_lines",
        ("f", 1, "id;remark"),
        ("f", 2, line),
        ("f", 3, '2;"open'),
    )
    records_df = delimited.parse_records(lines_df, {"REMARK": "remark"}, skip_rows=0)
    assert rows(records_df, "line_no", "remark") == [(2, remark), (3, '"open')]


def test_infers_format_from_file_extension(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "a.parquet"))
    (tmp_path / "b.txt").write_text('code;amount\n007;1,5\n"a;b";N/A\n')
    tables = read_tables(spark, {"a": tmp_path / "a.parquet", "b": tmp_path / "b.txt"})
    assert rows(tables["a"]) == [(0,), (1,)]
    assert rows(tables["b"], "code", "amount") == [("007", "1,5"), ("a;b", None)]
    assert read_table(spark, tmp_path / "b.txt", header=False).count() == 3


def test_missing_path_and_unknown_extension_raise_with_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        read_table(spark, tmp_path / "gone.csv")
    with pytest.raises(ValueError, match="sheet.xlsx"):
        read_table(spark, tmp_path / "sheet.xlsx")
