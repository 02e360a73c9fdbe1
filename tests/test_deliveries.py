"""Test ingestion of CSV files that may contain malformed records. The malformed lines here are synthetic."""

import random
import re
from contextlib import suppress
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.types import StructType
from riskloom.sources.deliveries import infer_types, read_lines, parse_lines
from riskloom.sources.store import Store
from tests.helpers import assert_rows_equal

NULL_VALUES = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture
def lines_of(table):
    def build_lines_df(**files):
        lines = [
            (name, line_no, text)
            for name, texts in files.items()
            for line_no, text in enumerate(texts, 1)
        ]
        schema = "line_id bigint, file_name string, line_no int, line_text string"
        return table(schema, *((line_id, *line) for line_id, line in enumerate(lines)))

    return build_lines_df


def test_validates_each_line_independently(lines_of):
    expected_by_line = {
        '1,"a, ""b""",1.5e2\r': (1, 'a, "b"', 150.0, None),
        '-12.0,5" pipe\\,"NA"': (-12, '5" pipe\\', None, None),
        "1e3, padded ": (1000, " padded ", None, None),
        "4,x,1,surplus": "more fields than the header",
        '5,"cut off, here': "unclosed quote",
        '6,x,"1,000"': "unreadable number in amount",
        "7,x,1.5f": "unreadable number in amount",
        "8,x, 1": "unreadable number in amount",
        "1.5,x,1": "unreadable number in id",
        "2147483648,x,1": "unreadable number in id",
        "null,x,1": "no id",
    }
    lines_df = lines_of(
        first=["ID,Name,AMOUNT\r", *expected_by_line, "", "\r"],
        second=["AMOUNT,ID", "2,9"],
    )
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL("id int, name string, amount double"), "id"
    ).orderBy("line_id")
    actual = [
        row.reason or tuple(row)
        for row in parsed_df.select("id", "name", "amount", "reason").collect()
    ]
    assert actual == [*expected_by_line.values(), (9, None, 2.0, None)]


def test_single_incompatible_value_widens_inferred_type(lines_of):
    lines_df = lines_of(
        f=["A,B,C,D,E", "1,1,1,NA", "+2,9223372036854775808,one", "3,1,1,1,1,1", ""],
        bare=["A"],
    )
    expected = [
        ("f", 1, "A", "bigint", 2, 0),
        ("f", 2, "B", "double", 2, 0),
        ("f", 3, "C", "string", 2, 0),
        ("f", 4, "D", "double", 2, 2),
        ("f", 5, "E", "double", 2, 2),
        ("bare", 1, "A", "double", 0, 0),
    ]
    assert_rows_equal(infer_types(lines_df), expected)


def reference_split_fields(text: str) -> list[str] | None:
    """Split a CSV line into fields one character at a time. Return None if a quote is unclosed."""
    fields, state = [""], "start"
    for character in text:
        if character == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "open"
        elif character == '"' and state == "open":
            state = "closed"
        elif character == "," and state != "open":
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            state = "open" if state == "open" else "plain"
    return None if state == "open" else fields


def reference_parse_records(data_dir: str):
    """Yield each file's name, header and well-formed records as ``{line_id: {column: text}}``, omitting null fields."""
    for name, lines in pd.read_parquet(
        f"{data_dir}/application_csv_lines.parquet"
    ).groupby("file_name"):
        texts = (
            lines.sort_values("line_no")
            .set_index("line_id")
            .line_text.str.removesuffix("\r")
        )
        (_, header), *data = (
            (line_id, reference_split_fields(text))
            for line_id, text in texts.items()
            if text
        )
        valid_lines = {
            line_id: fields
            for line_id, fields in data
            if fields and len(fields) <= len(header)
        }
        records = {
            n: {c: v for c, v in zip(header, fields) if v not in NULL_VALUES}
            for n, fields in valid_lines.items()
        }
        yield name, header, records


def convert_by_hand(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    if not NUMBER_PATTERN.fullmatch(text):
        raise ValueError(text)
    if kind == "double":
        return float(text)
    if Decimal(text) != int(Decimal(text)) or abs(Decimal(text)) >= 2 ** (
        31 if kind == "int" else 63
    ):
        raise ValueError(text)
    return int(Decimal(text))


def test_random_lines_match_reference_parser(lines_of):
    unquoted = [
        "",
        "NA",
        "7",
        "-0",
        "+7.",
        ".5",
        "1e2",
        "12e-1",
        "0e999999999",
        "1e-999999999",
        "2147483647.0",
        "1d",
        "٣",
    ]
    unquoted += [
        "Infinity",
        "0x1",
        "1_0",
        ' "a"',
        'a"b',
        "\\",
        "1\r",
        "0" * 5000 + "1",
        "1." + "0" * 5000,
    ]
    quoted = [
        '"' + text.replace('"', '""') + '"'
        for text in [*unquoted, "a,b", ",", '"' * 5000]
    ]
    rng = random.Random(2)
    texts = [
        ",".join(rng.choices(unquoted + quoted, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", ',"a,""'])
        for _ in range(3000)
    ]
    expected = []
    for line_id, text in enumerate(texts, 1):
        fields = reference_split_fields(text.removesuffix("\r"))
        if fields and len(fields) <= 3 and fields[0] not in NULL_VALUES:
            padded = [
                None if field in NULL_VALUES else field for field in [*fields, "", ""]
            ]
            with suppress(ValueError):
                expected.append(
                    (
                        line_id,
                        *map(convert_by_hand, padded, ("int", "string", "double")),
                    )
                )
    parsed_df = parse_lines(
        lines_of(f=["A,B,C", *texts]),
        StructType.fromDDL("a int, b string, c double"),
        "a",
    )
    assert len(expected) > 300
    assert_rows_equal(
        parsed_df.where("reason IS NULL").select("line_id", "a", "b", "c"), expected
    )


def test_line_numbers_are_sequential_per_file_across_partitions(spark, tmp_path):
    files = {
        "long.csv": ["ID", "", *(f"{n}\r" for n in range(3000))],
        "short.csv": ["ID", "1"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_bytes("\n".join(texts).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = read_lines(spark, tmp_path).selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "line_text"
        )
        assert_rows_equal(
            lines_df,
            [
                (name, *line)
                for name, texts in files.items()
                for line in enumerate(texts, 1)
            ],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
