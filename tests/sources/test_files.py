"""Tests for CSV and Parquet I/O. The edge-case strings are synthetic test data."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import unix_millis

from coverlake import schemas, settings
from coverlake.sources.files import read_csv, write_csv
from coverlake.sources.locations import open_source
from tests.support import tuples, utc

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
EDGE_CASE_STRINGS += [
    "#note",
    "007",
    "123456789012",
    "null",
    "\\N",
    "é देव𝒳",
    "\t",
    "long " * 5_000,
]


def test_csv_round_trip_preserves_values(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    typed_values = (0.1 + 0.2, True, date(1, 1, 1), utc("2025-01-02 03:04:05.000006"))
    df = spark.createDataFrame(
        [(text, *typed_values, text) for text in EDGE_CASE_STRINGS] + [(None,) * 6],
        "first string, amount double, flag boolean, day date, instant timestamp, last string",
    )
    write_csv(df, str(tmp_path / "table"))

    assert tuples(read_csv(spark, [str(tmp_path / "table")], df.schema)) == tuples(df)
    headers = {path.read_text().partition("\n")[0] for path in tmp_path.rglob("*.csv")}
    assert headers == {"FIRST,AMOUNT,FLAG,DAY,INSTANT,LAST"}


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product('",\\\r\n #\0a', repeat=size)
    ]
    df = spark.createDataFrame(
        list(zip(texts, texts[::-1])), "first string, last string"
    )
    write_csv(df, str(tmp_path / "table"))
    assert tuples(read_csv(spark, [str(tmp_path / "table")], df.schema)) == tuples(df)


def test_csv_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "doors.csv").write_bytes(b"Door_No,DAY\r\n007,2024-01-05\r\n")
    assert tuples(open_source(spark, str(tmp_path)).read("doors")) == [
        ("007", "2024-01-05")
    ]

    inferred_df = read_csv(
        spark, [str(tmp_path / "doors.csv")], line_end=None, infer_types=True
    )
    assert inferred_df.dtypes == [("door_no", "int"), ("day", "date")]


def test_csv_columns_are_matched_by_name_and_missing_column_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("data,ID\n1,2\n")
    (tmp_path / "renamed.csv").write_text("body,id\n1,2\n")
    source = open_source(spark, str(tmp_path))
    assert tuples(source.read("swapped", schemas.DOCUMENTS)) == [(2, "1")]
    with pytest.raises(schemas.SchemaMismatch, match="data"):
        source.read("renamed", schemas.DOCUMENTS)


def test_malformed_csv_value_becomes_null(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    times = ["N/A", "2025-01-02 03:04:05.5", "2025-01-02T04:04:05.500+01:00"]
    lines = [f"C{n},1,2,{time}" for n, time in enumerate(times)] + ["C3"]
    header = "customer_id,aadhaar_number,dl_number,received_at"
    (tmp_path / "feed.csv").write_text("\n".join([header, *lines]))
    df = open_source(spark, str(tmp_path)).read(
        "feed", schemas.STAGING[schemas.IDENTITIES]
    )
    epoch_ms = int(utc(times[1]).timestamp() * 1_000)
    result_df = df.select("customer_id", unix_millis("received_at"))
    assert tuples(result_df) == [
        ("C0", None),
        ("C1", epoch_ms),
        ("C2", epoch_ms),
        ("C3", None),
    ]


def test_csv_directory_is_read_as_table(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(EDGE_CASE_STRINGS)), schemas.DOCUMENTS)
    write_csv(df, str(tmp_path / "documents"))
    assert tuples(
        open_source(spark, str(tmp_path)).read("documents", df.schema)
    ) == tuples(df)


def test_csv_is_splittable_when_multiline_is_disabled(spark, configure, tmp_path):
    (tmp_path / "numbers.csv").write_text(
        "id,data\n" + "".join(f"{n},x\n" for n in range(5_000))
    )
    configure("spark.sql.files.maxPartitionBytes", "4k")
    source = open_source(spark, str(tmp_path))
    unsplit_df = source.read("numbers", schemas.DOCUMENTS)
    configure(settings.CSV_ONE_LINE_ROWS.key, "true")
    split_df = source.read("numbers", schemas.DOCUMENTS)
    assert unsplit_df.rdd.getNumPartitions() == 1 < split_df.rdd.getNumPartitions()
    assert tuples(split_df) == tuples(unsplit_df)


def test_column_names_are_lowercased_on_read(spark, tmp_path):
    spark.range(1).toDF("Customer_ID").write.parquet(str(tmp_path / "people.parquet"))
    assert open_source(spark, str(tmp_path)).read("people").columns == ["customer_id"]
