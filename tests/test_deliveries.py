"""Tests for CSV delivery ingestion. All CSV text, including the malformed lines, is synthetic."""

import csv
import io
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.plans import deliveries, imports, usage
from daycast.sources.csv_lines import Field, validate_lines, read_lines, valid_rows
from daycast.sources.deliveries import USAGE_LAYOUT
from daycast.sources.outputs import Outputs
from daycast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    csv_file,
    physical_plan,
    run_sql,
    sale,
    table,
    collect_sorted_rows,
    write_tables,
)

USAGE_LINE = "1,u,2021-03-01 12:00:05,2021-03-01 12:00:00,,s,crop,2.5,1,iPad,Aland,0"
GDP = [
    {"entity": name, "gdp_year": 2020, "gdp_pc": value}
    for name, value in [("Aland", 1.0), ("Borea", 2.0)]
]
CELLS = st.text(" \t\",\\#'aé模\0\ufeff\uffff", max_size=6)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CELLS, CELLS, CELLS), min_size=40, max_size=60))
def test_csv_round_trip_preserves_arbitrary_text(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = table(
        spark, "usage_csv_lines", csv_file("f", *buffer.getvalue().splitlines())
    )
    parsed_df = valid_rows(
        validate_lines(lines_df, [Field("a"), Field("b"), Field("c")])
    )
    assert collect_sorted_rows(parsed_df) == [
        (line_id, *(cell or None for cell in record))
        for line_id, record in enumerate(records, 1)
    ]


def test_validate_lines_reports_rejection_reasons(spark):
    cases = [
        (USAGE_LINE, None),
        (USAGE_LINE + ",extra", "wrong field count"),
        (USAGE_LINE.replace("crop", '"crop'), "malformed quoting"),
        (USAGE_LINE[1:], "missing row_id"),
        (USAGE_LINE.replace("12:00:05", "12:00:60"), "invalid device_timestamp"),
        (
            USAGE_LINE.replace("2021-03-01 12:00:00", "0000-03-01 12:00:00"),
            "invalid install_date",
        ),
        (USAGE_LINE.replace("2.5", "Infinity"), "invalid usage_duration"),
        (USAGE_LINE[:-1] + "yes", "invalid subscriber"),
    ]
    lines_df = table(
        spark, "usage_csv_lines", csv_file("f", *(line for line, _ in cases))
    )
    assert dict(
        collect_sorted_rows(
            validate_lines(lines_df, USAGE_LAYOUT), "line_text", "reason"
        )
    ) == dict(cases)


@pytest.mark.parametrize(
    "job, source",
    [
        (deliveries.read_usage_csv, "usage_csv_lines"),
        (deliveries.read_sales_csv, "sales_csv_lines"),
    ],
)
def test_every_line_is_returned_skipped_or_rejected(
    spark, odd_data, tmp_path, job, source
):
    valid_df = job(spark, odd_data, str(tmp_path))
    rejected_df = Outputs(spark, str(tmp_path)).read("rejected_lines")
    lines_df = read_table(spark, odd_data, source)
    skipped_df = lines_df.filter("line_no = 1 OR line_text = ''")
    processed_ids = [
        row
        for df in (valid_df, rejected_df, skipped_df)
        for row in collect_sorted_rows(df, "line_id")
    ]
    assert sorted(processed_ids) == collect_sorted_rows(lines_df, "line_id")
    assert rejected_df.drop("reason").exceptAll(lines_df).isEmpty()


def test_csv_features_aggregate_across_files_in_line_order(spark, tmp_path):
    first_line = (
        "9,u,2021-03-01 12:00:35,2021-03-01 12:00:00,,s,tint,1.1,0,iPod,Borea,0"
    )
    lines = csv_file("a.csv", first_line, "broken") + csv_file("b.csv", USAGE_LINE)
    input_dir = write_tables(tmp_path, usage_csv_lines=lines, country_gdp=GDP)
    (user,) = deliveries.usage_csv_to_features(spark, input_dir).collect()
    assert (user.gdp_value, user.device_ipod, user.actions_count) == (3, 1, 2)
    assert (user.delta_s_between_sessions_mean, user.total_usage_time) == pytest.approx(
        (30, 0.001)
    )


def test_csv_features_match_event_log_features(spark, tiny_data, tmp_path):
    events_df = (
        deliveries.read_usage_csv(spark, tiny_data)
        .drop("row_id")
        .withColumnRenamed("line_id", "row_id")
    )
    lookups = {
        name: read_table(spark, tiny_data, name)
        for name in ("country_gdp", "country_overrides")
    }
    Outputs(spark, str(tmp_path)).write_all(usage_events=events_df, **lookups)
    assert_same_rows(
        deliveries.usage_csv_to_features(spark, tiny_data),
        usage.load_user_features(spark, str(tmp_path)),
    )


def test_sales_merge_is_idempotent_and_incremental(spark, tmp_path):
    history = [sale(0, 1.0), sale(0, 2.0), sale(1, 3.0)]
    first_delivery = csv_file(
        "train_1.csv", "2017-01-03,1,1,8,0", "2017-01-03,1,1,,", "2017-01-04,1,1,9,0"
    )
    input_dir = write_tables(
        tmp_path / "1", sales_history=history, sales_csv_lines=first_delivery
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        merged_df = deliveries.merge_sales_delivery(spark, input_dir, output_dir)
        assert [row[3:] for row in collect_sorted_rows(merged_df)] == [
            (2.0, 0, "kept"),
            (None, None, "updated"),
            (9.0, 0, "inserted"),
        ]
        assert spark.read.parquet(f"{output_dir}/stored_sales").count() == 4

    input_dir = write_tables(
        tmp_path / "2", sales_csv_lines=csv_file("train_2.csv", "2017-01-04,1,1,4,1")
    )
    merged_df = deliveries.merge_sales_delivery(
        spark, input_dir, output_dir, delivery_no=2
    )
    assert [row[3:] for row in collect_sorted_rows(merged_df)] == [
        (2.0, 0, "kept"),
        (None, None, "kept"),
        (4.0, 1, "updated"),
    ]


def test_merge_rejects_conflicting_delivery_numbers_and_rewrites_only_affected_dates(
    spark, tmp_path
):
    history = [
        sale(day_offset, 1.0, store) for day_offset in range(5) for store in (1, 2)
    ]
    output_dir = str(tmp_path / "out")
    first_dir, second_dir = (
        write_tables(
            tmp_path / line,
            sales_history=history,
            sales_csv_lines=csv_file("train.csv", line, "broken"),
        )
        for line in ("2017-01-03,1,1,8,0", "2017-01-04,1,1,9,0")
    )
    deliveries.merge_sales_delivery(spark, first_dir, output_dir)
    with pytest.raises(ValueError, match="different delivery 1"):
        deliveries.merge_sales_delivery(spark, second_dir, output_dir)

    merged_df = deliveries.merge_sales_delivery(
        spark, second_dir, output_dir, delivery_no=3
    )
    assert "Exchange" not in physical_plan(merged_df)
    assert merged_df.count() == 10
    assert collect_sorted_rows(merged_df.filter("sales > 1"), "sales", "outcome") == [
        (8, "kept"),
        (9, "updated"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/stored_sales").groupBy("revision").count()
    ) == [(0, 10), (1, 2), (3, 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_lines"), "delivery_no", "line_id"
    ) == [(1, 2), (3, 2)]
    with pytest.raises(ValueError, match="cannot follow"):
        deliveries.merge_sales_delivery(spark, first_dir, output_dir, delivery_no=2)


def test_merge_rerun_recovers_from_partial_write(spark, odd_data, tmp_path):
    expected = run_sql("merge_sales_delivery", odd_data)
    partition_dir = tmp_path / "stored_sales" / "revision=0"
    partition_dir.mkdir(parents=True)
    partial_rows = expected.filter(pc.field("outcome") == "kept").drop_columns(
        "outcome"
    )[:100]
    pq.write_table(partial_rows, partition_dir / "part-0.parquet")
    assert_same_rows(
        deliveries.merge_sales_delivery(spark, odd_data, str(tmp_path)), expected
    )
    assert (
        pq.read_table(partition_dir).num_rows
        == expected.filter(pc.field("outcome") != "inserted").num_rows
    )


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 201))
        )
    expected = [
        (200 * index + line_no, name, line_no, f"{name}{line_no}")
        for index, name in enumerate("ab")
        for line_no in range(1, 201)
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == expected


def test_import_usage_files_creates_feature_job_inputs(spark, tmp_path):
    (tmp_path / "usage.csv").write_text(
        f"header\n{USAGE_LINE.replace('Aland', 'Taiwan')}\nbroken\n"
    )
    (tmp_path / "gdp.csv").write_text("header\nAland,XA,2020,1\nAland,XA,2020,2\n")
    tables_dir = str(tmp_path / "tables")
    assert collect_sorted_rows(
        imports.import_usage_files(spark, str(tmp_path), tables_dir), "line_no"
    ) == [(3,)]
    assert collect_sorted_rows(read_table(spark, tables_dir, "country_gdp")) == [
        ("Aland", "XA", 2020, 2.0)
    ]
    assert collect_sorted_rows(usage.user_gdp_tier(spark, tables_dir)) == [
        ("u", "Taiwan", 3)
    ]


def test_import_sales_files_creates_input_tables(spark, tmp_path):
    (tmp_path / "train.csv").write_text("header\r\n2017-01-02,1,5,2.5,0\r\n")
    (tmp_path / "test.csv").write_text("header\n2017-01-03,1,5,1\n")
    (tmp_path / "stores.csv").write_text("header\n1,Town,North,D,4\n")
    tables_dir = str(tmp_path / "tables")
    assert imports.import_sales_files(spark, str(tmp_path), tables_dir).isEmpty()
    assert collect_sorted_rows(read_table(spark, tables_dir, "sales_history")) == [
        (2, date(2017, 1, 2), 1, 5, 2.5, 0)
    ]
    assert collect_sorted_rows(read_table(spark, tables_dir, "sales_horizon")) == [
        (2, date(2017, 1, 3), 1, 5, 1)
    ]
    assert collect_sorted_rows(read_table(spark, tables_dir, "stores")) == [
        (1, "Town", "North", "D", 4)
    ]
