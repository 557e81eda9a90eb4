"""Test input file parsing and exact CSV round trips. All file contents are synthetic, some deliberately corrupt."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructType

from tabprep.functions.text import NULL_TOKENS
from tabprep.queries.loading import (
    load_by_header,
    load_recap_files,
    validate_recap_files,
)
from tabprep.roles import Roles
from tabprep.sources import deliveries, headed
from tabprep.sources.records import HiddenFilesWarning, read_records, split_records
from tests import made_up_tables
from tests.helpers import (
    assert_same_table,
    column,
    numbered,
    physical_plan,
    read_pandas,
)

SCHEMA = StructType().add("n", LongType()).add("a", StringType()).add("b", StringType())
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from([*'",\r\n\\ #aN', "é", "\U0001f600", "\u2028", "\t"]), max_size=6
)


def records_from_contents(spark, *contents, deal_out=False):
    return split_records(
        spark.createDataFrame(
            list(enumerate(contents)), "file_id long, content string"
        ),
        deal_out,
    )


def write_files(directory, contents: dict) -> str:
    for name, content in contents.items():
        (directory / name).write_bytes((content or "").encode())
    return str(directory)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1),
            EDGE_CASE_TEXT_STRATEGY,
            EDGE_CASE_TEXT_STRATEGY,
        ),
        min_size=40,
    ),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, tmp_path_factory, rows, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows([SCHEMA.names, *rows])
    input_dir = write_files(
        tmp_path_factory.mktemp("inbox"), {"a.csv": buffer.getvalue()}
    )
    disk_rows = [(n, a, b.removesuffix("\r")) for n, a, b in rows]
    for records, source_rows in (
        records_from_contents(spark, buffer.getvalue()),
        rows,
    ), (read_records(spark, input_dir), disk_rows):
        expected = [
            tuple(None if cell in NULL_TOKENS else cell for cell in row)
            for row in source_rows
        ]
        parsed = deliveries.parse_records(records, SCHEMA).orderBy("record_no")
        assert parsed.select(SCHEMA.names).where("accepted").collect() == expected


def test_malformed_records_are_quarantined_with_file_id(spark, tmp_path):
    malformed = [
        "1,a",
        "1,a,b,c",
        "1.0,a,b",
        "+1,a,b",
        " 1,a,b",
        '"1\n",a,b',
        "١,a,b",
        f"{2**63},a,b",
        "-,a,b",
        " ",
    ]
    valid_edge_cases = '\ufeff\n"h\nh"\n-007,"NA", NA\r\n\r\n#N/A,,5" disk'
    records = records_from_contents(
        spark, None, "", "h", valid_edge_cases, "\n".join(["h", *malformed])
    )
    loaded = deliveries.load_deliveries(records, SCHEMA, str(tmp_path))
    assert loaded.accepted.orderBy("record_no").collect() == [
        (3, 1, -7, None, " NA"),
        (3, 2, None, None, '5" disk'),
    ]
    assert loaded.quarantined.orderBy("record_no").collect() == [
        (4, record_no, text) for record_no, text in enumerate(malformed, 1)
    ]


@pytest.mark.usefixtures("uncoalesced_shuffles")
def test_large_file_is_parsed_in_parallel_and_preserves_record_order(spark, tmp_path):
    long_field = '"' + 'x"",\n' * 250_000 + '"'
    large_csv = "\n".join(
        ["h", f"1,{long_field},b", *(f"{n},a,b" for n in range(2, 20_000))]
    )
    records = records_from_contents(spark, "h\n0,a,b", large_csv, deal_out=True)
    assert (
        deliveries.parse_records(records, SCHEMA)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 5
    )
    df = deliveries.load_deliveries(records, SCHEMA, str(tmp_path)).numbered("id")
    assert df.selectExpr("count(1)", "every(id = n + 1)", "max(length(a))").first() == (
        20_000,
        True,
        1_000_000,
    )


def test_csv_directory_and_table_sources_give_same_result(spark, data_dir, tmp_path):
    table = read_pandas(data_dir, "recap_files")
    input_dir = write_files(
        tmp_path, {f"{row.file_id} %é.csv": row.content for row in table.itertuples()}
    )
    for job in load_recap_files, validate_recap_files, load_by_header:
        assert_same_table(
            *(job(spark, source).drop("file_id") for source in (input_dir, data_dir))
        )


def test_read_records_preserves_record_order_across_batches(spark, tmp_path):
    lines = [
        "n,a,b",
        *(f"{n},a,b" if n % 7 else f'{n},"a\n,",b,extra' for n in range(1, 60_000)),
    ]
    records = read_records(
        spark,
        write_files(
            tmp_path, {"a.csv": "\n\n".join(lines), "b.csv": "\r\n".join(lines)}
        ),
    )
    matches_input = (
        "fields[0] = string(record_no) AND size(fields) = IF(record_no % 7 = 0, 4, 3)"
    )
    assert records.where("record_no > 0").selectExpr(
        "count(1)", f"every({matches_input})"
    ).first() == (119_998, True)


def test_validation_reports_all_visible_csv_files_and_warns_on_hidden_files(
    spark, tmp_path
):
    content = made_up_tables.to_csv_text(made_up_tables.messy()["case_recaps"][:2])
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": content,
            "empty.csv": "",
            "_b.csv": content,
            "c.Csv": content,
            "d": "x",
        },
    )
    with pytest.warns(HiddenFilesWarning, match="_b.csv"):
        assert sorted(
            row.accepted for row in validate_recap_files(spark, input_dir).collect()
        ) == [0, 2, 2]


def test_contents_are_scanned_once_without_whole_file_reads(spark, small_dir, tmp_path):
    assert physical_plan(validate_recap_files(spark, small_dir)).count("FileScan") == 1
    plan = physical_plan(
        deliveries.parse_records(
            read_records(spark, write_files(tmp_path, {"a.csv": "h"})), SCHEMA
        )
    )
    assert "FileScan csv" in plan and "Exchange" not in plan


def test_delivery_report_and_inferred_schema_match_expected_values(spark):
    records = records_from_contents(
        spark, "h\n1,a,x\n1,a,x\n-2,a,NA\n2.5,b,\nshort", None
    )
    report = deliveries.delivery_report(
        records, SCHEMA, Roles(keys=("a",), measures=("n",))
    )
    assert sorted(report.collect()) == [
        (0, 3, 2, 1, 100 / 9, 1, 2, True),
        (1, 0, 0, 0, None, 0, 0, False),
    ]
    assert sorted(deliveries.infer_schemas(records, SCHEMA).collect()) == [
        (0, "a", "string", 4, True),
        (0, "b", "string", 2, True),
        (0, "n", "double", 4, False),
    ]


def test_load_by_header_infers_schema_per_file(spark, tmp_path):
    records = records_from_contents(
        spark, "x,y,NA,x\n1,2.5\n1,2,3,4,5\n-3,4,,b", "y,x\nu,7", "only,header"
    )
    loaded = headed.load_by_header(records, str(tmp_path / "out"))
    first_df = loaded.table(0)
    assert first_df.dtypes == [
        ("x", "bigint"),
        ("y", "double"),
        ("NA", "string"),
        ("x", "string"),
    ]
    assert sorted(first_df.collect()) == [(-3, 4.0, None, "b"), (1, 2.5, None, None)]
    assert loaded.table(1).first().asDict() == {"y": "u", "x": 7}
    assert (
        loaded.quarantined.collect() == [(0, 2, "1,2,3,4,5")]
        and loaded.cells().count() == 10
    )
    with pytest.raises(KeyError):
        loaded.table(2)
    file_path = write_files(tmp_path, {"one.txt": "v\r\n\r\n1\r\n2"}) + "/one.txt"
    assert sorted(
        load_by_header(spark, file_path).select("record_no", "bigint_value").collect()
    ) == [(1, 1), (2, 2)]
