"""Readers and writers. The damaged lines and pages are made up for the tests."""

from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql.functions import isnotnull, lit

from homelake.domain import SALES_HEADERS
from homelake.operators.frames import MissingColumnsError, create_local_df
from homelake.sources import files
from homelake.sources.cert_json import (
    explode_page_records,
    parse_pages,
    with_page_status,
)
from homelake.sources.compaction import compact
from homelake.sources.registers import CERT_PAGES, DEED_RECORDS
from homelake.sources.sales_text import read_sales_rows
from homelake.sources.storage import Folder
from homelake.sources.tables import NotAnOutputFolderError, Table
from tests.brute_force import is_array_of_objects, reference_split_line
from tests.builders import (
    HEADER,
    make_df,
    make_page,
    upload,
    make_upload_dfs,
    parse_utc,
)
from tests.comparing import list_parquet_files, values
from tests.settings import session_settings, stopped_after_renames


def test_line_splitting_matches_reference_for_quote_and_pipe_combinations(spark):
    lines = [
        "".join(symbols)
        for length in range(1, 8)
        for symbols in product('a"|', repeat=length)
    ]
    expected = []
    for line_no, line in enumerate(lines, 2):
        fields = reference_split_line(line)
        shape = "ok" if len(fields) == 6 else "short" if len(fields) < 6 else "long"
        expected.append(
            (line_no, shape, *(field or None for field in (fields + [""] * 6)[:6]))
        )
    parsed_df = read_sales_rows(*make_upload_dfs(spark, upload(1, "a.txt", lines)))
    assert values(parsed_df, "line_no", "shape", *SALES_HEADERS) == expected


def test_each_file_is_parsed_with_its_own_header(spark):
    long_field = '""|' * 50_000
    uploads = [
        upload(1, "a.txt", [f'1/1/2020|"{long_field}"'], "Date mutation|Type local"),
        upload(
            2,
            "b.txt",
            ["Maison|2/2/2020|later", " \t"],
            '"Type local"|Date mutation|Date mutation',
        ),
    ]
    rows = values(
        read_sales_rows(*make_upload_dfs(spark, *uploads)),
        "date_mutation",
        "type_local",
        "code_commune",
    )
    assert rows == [("1/1/2020", '"|' * 50_000, None), ("2/2/2020", "Maison", None)]


def test_page_parsing_requires_strict_json_array_of_objects(spark):
    valid_body = '[{"numero_dpe": "a\\"]", "n": [1.50, {"x": null}]}, {}]'
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)] + [
        valid_body[:i] + valid_body[i + 1 :] for i in range(len(valid_body))
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            " \n",
            "x",
            "]",
            ",[]",
            valid_body,
            '],"more":[',
            '],"closed":true}',
        )
    ]
    bodies += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": 1},]',
        "[{a: 1}]",
        '[{"a": "\t"}]',
        "[{} /* c */]",
    ]
    bodies += [
        "{}",
        '{"a": [{}]}',
        "[null]",
        '[{}, ""]',
        "[{}, 1]",
        "[[{}]]",
        '""',
        "null",
        '[{1.50: "a", "b": 1.50}]',
    ]
    pages_df = make_df(
        spark, CERT_PAGES, [make_page(body, page_key=body) for body in bodies]
    )
    actual = dict(
        parse_pages(pages_df).select("page_key", isnotnull("records")).collect()
    )
    assert actual == {body: is_array_of_objects(body) for body in bodies}


def test_page_parsing_preserves_number_formatting_and_string_padding(spark):
    numbers = [
        "92",
        "92012.0",
        "1.50",
        "-0",
        "123456789.0",
        "0.0001",
        "12345678901234567890123",
    ]
    cases = {text: text for text in numbers}
    cases |= {'" 01\\u00e9\\n"': " 01é\n", '": 1.50"': ": 1.50", '""': "", "null": None}
    pages_df = make_df(
        spark,
        CERT_PAGES,
        [make_page(f'[{{"numero_dpe": {value}}}]', page_key=value) for value in cases],
    )
    assert (
        dict(
            explode_page_records(parse_pages(pages_df))
            .select("page_key", "numero_dpe")
            .collect()
        )
        == cases
    )


def test_page_status_distinguishes_null_from_missing_fields(spark):
    bodies = {
        "unreadable": "[",
        "empty": "[]",
        "no_fields": '[{"other": 1}]',
        "partial": '[{}, {"numero_dpe": null}]',
    }
    pages_df = make_df(
        spark,
        CERT_PAGES,
        [make_page(body, page_key=status) for status, body in bodies.items()],
    )
    for row in with_page_status(parse_pages(pages_df)).collect():
        assert row.status == row.page_key
        assert ("numero_dpe" in row.missing_fields) == (row.status != "partial")


def test_read_rejects_input_table_with_missing_columns(spark, tmp_path):
    spark.range(1).toDF("row_id").write.parquet(str(tmp_path / "deed_records.parquet"))
    with pytest.raises(MissingColumnsError, match="deed_records: date_mutation"):
        DEED_RECORDS.read(spark, str(tmp_path))


def test_named_files_round_trip_and_are_written_once(spark, out):
    plain_files = {
        "a/b c+%20é.json": "x\r\ny\n",
        "a/[1].json.gz": "\ufeff[]",
        "a/nothing": "",
    }
    edge_case_keys = [
        "a//b",
        "a/",
        "a/_hidden",
        "a/.x.crc",
        "a/_SUCCESS",
        "a/b:c",
        "a/b%3Ac",
        "a/../c",
        "a/\0",
    ]
    edge_case_keys.append(f"a/{'é' * 300}..")
    bodies = plain_files | {key: key for key in edge_case_keys}
    expected_failures = dict.fromkeys(
        ["../up", "a/../../up", "/top", ""], "refused"
    ) | {f"a/{'x' * 9000}": "failed"}
    documents_df = create_local_df(
        spark, {**bodies, **expected_failures}.items(), "key string, body string"
    )
    root = Folder(spark, out)

    for outcome in ("written", "present"):
        outcomes_df = files.write_named_files(documents_df, root)
        assert (
            dict(values(outcomes_df, "key", "outcome"))
            == dict.fromkeys(bodies, outcome) | expected_failures
        )
    assert (
        dict(
            files.read_whole_files(root, ["a", "absent"])
            .select("key", "body")
            .collect()
        )
        == bodies
    )
    assert all(
        Path(out, key).read_bytes() == body.encode()
        for key, body in plain_files.items()
    )


@settings(database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"/._:%+\0", "2B", "2F", "25", "é" * 59, "x" * 200]),
        min_size=1,
    )
)
def test_key_to_path_is_safe_and_reversible(fragments):
    key = "k" + "".join(fragments)
    path = files.key_to_path(key)
    assert files.path_to_key(path) == key
    assert all(
        0 < len(name.encode()) <= 255 and name[0] not in "._" and ":" not in name
        for name in path.split("/")
    )


def test_list_files_includes_hidden_empty_and_nested_files(spark, out):
    sizes = {"top": 1, "_hidden/.x": 2, "a/empty": 0, "a/b/c/d/deep 18:30.json": 3}
    for name, size in sizes.items():
        Path(out, name).parent.mkdir(parents=True, exist_ok=True)
        Path(out, name).write_bytes(bytes(size))
    assert (
        dict(values(files.list_files(spark, out), "object_path", "size_bytes")) == sizes
    )


def test_block_reads_preserve_line_numbers(spark, tmp_path, monkeypatch):
    lines = [f"line {line_no}" * (line_no % 4) for line_no in range(2, 3000)]
    (tmp_path / "_actes 2020.txt").write_bytes(
        "\r\n".join([HEADER, *lines]).encode("utf-8-sig")
    )
    (tmp_path / "empty.txt").touch()
    (tmp_path / "notice.pdf").write_bytes(b"\xff\n\x00")
    monkeypatch.setattr(files, "BLOCK_BYTES", 997)
    files_df, lines_df = files.read_drop_folder(spark, str(tmp_path), (".txt",))
    assert values(files_df, "file_name", "header_line") == [
        ("_actes 2020.txt", HEADER),
        ("empty.txt", None),
    ]
    assert values(lines_df, "line_no", "line_text") == list(enumerate(lines, 2))


@pytest.fixture
def table(spark, out):
    partitioned_table = Table(spark, f"{out}/table", "n int, dept string", ("dept",))
    partitioned_table.overwrite(
        create_local_df(
            spark, [(1, "01"), (2, "1"), (3, "a/b=c")], partitioned_table.schema
        )
    )
    return partitioned_table


def test_partition_values_round_trip_as_strings(table):
    assert values(table.read()) == [(1, "01"), (2, "1"), (3, "a/b=c")]


def test_overwrite_leaves_no_stale_partition(spark, table):
    table.overwrite(create_local_df(spark, [(4, "01")], table.schema))
    assert values(table.read()) == [(4, "01")]


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, out):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 20)) AS dept"
    )
    table = Table(spark, out, "id bigint, dept string", ("dept",))
    with session_settings(
        spark,
        {"adaptive.advisoryPartitionSizeInBytes": "150k", "shuffle.partitions": "200"},
    ):
        table.overwrite(skewed_df)
    n_files = dict(values(table.partition_sizes(), "dept", "n_files"))
    assert n_files.pop("hot") >= 3 and set(n_files.values()) == {1}


def test_overwrite_rejects_folder_with_unrelated_files(spark, table):
    Path(table.path, "thesis.docx").touch()
    with pytest.raises(NotAnOutputFolderError, match="thesis.docx"):
        table.overwrite(create_local_df(spark, [], table.schema))
    assert len(list_parquet_files(table.path)) == 3


@pytest.mark.parametrize("session_default", ["static", "dynamic"])
def test_rewrite_replaces_or_drops_only_specified_partitions(
    spark, table, session_default
):
    unaffected_files = {
        name for name in list_parquet_files(table.path) if name.startswith("dept=1/")
    }
    updated_df = table.read().filter("n = 1").withColumn("n", lit(9))
    with session_settings(spark, {"sources.partitionOverwriteMode": session_default}):
        table.rewrite_partitions([Row(dept="01"), Row(dept="a/b=c")], updated_df)
    assert values(table.read()) == [(2, "1"), (9, "01")]
    assert unaffected_files < list_parquet_files(table.path)
    assert sorted(path.name for path in Path(table.path).glob("dept=*")) == [
        "dept=01",
        "dept=1",
    ]


def test_partition_values_support_arbitrary_strings(spark, out):
    depts = [
        "92",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "",
        "~92",
        "a\0b",
        "%2F",
        "a:b\n{[^]}",
    ]
    table = Table(spark, out, "n int, dept string", ("dept",))
    table.overwrite(create_local_df(spark, enumerate(depts), table.schema))
    assert values(table.read()) == values(table.discover()[0]) == list(enumerate(depts))
    assert (
        values(table.partition_sizes(), "dept") == sorted(depts)
        and Path(out, "dept=92").is_dir()
    )

    partitions = [Row(dept=dept) for dept in depts[1:]]
    table.rewrite_partitions(
        partitions, table.read_partitions(partitions).withColumn("n", lit(9))
    )
    assert values(table.read()) == [
        (0, "92"),
        *((9, dept) for dept in sorted(depts[1:])),
    ]


def test_read_prunes_excluded_partitions(spark, out):
    table = Table(spark, out, "n int, dept string", ("dept",))
    table.overwrite(
        create_local_df(spark, enumerate(["1", "01", "x" * 300]), table.schema)
    )
    for path in Path(out).glob("dept=[0~]*/*.parquet"):
        # Deliberately corrupt the excluded files so the read fails if it opens them.
        path.write_bytes(b"not Parquet")
    assert values(table.read(without=[Row(dept="01"), Row(dept="x" * 300)])) == [
        (0, "1")
    ]


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException, match="boom"):
        table.overwrite(
            spark.range(9).selectExpr(
                "int(if(id = 8, raise_error('boom'), id)) AS n", "'01' AS dept"
            )
        )
    assert values(table.read(), "n") == [1, 2, 3]


def test_overwrite_accepts_dataframe_read_from_same_table(spark, out):
    report = Table(spark, f"{out}/report", "id bigint")
    report.overwrite(spark.range(3))
    report.overwrite(report.read().filter("id > 0"))
    assert values(report.read()) == [1, 2]


def test_append_batch_is_idempotent(spark, out):
    table = Table(spark, out, "n int, dept string", ("dept",))
    for batch_id in (0, 1, 1):
        table.append_batch(
            create_local_df(spark, [(batch_id, "01")], table.schema), batch_id
        )
    assert values(table.read()) == [(0, "01"), (1, "01")]


def test_append_rejects_incompatible_table(spark, table):
    with pytest.raises(NotAnOutputFolderError, match="not filled by a stream"):
        table.append_batch(table.read(), 0)
    with pytest.raises(NotAnOutputFolderError, match="partitioned by"):
        Table(spark, table.path, table.schema, ("n",)).append(table.read())
    with pytest.raises(MissingColumnsError, match="other"):
        Table(spark, table.path, "other int, dept string", ("dept",)).append(
            table.read().toDF("other", "dept")
        )
    assert table.read().count() == 3


@pytest.fixture
def fragmented(spark, out):
    """Return a table with four identical batches in two partitions and a single file in a third."""
    table = Table(spark, f"{out}/table", "n int, at timestamp, dept string", ("dept",))
    for batch_id in range(4):
        rows = [
            (None, parse_utc("2020-01-01 00:00:00.000001"), "01"),
            (1, None, "a b+/" + "é" * 99),
        ]
        rows += [(2, None, "1")] * (batch_id == 0)
        table.append_batch(create_local_df(spark, rows, table.schema), batch_id)
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(fragmented):
    rows_before = values(fragmented.read())
    unaffected_files = {
        name for name in list_parquet_files(fragmented.path) if "dept=1/" in name
    }
    max_file_bytes = max(
        Path(fragmented.path, name).stat().st_size
        for name in list_parquet_files(fragmented.path)
    )
    for target_bytes in (2 * max_file_bytes, 10**6):
        for row in compact(fragmented.folder, target_bytes).collect():
            assert (
                1
                <= row.files_after
                <= min(row.files_before, -(-row.bytes_before // target_bytes))
            )
        compacted_files = list_parquet_files(fragmented.path)
        compact(fragmented.folder, target_bytes)
        fragmented.append_batch(fragmented.read(), 3)
        assert values(
            fragmented.read()
        ) == rows_before and unaffected_files < compacted_files == list_parquet_files(
            fragmented.path
        )
    assert len(compacted_files) == 3


def test_compaction_approximates_target_size_and_skips_large_files(spark, out):
    table = Table(spark, out, "n bigint, dept string", ("dept",))
    for batch_id, n_rows in enumerate([40_000, *[10_000] * 6]):
        table.append_batch(
            spark.range(n_rows).selectExpr(
                f"xxhash64(id, {batch_id}) AS n", "'01' AS dept"
            ),
            batch_id,
        )
    largest_file = max(
        list_parquet_files(out), key=lambda name: Path(out, name).stat().st_size
    )
    assert values(compact(table.folder, 250_000), "files_before", "files_after") == [
        (7, 3)
    ]
    assert (
        largest_file in list_parquet_files(out)
        and table.read().distinct().count() == table.read().count() == 100_000
    )


@pytest.mark.parametrize("n_renames", [0, 3, 8, 9])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    fragmented, n_renames
):
    rows_before = values(fragmented.read())
    with stopped_after_renames(n_renames):
        compact(fragmented.folder)
    assert values(compact(fragmented.folder), "files_after") == [1, 1, 1]
    assert values(fragmented.read()) == rows_before
