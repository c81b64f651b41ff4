"""Tests for the report's join, inputs and exports. The malformed extracts are synthetic."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from tests.building import extract, make_df, make_staged_files_df, write_files
from tests.comparing import to_multiset
from tests.failures import stop_before_commit
from wiredesk.errors import BadInputError, MissingInputError
from wiredesk.operators.merge import merge_tables
from wiredesk.plans import queries, reporting, steps
from wiredesk.plans.loading import load_pending
from wiredesk.schemas import REPORT_COLUMNS
from wiredesk.sources import exports
from wiredesk.sources.extract import (
    describe_extract,
    extract_articles,
    read_lines,
    parse_typed_extract,
)
from wiredesk.sources.stage import ArchivedStage
from wiredesk.sources.warehouse import Warehouse

JOIN_INPUT_ROWS = st.lists(
    st.tuples(st.sampled_from(["u1", "U1", "", None]), st.sampled_from("ab")),
    max_size=12,
)


def make_news_df(spark, *urls):
    return make_df(
        spark, "news_articles", [("stored", None, None, url) for url in urls]
    )


@settings(max_examples=8, deadline=None, database=None)
@given(JOIN_INPUT_ROWS, JOIN_INPUT_ROWS, st.sampled_from([2, 1000]))
def test_merge_tables_matches_pandas_merge(spark, left, right, rows_per_tile):
    merged_df = merge_tables(
        make_df(spark, "Url STRING, title STRING", left),
        make_df(spark, "URL STRING, TITLE STRING", right),
        rows_per_tile=rows_per_tile,
    )
    pandas_dfs = (
        pd.DataFrame(rows, columns=["url", "title"], dtype=object)
        for rows in (left, right)
    )
    expected = pd.merge(*pandas_dfs, on="url")
    assert merged_df.columns == list(expected.columns)
    assert to_multiset(merged_df) == to_multiset(expected.itertuples(index=False))


def test_null_url_matching_can_be_disabled(spark):
    lines_df = extract(spark, {"URL": "u"}, {"URL": None}, {})
    news_df = make_news_df(spark, "u", None, None)
    assert reporting.build_report(lines_df, news_df).count() == 5
    assert reporting.build_report(lines_df, news_df, null_urls_match=False).count() == 1


def test_report_includes_extra_keys_in_first_seen_order(spark, tmp_path):
    text = (
        '{"Title":"A","URL":"u","read.`min`":1.5}\n\n'
        '{"Tags":["x", 1],"URL":"u","Title":"B","Title":7}\n'
    )
    lines_df = read_lines(spark, write_files(tmp_path, {"part.json": text}))
    report_df = reporting.build_report(lines_df, make_news_df(spark, "u"))
    assert report_df.columns[:4] == ["title_x", "url", "read.`min`", "tags"]
    assert set(REPORT_COLUMNS) <= set(report_df.columns)
    assert to_multiset(row[:4] for row in report_df.collect()) == to_multiset(
        [("A", "u", "1.5", None), ("7", "u", None, '["x",1]')]
    )


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ([{"url": "u"}, '{"url": "cut'], "line 2"),
        ([{"url": "u"}, "[]"], "line 2"),
        ([{"url": "u"}, {"URL": "u"}], "collide in lower case"),
        ([{"url": "u", "title": "a", "title_y": "b"}], "collide once suffixed"),
        ([{"link": "u"}], "no url column"),
        ([], "no url column"),
    ],
)
def test_invalid_extract_raises_bad_input_error(spark, lines, complaint):
    with pytest.raises(BadInputError, match=complaint):
        reporting.build_report(extract(spark, *lines), make_news_df(spark, "u"))


def test_missing_extract_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_lines(spark, str(tmp_path / "absent.json"))


def test_lenient_parsing_skips_malformed_lines_and_ignores_key_case(spark):
    lines_df = extract(spark, {"url": "a"}, "{oops", {"URL": "b", "uRl": "c"}, "[]", {})
    assert to_multiset(
        extract_articles(lines_df).select("line_no", "url")
    ) == to_multiset([(1, "a"), (3, "c"), (5, None)])


def test_describe_extract_infers_common_type_per_key(spark):
    lines_df = extract(
        spark,
        {"whole": 1, "mixed": 1, "quoted": "1", "odd": True, "Title": None, "list": []},
        {"whole": 10**30, "mixed": 1.0, "quoted": 1, "odd": {}, "list": None},
    )
    field_types_df = describe_extract(lines_df).select("report_name", "field_type")
    assert dict(field_types_df.collect()) == {
        **dict.fromkeys(["quoted", "odd", "title_x"], "string"),
        **{"whole": "bigint", "mixed": "double", "list": "array"},
    }


def test_preview_numbers_duplicate_rows_separately(spark):
    lines_df = extract(
        spark,
        {"title": "0", "url": "unmatched"},
        {"title": "a", "url": "u"},
        *[{"title": "b", "url": "u"}] * 7,
    )
    news_df = make_df(
        spark, "news_articles", [("2", None, None, "u"), ("1", None, None, "u")]
    )
    preview = reporting.preview_report(lines_df, news_df).orderBy("row_no").collect()
    assert [row.title_x + row.title_y for row in preview] == [
        "a1",
        "a2",
        "b1",
        "b1",
        "b1",
    ]


def test_single_file_export_has_one_header_and_escaped_quotes(spark, tmp_path):
    row = (' a "b",\nc\\ ', "", datetime(2025, 1, 2, 3, 4, 5, 999_999), None)
    df = make_df(spark, "news_articles", [row] * 2).repartition(2)
    export_path = exports.export_csv(df, str(tmp_path), "report", single_file=True)
    record = '" a ""b"",\nc\\ ",,2025-01-02 03:04:05,\n'
    assert (
        Path(export_path).read_bytes().decode()
        == "title,source,publishedat,url\n" + record * 2
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.csv"]


def test_report_supports_extract_with_thousands_of_keys(spark):
    lines_df = extract(spark, {"url": "u"} | {f"key{n}": n for n in range(2_001)})
    (row,) = reporting.build_report(lines_df, make_news_df(spark, "u")).collect()
    assert (row.key0, row.key2000, row.title_y) == ("0", "2000", "stored")


@pytest.mark.parametrize("job", [reporting.build_core_report, reporting.preview_report])
def test_core_report_and_preview_match_keys_case_insensitively(spark, job):
    lines_df = extract(
        spark, {"URL": "u", "Title": "a"}, " ", {"url": "x", "Url": "u", "title": "b"}
    )
    assert to_multiset(
        job(lines_df, make_news_df(spark, "u")).select("title_x")
    ) == to_multiset([("a",), ("b",)])
    for invalid_lines, error_pattern in (
        ([{"url": "u"}, "{oops"], "line 2"),
        ([{"link": "u"}], "no url"),
    ):
        with pytest.raises(BadInputError, match=error_pattern):
            job(extract(spark, *invalid_lines), make_news_df(spark, "u"))


def test_typed_extract_parsing_is_lossless(spark):
    lines = [
        {"n": 1, "huge": 1, "x": 1, "ok": True},
        {"huge": 10**30, "x": 1.5, "n": None},
    ]
    typed_df = parse_typed_extract(extract(spark, *lines))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "boolean",
    ]
    assert to_multiset(typed_df) == to_multiset(
        [(1, "1", 1.0, True), (None, str(10**30), 1.5, None)]
    )
    with pytest.raises(BadInputError, match="line 3"):
        parse_typed_extract(extract(spark, *lines, "{oops"))


def test_input_preview_includes_keys_from_all_lines(spark):
    lines_df = extract(spark, '{"a": 1.50}', "", {"a": None}, {"A": "third"})
    table_df = make_df(
        spark, "at TIMESTAMP_NTZ", [(None,), (datetime(2025, 1, 2, 3, 4, 5, 999_999),)]
    )
    assert to_multiset(
        reporting.preview_inputs(lines_df, table_df, rows=2)
    ) == to_multiset(
        [
            *[("extract", 1, "a", "1.50"), ("extract", 1, "A", None)],
            *[("extract", 2, "a", None), ("extract", 2, "A", None)],
            *[("table", 1, "at", "2025-01-02 03:04:05"), ("table", 2, "at", None)],
        ]
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_overwritten_only_on_success(spark, tmp_path, single_file):
    def export(df):
        return exports.export_csv(df, str(tmp_path), "report", single_file)

    output_dir = write_files(tmp_path, {"notes.txt": "keep me"})
    export(make_news_df(spark, "first", "first"))
    export_path = export(make_news_df(spark, "second"))
    failing_df = spark.range(9).select(
        when(col("id") < 8, "u").otherwise(raise_error("stopped")).alias("url")
    )
    with pytest.raises(Exception, match="stopped"):
        export(failing_df)
    assert to_multiset(
        exports.read_export(spark, export_path).select("url")
    ) == to_multiset([("second",)])

    empty_df = exports.read_export(spark, export(make_news_df(spark)))
    assert (empty_df.columns, empty_df.count()) == (
        ["title", "source", "publishedat", "url"],
        0,
    )
    assert Path(output_dir, "notes.txt").exists()


def test_individual_steps_match_full_report(spark, awkward_dir):
    report_rows = queries.news_report(spark, awkward_dir).collect()

    def format_for_export(value):
        return (
            f"{value:%Y-%m-%d %H:%M:%S}"
            if isinstance(value, datetime)
            else value or None
        )

    exported_df = steps.report_export(spark, awkward_dir).select(*REPORT_COLUMNS)
    assert to_multiset(exported_df) == to_multiset(
        map(format_for_export, row) for row in report_rows
    )
    merged_df = steps.merge_suffixes(spark, awkward_dir).select(*REPORT_COLUMNS)
    assert to_multiset(merged_df) == to_multiset(
        row for row in report_rows if row.url is not None
    )
    lowercased_df = steps.lowercase_columns(spark, awkward_dir)
    assert sorted(lowercased_df.columns) == ["publishedat", "source", "title", "url"]


def test_incremental_report_recovers_from_failure_before_commit(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "warehouse")).create_table()
    lines_df = extract(spark, {"url": "u"}, {"url": "u"}, {"url": "other"})

    def reopen_report():
        return reporting.IncrementalReport(lines_df, table, str(tmp_path / "report"))

    for title in "ab":
        load_pending(
            ArchivedStage(
                make_staged_files_df(spark, {f"{title}.csv": f"{title},,,u"})
            ),
            table,
        )
        with stop_before_commit("report"):
            reopen_report().refresh()
    for _ in range(2):
        reopen_report().refresh()
        assert to_multiset(reopen_report().rows().select("title_y")) == to_multiset(
            [("a",), ("b",)] * 2
        )


def test_refresh_filters_out_most_unmatched_rows_before_join(
    spark, tmp_path, monkeypatch
):
    urls = [None, *(f"u{n}" for n in range(3_000))]
    table = Warehouse(spark, str(tmp_path / "warehouse")).create_table()
    table.write_next_load(make_news_df(spark, *urls))
    table.commit_next_load()
    right_row_counts = []

    def spy_on_merge(left_df, right_df):
        right_row_counts.append(right_df.count())
        return merge_tables(left_df, right_df)

    monkeypatch.setattr(reporting, "merge_tables", spy_on_merge)
    lines_df = extract(spark, *({"URL": url} for url in urls[:200]))
    export_path = reporting.make_report_refresher(
        lines_df, table, str(tmp_path / "report")
    )()
    assert to_multiset(
        exports.read_export(spark, export_path).select("url")
    ) == to_multiset(zip(urls[:200]))
    assert right_row_counts[0] < 400
