"""Tests for reading staged CSV files from a folder or an archive. Malformed files are synthetic."""

import hashlib
import tracemalloc
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    CSV_HEADER,
    minutes_after_start,
    make_staged_files_df,
    write_files,
)
from tests.comparing import to_multiset
from wiredesk.curation.archive import (
    summarize_archive_by_day,
    compact_stage,
    read_archive,
)
from wiredesk.curation.repair import repair_rejects
from wiredesk.curation.salvage import salvage_articles, salvage_records
from wiredesk.functions.csv_text import iter_csv_chunks
from wiredesk.operators.records import (
    summarize_by_file,
    validate_records,
    get_loadable_records,
    get_rejected_records,
)
from wiredesk.schemas import ARTICLE_COLUMNS
from wiredesk.sources.folders import list_files, read_files, get_root_folder
from wiredesk.sources.stage import ArchivedStage, FolderStage

DIRTY_CSV = CSV_HEADER + (
    "Plain,Wire,2025-01-02T03:04:05Z,u1\n"
    '"Said ""yes"", then left",Wire,2025-01-02T03:04:05+05:30,u2\r\n'
    '  Padded  ," kept ",2025-01-02,u3\n'
    "\r\n"
    "NULL,\\N,,u4\n"
    "Short,Wire\n"
    "Long,Wire,2025-01-02T03:04:05Z,u6,extra\n"
    "Bad,Wire,not-a-date,u7\n"
    '"Two\nlines",Wire,2025-01-02T03:04:05Z,u8\n'
    "Year,Wire,2025,u9\n"
    ",,,"
)
TIME = datetime(2025, 1, 2, 3, 4, 5)


@pytest.fixture(params=["archive", "folder"])
def make_stage(request, spark, tmp_path):
    def factory(files, **options):
        if request.param == "archive":
            return ArchivedStage(make_staged_files_df(spark, files), **options)
        folder = write_files(tmp_path / "the stage", files)
        return FolderStage(spark, folder, piece_bytes=64, **options)

    return factory


def test_dirty_file_rejects_only_header_and_invalid_timestamps(make_stage):
    scan_df = make_stage({"a.csv": DIRTY_CSV}).scan()
    assert to_multiset(
        get_loadable_records(scan_df).select(*ARTICLE_COLUMNS)
    ) == to_multiset(
        [
            ("Plain", "Wire", TIME, "u1"),
            ('Said "yes", then left', "Wire", TIME, "u2"),
            ("Padded", " kept ", datetime(2025, 1, 2), "u3"),
            (None, None, None, "u4"),
            ("Short", "Wire", None, None),
            ("Long", "Wire", TIME, "u6"),
            ("Two\nlines", "Wire", TIME, "u8"),
            (None, None, None, None),
        ]
    )
    rejected_df = get_rejected_records(validate_records(scan_df)).select(
        "title", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("title", "header"), ("Bad", "bad_time"), ("Year", "bad_time")]
    )
    assert to_multiset(summarize_by_file(validate_records(scan_df))) == to_multiset(
        [("a.csv", "partial", 11, 8, 3)]
    )


def test_skip_header_excludes_header_from_rejects(make_stage):
    scan_df = make_stage({"a.csv": "\n" + DIRTY_CSV}, skip_header=True).scan()
    assert to_multiset(summarize_by_file(validate_records(scan_df))) == to_multiset(
        [("a.csv", "partial", 10, 8, 2)]
    )


def test_file_pattern_matches_full_path(make_stage):
    matching_paths = [
        "a.csv",
        "day=1/desk export+100%.csv",
        "_late.csv",
        "_up/c.csv",
        ".h.csv",
    ]
    stage = make_stage(
        dict.fromkeys(
            [*matching_paths, "b.CSV", "c.csv.tmp", "notes_csv", "d.csv/e"], "é\n"
        )
    )
    summary_df = summarize_by_file(validate_records(stage.scan())).select(
        "file_path", "rows_loaded"
    )
    assert to_multiset(summary_df) == to_multiset((path, 1) for path in matching_paths)

    listing = stage.listing().collect()
    assert len(listing) == 9
    assert {row.file_path for row in listing if row.matches_pattern} == set(
        matching_paths
    )
    checksum = hashlib.md5("é\n".encode()).hexdigest()
    assert {(row.size_bytes, row.content_md5) for row in listing} == {(3, checksum)}


def test_trims_only_spaces_and_tabs(make_stage):
    scan_df = make_stage({"a.csv": " \t\x01a\x0b\t ,Wire"}).scan()
    assert to_multiset(scan_df.select("title")) == to_multiset([("\x01a\x0b",)])


def test_malformed_quoting_does_not_affect_other_files(make_stage):
    files = {
        "open.csv": '"never closed,Wire,,u1\nnext,Wire,,u2',
        "mid.csv": '"a"b,c',
        "ok.csv": "A,,,u3",
    }
    loadable_df = get_loadable_records(make_stage(files).scan()).where(
        "file_path = 'ok.csv'"
    )
    assert to_multiset(loadable_df) == to_multiset([("ok.csv", "A", None, None, "u3")])


def test_long_fields_and_records_are_not_truncated(make_stage):
    title = 'quote " comma , line \n' * 20_000
    escaped_title = title.replace('"', '""')
    stage = make_stage({"a.csv": f'"{escaped_title}",Wire,,u' + ",extra" * 5_000})
    assert to_multiset(
        get_loadable_records(stage.scan()).select("title", "url")
    ) == to_multiset([(title, "u")])


def test_empty_file_is_loaded_and_header_only_file_fails(make_stage):
    stage = make_stage(
        {"empty.csv": "", "blank.csv": "\n\r\n", "header.csv": CSV_HEADER}
    )
    assert to_multiset(
        summarize_by_file(validate_records(stage.scan()))
    ) == to_multiset(
        [
            ("empty.csv", "loaded", 0, 0, 0),
            ("blank.csv", "loaded", 0, 0, 0),
            ("header.csv", "failed", 1, 0, 1),
        ]
    )


@st.composite
def fields(draw):
    """Generate an (expected value, CSV field text) pair with varying quoting and padding."""
    value = draw(
        st.text(st.sampled_from('ab,"\\ \t\r\n#é🚨\u00a0'), max_size=5)
        | st.sampled_from(["NULL", '"\0"'])
    )
    needs_quotes = (
        value != value.strip(" \t")
        or value.startswith('"')
        or set(value) & set(",\r\n")
    )
    text = (
        '"' + value.replace('"', '""') + '"'
        if needs_quotes or draw(st.booleans())
        else value
    )
    padding = st.sampled_from(["", "", " ", "\t "])
    return (None if value in ("", "NULL") else value), draw(padding) + text + draw(
        padding
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(fields(), min_size=2, max_size=5),
            st.sampled_from(["\n", "\r\n", "\n\n"]),
        ),
        min_size=10,
    )
)
def test_values_round_trip_through_both_readers(spark, tmp_path_factory, records):
    files = {
        "a.csv": "".join(
            ",".join(text for _, text in record) + eol for record, eol in records
        )
    }
    expected = to_multiset(
        ([value for value, _ in record] + [None] * 2)[:4] for record, _ in records
    )
    folder = write_files(tmp_path_factory.mktemp("stage"), files)
    for stage in (
        ArchivedStage(make_staged_files_df(spark, files)),
        FolderStage(spark, folder, piece_bytes=9),
    ):
        assert (
            to_multiset(stage.scan().where("is_record").select(*ARTICLE_COLUMNS))
            == expected
        )


def test_large_file_read_has_low_peak_python_memory(spark, tmp_path):
    text = f"😀 {'word ' * 40},Wire,,u\n" * 60_000
    folder = write_files(tmp_path, {"large.csv": text})

    def read_chunks_with_peak_memory(file):
        tracemalloc.start()
        try:
            for chunk in iter_csv_chunks(file):
                yield {
                    "text": chunk.decode(),
                    "peak": tracemalloc.get_traced_memory()[1],
                }
        finally:
            tracemalloc.stop()

    files = list_files(spark, folder)
    root = get_root_folder(spark, folder)
    chunks_df = read_files(
        files, root, read_chunks_with_peak_memory, "text STRING, peak BIGINT"
    )
    char_count, peak_bytes = chunks_df.selectExpr(
        "sum(length(text))", "max(peak)"
    ).first()
    assert char_count == len(text)
    assert peak_bytes < len(text) / 3


def test_recompaction_overwrites_archive(spark, make_stage, tmp_path):
    archive_path = str(tmp_path / "archive")
    compact_stage(
        ArchivedStage(make_staged_files_df(spark, {"old.csv": "Old,,2020-01-01,u"})),
        archive_path,
    )
    compact_stage(make_stage({f"{n}.csv": DIRTY_CSV for n in range(3)}), archive_path)

    summary_df = summarize_archive_by_day(read_archive(spark, archive_path)).select(
        "published_day", "records", "input_files"
    )
    assert to_multiset(summary_df) == to_multiset([(TIME.date(), 15, 3), (None, 9, 3)])
    (partition_file,) = (tmp_path / "archive").glob(
        "*/published_day=2025-01-02/*.parquet"
    )
    assert spark.read.parquet(str(partition_file)).count() == 15


def test_salvage_recovers_only_complete_articles(spark):
    time = "2025-01-02T03:04:05Z"
    files = {
        "sound.csv": DIRTY_CSV,
        "notes.txt": f'"stray,Wire,{time},u0\n',
        "cut.csv.tmp": (
            f'{CSV_HEADER}"One, two\nand ""three""",Wire,{time},u1\nCut,Wire,{time},https://cut.exa'
        ),
        "slashes.csv": (
            f'{CSV_HEADER}"Said \\"yes\\", then left","Wire, Late",{time},u2\r\nPlain,NULL,,u3'
        ),
        "stray.csv": (
            f'Short,Wire\n"Said "no", twice",Wire,{time},u4\n"Never closed,Wire,{time},u5\n'
        ),
    }
    assert to_multiset(
        salvage_articles(make_staged_files_df(spark, files))
    ) == to_multiset(
        [
            ("cut.csv.tmp", 'One, two\nand "three"', "Wire", TIME, "u1", "none"),
            (
                "slashes.csv",
                'Said "yes", then left',
                "Wire, Late",
                TIME,
                "u2",
                "backslash_quotes",
            ),
            ("slashes.csv", "Plain", None, None, "u3", "none"),
            ("stray.csv", "Short", "Wire", None, None, "none"),
            ("stray.csv", 'Said "no", twice', "Wire", TIME, "u4", "stray_quotes"),
            ("stray.csv", "Never closed", "Wire", TIME, "u5", "stray_quotes"),
        ]
    )


WELL_FORMED_RECORDS = {
    '"Short, row",W': ("Short, row", "W", None, None),
    "Five,W,2025-01-02T03:04:05Z,u,extra": ("Five", "W", TIME, "u"),
    "No url,W,2025-01-02T03:04:05Z,": ("No url", "W", TIME, None),
    '"Two\nlines, ""quoted""","W",,u': ('Two\nlines, "quoted"', "W", None, "u"),
    'A 5" disk,"W, Late",2025-01-02T03:04:05Z,u': ('A 5" disk', "W, Late", TIME, "u"),
    '"C:\\",\\N,,"u"': ("C:\\", None, None, "u"),
    ",,,": (None,) * 4,
}
MALFORMED_RECORDS = {
    '"Lost, quote,W,2025-01-02T03:04:05Z,d': ("Lost, quote", "W", TIME, "d"),
    '"Said "no", twice",W,,d': ('Said "no", twice', "W", None, "d"),
    '"Said \\"no\\", twice",W,,d': ('Said "no", twice', "W", None, "d"),
    '"Closed" (updated),W,2025-01-02T03:04:05Z,d': ("Closed (updated)", "W", TIME, "d"),
    'T,"W, Late,2025-01-02T03:04:05Z,d': ("T", "W, Late", TIME, "d"),
    'T,W,2025-01-02T03:04:05Z,"d': ("T", "W", TIME, "d"),
    '"Two\n"broken" lines",W,2025-01-02T03:04:05Z,d': (
        'Two\n"broken" lines',
        "W",
        TIME,
        "d",
    ),
    '"Just"this': (None,) * 4,
}


@settings(max_examples=4, deadline=None, database=None)
@given(st.permutations(list(WELL_FORMED_RECORDS)), st.sampled_from(["\n", "\r\n"]))
def test_malformed_record_does_not_affect_other_records(spark, well_formed, eol):
    files, expected = {}, []
    for file_id, (malformed, pos) in enumerate(
        product(MALFORMED_RECORDS, range(len(well_formed) + 1))
    ):
        files[f"{file_id}.csv"] = eol.join(
            [*well_formed[:pos], malformed, *well_formed[pos:], ""]
        )
        articles = [*WELL_FORMED_RECORDS.values(), MALFORMED_RECORDS[malformed]]
        expected += [(f"{file_id}.csv", *article) for article in articles]
    actual = salvage_records(make_staged_files_df(spark, files)).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert {row[5:] for row in actual if row.lost_text} == {
        ("beyond_repair", '"Just"this' + eol)
    }


def test_repairs_rejected_records_with_unambiguous_timestamps(spark):
    text = CSV_HEADER + (
        "Sound,Wire,2025-01-02,u0\n"
        "Epoch,Wire,1735787045,u1\n"
        "Slashes,Wire,01/02/2025 03:04:05,u2\n"
        "Recent,Wire,2 hours ago,u3\n"
        "https://a.example/4,Turned,Wire,2025-01-02T03:04:05Z\n"
        "Unclear,Wire,2025,u5\n"
        "Impossible,Wire,13/13/2025,u6\n"
    )
    repaired_df = repair_rejects(
        ArchivedStage(make_staged_files_df(spark, {"a.csv": text}))
    )
    assert to_multiset(repaired_df.drop("file_path")) == to_multiset(
        [
            ("Epoch", "Wire", TIME, "u1", "epoch_seconds"),
            ("Slashes", "Wire", TIME, "u2", "month_first"),
            ("Recent", "Wire", minutes_after_start(-120), "u3", "age"),
            ("Turned", "Wire", TIME, "https://a.example/4", "url_first"),
        ]
    )
