"""Test the file, folder and feed readers. The malformed lines in these tests are synthetic."""

import os
from pathlib import Path
from urllib.parse import unquote

import pytest

from brickbeta.errors import MissingInputError
from brickbeta.plans.file_audits import find_rejected_lines, run_strict_scan
from brickbeta.plans.ingest import (
    combine_price_files,
    consolidate_prices,
    load_combined_csv,
    load_feed,
    rebase_index_files,
)
from brickbeta.sources.archive import archive_folder, unpack_archive
from brickbeta.sources.deliveries import ArchivedDelivery, FolderDelivery
from brickbeta.sources.feed import read_feed, split_mixed_feed
from brickbeta.sources.housing import read_macro_index
from brickbeta.sources.price_files import (
    parse_closes,
    read_price_lines,
    scan_csv_inferred,
    scan_price_files,
)
from brickbeta.sources.tables import Tables
from brickbeta.storage.catalog import Database
from tests.support import (
    HEADER,
    make_archive_df,
    make_archive_rows,
    assert_rows_equal,
    day,
    read_output_lines,
    settings,
    write_files,
)

ROW = "2000-01-03,9,10,11,8,9.5,100"
TYPED_ROW = (day("2000-01-03"), 9.0, 10.0, 11.0, 8.0, 9.5, 100)
SWAPPED = ["Date,Adj Close,Open,High,Low,Close,Volume", "2000-01-03,9,9.5,11,8,10,100"]
TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "900",
    "spark.sql.files.openCostInBytes": "0",
}


def test_unpacking_restores_every_file_byte_for_byte(spark, awkward_tables):
    lines = Tables(spark, awkward_tables).price_file_lines
    expected = {}
    for name, _, line in sorted(lines.collect()):
        expected[name] = expected.get(name, b"") + f"{line}\n".encode()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        folder = Path(unpack_archive(lines, first_piece_lines=3))
    restored = {
        unquote(file.name): file.read_bytes()
        for file in folder.iterdir()
        if file.name[0] not in "_."
    }
    assert restored == expected


def test_archiving_assigns_line_numbers_across_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n % 7}\r" for n in range(1000)],
        "^short .txt": ["", "b"],
    }
    with settings(spark, TINY_SPLITS):
        assert_rows_equal(
            archive_folder(spark, write_files(tmp_path, files)),
            make_archive_rows(files),
        )


@pytest.mark.parametrize("whole_file_bytes", [0, 2100])
def test_split_files_give_the_same_rows_as_the_archive(
    spark, awkward_tables, whole_file_bytes
):
    lines = Tables(spark, awkward_tables).price_file_lines
    expected = consolidate_prices(ArchivedDelivery(lines)).collect()
    delivery = FolderDelivery(
        spark, unpack_archive(lines), whole_file_bytes=whole_file_bytes
    )
    with settings(
        spark, {**TINY_SPLITS, "spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        assert_rows_equal(consolidate_prices(delivery), expected)
    with settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        assert_rows_equal(consolidate_prices(delivery), expected)


def test_positional_reader_keeps_only_valid_lines(spark, tmp_path):
    lines = [
        HEADER,
        ROW,
        "",
        HEADER.upper(),
        "2000-01-04,9, 20",
        "2000-01-05,9,,11",
        "2000-01-07,9,NaN",
    ]
    lines += [
        "2000-01-10,9",
        "2000,9,70",
        "2000-13-01,9,80",
        "2000-01-31 23:00:00-05:00,9,30,31,8,9,100.0",
    ]
    closes = read_price_lines(spark, write_files(tmp_path, {"AAA.csv": lines}))
    expected = {"2000-01-03": 10.0, "2000-01-04": 20.0, "2000-01-31": 30.0}
    assert_rows_equal(
        closes, [("AAA", day(date), price) for date, price in expected.items()]
    )


def test_every_line_is_either_parsed_or_rejected(spark, awkward_tables):
    lines = Tables(spark, awkward_tables).price_file_lines
    key_cols = ["file_name", "line_no"]
    assert_rows_equal(
        parse_closes(lines)
        .select(key_cols)
        .union(find_rejected_lines(lines).select(key_cols)),
        lines.select(key_cols),
    )


def test_tickers_preserve_special_characters_in_file_names(spark, tmp_path):
    tickers = [
        "BRK.A",
        "^GSPC",
        "A B",
        "A+B",
        "EUR=X",
        "A%20B",
        "100%",
        "ÉTÉ",
        "ABCDEFGHIJK",
    ]
    folder = write_files(
        tmp_path, {f"{ticker}.csv": [HEADER, ROW] for ticker in tickers}
    )
    assert_rows_equal(
        scan_price_files(spark, folder), [(ticker, *TYPED_ROW) for ticker in tickers]
    )


def test_reordered_header_fails_strict_scan_but_passes_consolidation(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"A.csv": [HEADER, ROW], "B.X.csv": SWAPPED, "A.csv.bak": ["junk", "junk"]},
    )
    with pytest.raises(Exception, match=r"B\.X\.csv does not have the standard header"):
        scan_price_files(spark, folder).collect()
    assert_rows_equal(
        consolidate_prices(FolderDelivery(spark, folder)),
        [("A", *TYPED_ROW), ("B", *TYPED_ROW)],
    )


def test_strict_archive_scan_continues_and_reports_all_rejected_files(
    spark, tmp_path, caplog
):
    invalid_files = {f"B{number}.csv": SWAPPED for number in range(60)}
    run_strict_scan(
        ArchivedDelivery(
            make_archive_df(spark, {"A.csv": [HEADER, ROW], **invalid_files})
        ),
        str(tmp_path),
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "prices")), [("A", *TYPED_ROW)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "refused")),
        [(name, "reordered", SWAPPED[0]) for name in invalid_files],
    )
    assert "Refused 60 files" in caplog.text and f"{tmp_path}/refused" in caplog.text


@pytest.mark.parametrize("kind", ["small files", "large files", "archive"])
def test_csv_quoting_and_bom_handling_are_consistent_across_readers(
    spark, tmp_path, kind
):
    quoted_lines = [
        '\ufeff"Date","Note"," Close "\r',
        '"2000-01-03","say ""a"", b","10"\r',
        '2000-01-03,"open,7',
    ]
    files = {"^É 1%.csv": [f"\ufeff{HEADER}", ROW], "B.csv": quoted_lines}
    delivery = FolderDelivery(
        spark,
        write_files(tmp_path, files),
        whole_file_bytes=1000 * (kind == "small files"),
    )
    if kind == "archive":
        delivery = ArchivedDelivery(make_archive_df(spark, files))
    columns = ["trade_date", "close_price"]
    date = day("2000-01-03")
    assert_rows_equal(
        consolidate_prices(delivery, columns=columns),
        [("^É 1%", None, 10.0), *[("B", None, None)] * 2],
    )
    expected = [("^É 1%", date, 10.0), ("B", date, 10.0), ("B", date, 7.0)]
    assert_rows_equal(
        consolidate_prices(delivery, columns=columns, quoted=True), expected
    )


def test_index_files_support_custom_date_format(spark, tmp_path, caplog):
    files = {
        "a.csv": [
            "DATE,HPI",
            "1/1/2000,50",
            "2/30/2000,1",
            "2000-03-01,1",
            "12/31/2000,75,",
        ]
    }
    files["b.csv"] = ["2/1/2000,5"]
    rebased = rebase_index_files(
        FolderDelivery(spark, write_files(tmp_path, files)), "M/d/yyyy"
    )
    expected = [
        ("a.csv", "2000-01", day("2000-01-01"), 50.0, 100.0),
        ("a.csv", "2000-12", day("2000-12-31"), 75.0, 150.0),
        ("b.csv", "2000-02", day("2000-02-01"), 5.0, None),
    ]
    assert_rows_equal(rebased, expected)
    assert "missing or zero in 1 index files, such as b.csv" in caplog.text


def test_csv_scan_infers_schema(spark, tmp_path):
    folder = write_files(
        tmp_path, {"^A.B.csv": ["Date,Adj Close,Volume", "2000-01-03,1.5,7"]}
    )
    assert scan_csv_inferred(spark, folder).dtypes == [
        ("Date", "date"),
        ("Adj Close", "double"),
        ("Volume", "int"),
    ]
    assert scan_csv_inferred(spark, folder, "stem").first().ticker == "^A.B"
    assert scan_csv_inferred(spark, folder, "path").first().ticker.startswith("file:")


def test_combined_csv_overwrites_output_and_appends_on_load(spark, tmp_path, caplog):
    folder = write_files(
        tmp_path / "in",
        {'A, "B".csv': SWAPPED, "HEADER-ONLY.csv": [HEADER], "notes.txt": ["x"]},
    )
    combined_path = str(tmp_path / "combined")
    with caplog.at_level("INFO", "brickbeta"):
        combine_price_files(spark, folder, combined_path)
        combine_price_files(spark, folder, combined_path)
    assert "Combined 2 files" in caplog.text
    assert read_output_lines(combined_path) == [
        f"Ticker,{HEADER}",
        '"A, ""B""",2000-01-03,9.0,10.0,11.0,8.0,9.5,100',
    ]

    database = Database.open(spark, str(tmp_path / "it's a database"))
    assert load_combined_csv(database, combined_path).first().ticker == 'A, "B"'
    assert load_combined_csv(database, combined_path).count() == 2


def test_macro_index_keeps_last_valid_line_per_month_across_splits(spark, tmp_path):
    lines = [
        "observation_date,X",
        *(f"2000-01-{28 - n % 28:02},{n}" for n in range(500)),
    ]
    lines += ["2000-02-01,5,", "2000-02-01,."]
    path = os.path.join(write_files(tmp_path, {"index.csv": lines}), "index.csv")
    with settings(spark, TINY_SPLITS):
        assert_rows_equal(
            read_macro_index(spark, path),
            [(day("2000-01-01"), 499.0), (day("2000-02-01"), 5.0)],
        )
    with pytest.raises(MissingInputError):
        read_macro_index(spark, f"{path}.missing")


def test_feed_lines_are_routed_by_field_count(spark, tmp_path):
    lines = [
        "Ticker,Date,Open,High,Low,Close,Adj Close,Volume",
        "AAA,2000-01-03,1,4,0.5,2,1.9,100",
        "DATE,VALUE",
    ]
    lines += [
        "2000-01-01,100",
        "2000-01-15,101",
        "2000-02-01,.",
        "one,two,three",
        "BBB,2000-01-03,5,8,4,6,5.9",
    ]
    feed = read_feed(spark, write_files(tmp_path, {"feed.txt": lines}))
    prices, index = split_mixed_feed(feed)
    assert_rows_equal(prices.select("ticker", "amount"), [("AAA", 2.0), ("BBB", 6.0)])
    assert_rows_equal(index.select("amount"), [(100.0,), (101.0,)])
    assert_rows_equal(
        split_mixed_feed(feed, price_pos=3)[0].select("amount"), [(4.0,), (8.0,)]
    )


def test_load_feed_writes_price_and_index_tables(spark, awkward_tables, tmp_path):
    database = Database.open(spark, str(tmp_path))
    lines = Tables(spark, awkward_tables).feed_lines
    load_feed(database, lines.limit(3))
    database.read("feed_prices").count()
    load_feed(database, lines)
    prices, index = split_mixed_feed(lines)
    assert_rows_equal(database.read("feed_prices"), prices)
    assert_rows_equal(database.read("feed_index"), index)
