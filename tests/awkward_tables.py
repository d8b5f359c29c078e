"""Small synthetic versions of all input tables, covering every kind of data quality issue."""

import random

from brickbeta import schemas
from tests.support import (
    HEADER,
    INF,
    NAN,
    make_archive_rows,
    day,
    frame,
    parse_timestamp,
    month_after,
    make_quote,
    update,
)

FIRST_MONTH, N_MONTHS = "1997-01", 200
MONTHS = [month_after(FIRST_MONTH, offset) for offset in range(N_MONTHS)]

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "BRK.A",
    "BRK.B",
    "^IDX",
    "EUR-X",
    "ÉTÉ",
    "𝔸",
    "ｚ",
    "",
]

INVALID_NUMBERS = [
    "",
    " ",
    "null",
    "NaN",
    "inf",
    "-Infinity",
    "1d",
    "2f",
    "0x1p3",
    "1e999",
    "1_0",
    "١٢",
    "1 2",
    ".",
    "+",
]
EDGE_CASE_NUMBERS = [
    "+5",
    "5.",
    ".5",
    "-0",
    "1e1",
    "1.5E+1",
    "\t7\x0b",
    "007",
    "\xa07",
    "7\x01",
]
EDGE_CASE_DATES = [
    "2000",
    "2000-13-01",
    "2001-02-29",
    "2000-1-05",
    "2000-01-5",
    "2000-01-5 ",
    "2000-01-5T",
    "0000-01-01",
    "+200-01-01",
    "２０００-01-01",
    "01/02/2000",
    " 2000-01-07 ",
    "2000-01-311",
    "2000-01-31 23:00:00-05:00",
    "2000-01-31 24:00:00",
    "2000-01-31T10:00:00",
    "2000-10-08 00:30:00",
]

SCHEMAS = {
    "stock_prices": schemas.PRICES_SCHEMA,
    "price_updates": schemas.PRICE_UPDATES_SCHEMA,
    "asset_listings": schemas.LISTINGS_SCHEMA,
    "housing_data": schemas.HOUSING_SCHEMA,
    "index_releases": schemas.RELEASES_SCHEMA,
    "price_file_lines": schemas.FILE_LINES_SCHEMA,
    "combined_csv_lines": schemas.FILE_LINES_SCHEMA,
    "housing_file_lines": schemas.FILE_LINES_SCHEMA,
    "mixed_feed_lines": schemas.FEED_LINES_SCHEMA,
}


def random_walk(seed, volatility=0.06):
    rng, level = random.Random(seed), 50.0
    return [
        round(level := level * (1 + rng.gauss(0.003, volatility)), 3) for _ in MONTHS
    ]


def stock_prices():
    rng = random.Random(1)
    series = {ticker: random_walk(ticker) for ticker in TICKERS}
    series["COPY"] = [2 * price for price in series["AAA"]]
    series["FLAT"] = [0.1] * N_MONTHS
    series["STALE"] = [20.0] * 150 + random_walk("STALE")[150:]
    series["EARLY"] = random_walk("EARLY")[:100]
    series["ZERO"] = [
        0.0 if offset % 40 == 7 else price
        for offset, price in enumerate(random_walk("ZERO"))
    ]
    series["MINUS"] = [-price for price in random_walk("MINUS")]
    series["SPIKE"] = [
        price * (100 if offset == 60 else 1)
        for offset, price in enumerate(random_walk("SPIKE"))
    ]
    series["HOLES"] = [
        rng.choice([price] * 9 + [None, NAN, INF]) for price in random_walk("HOLES")
    ]
    rows = [
        make_quote(ticker, str(month.replace(day=10 + day_offset)), price)
        for ticker, prices in series.items()
        for month, price in zip(MONTHS, prices)
        for day_offset in range(
            rng.choice([0, 1, 1, 1, 1, 2, 3] if ticker in TICKERS[3:7] else [1, 2, 3])
        )
    ]
    rows += [
        make_quote("ONCE", "2000-01-31 23:59:59.999999", 5),
        make_quote("ONCE", "2000-01-31 23:59:59.999999", 6),
    ]
    rows += [
        make_quote("APART", "1980-01-15", 1e-9),
        make_quote("APART", "1980-03-15", 1e18),
    ]
    rows += [
        make_quote("AAA", "2000-10-08 00:30:00", 51, -3),
        make_quote("aaa", "2000-10-08 00:30:00", -INF, None),
    ]
    rows += [
        make_quote(None, "2000-01-05", 1),
        make_quote(None, "2000-01-05", 2),
        make_quote("AAA", None, 1),
        (None,),
    ] * 2
    rows += [("BRK.A", parse_timestamp("2001-01-02"), 9.0, None, 1.0, 2.0, NAN, 0)] * 3
    rng.shuffle(rows)
    return rows


def price_updates():
    rows_to_delete = [
        row for row in stock_prices() if row[0] == "EARLY" and row[1].year > 1997
    ]
    rows = [
        update(100 + n, "2015-01-05", "EARLY", str(row[1]), None, True)
        for n, row in enumerate(rows_to_delete)
    ]
    return rows + [
        update(1, "2015-01-01 10:00", "AAA", "2005-06-10", 500),
        update(2, "2015-01-01 10:00", "AAA", "2005-06-10", 600),
        update(2, "2015-01-01 10:00", "AAA", "2005-06-10", 600),
        update(3, "2015-01-01 09:00", "AAA", "2005-06-10", None, True),
        update(4, "2015-02-01", "ONCE", "2000-01-31 23:59:59.999999", None, True),
        update(5, "2015-02-01", "NOBODY", "2015-02-01 00:00:00.5", None, True),
        update(6, "2015-02-02", "NEW", "2015-02-01", NAN),
        update(7, "2015-02-02 00:00:00.000001", "aaa", "2015-02-01", 9000),
        update(8, "2015-03-01", None, "2015-03-01 00:00:00.25", 1),
        update(9, "2015-04-01", "AAA", None, 1),
        update(10, "2015-02-22 00:30", "FLAT", "2015-02-21 23:30", 0.1),
        update(11, "2015-05-01", "AAA", "2000-10-07 10:00", 52),
        update(12, "2015-05-01", "AAA", "2000-10-10 09:59:59.9", 53),
        update(13, "2015-05-01", "AAA", "2000-10-10 10:00", 54),
    ]


def asset_listings():
    tickers = [
        *TICKERS[:-2],
        "COPY",
        "FLAT",
        "STALE",
        "EARLY",
        "SPIKE",
        "HOLES",
        "UNPRICED",
    ]
    asset_classes = {"^IDX": "index", "aaa": "Equity"}
    sectors = ["banks", "reits", None, "Banks"]
    return [
        (
            ticker,
            None,
            asset_classes.get(ticker, "equity"),
            sectors[n % 4],
            None if n == 5 else 1 if n % 7 != 3 else -2,
        )
        for n, ticker in enumerate(tickers)
    ]


def housing_data():
    levels = dict(zip(MONTHS, random_walk("housing", 0.01)))
    levels |= {
        MONTHS[20]: None,
        MONTHS[70]: NAN,
        MONTHS[90]: 0.0,
        MONTHS[110]: -INF,
        day("2003-03-20"): 77.0,
    }
    return [(date, level) for date, level in levels.items() if date != MONTHS[50]]


def index_releases():
    rows = []
    for series in ("NATIONAL", "national", "NORTH"):
        for offset, level in enumerate(random_walk(series, 0.01)[:80]):
            released_at, revised_at = (
                parse_timestamp(
                    f"{month_after(FIRST_MONTH, offset + lag):%Y-%m}-07 10:00"
                )
                for lag in (2, 4)
            )
            values = [
                (released_at, level),
                (revised_at, level + offset % 2),
                (revised_at, None),
                (released_at.replace(day=20), level - 1),
            ]
            values = (
                [(released_at, NAN), (revised_at, level)]
                if offset % 11 == 5
                else values[: 1 + offset % 4]
            )
            rows += [
                (series, MONTHS[offset], *value)
                for value in values + values[:1] * (offset % 9 == 0)
            ]
    rows = [(release_id, *row) for release_id, row in enumerate(rows)]
    return rows[::-1] + rows[:10]


def price_file_lines():
    def make_data_lines(seed, template="{date},{price},{price},9,1,5,100"):
        return [
            template.format(date=month.replace(day=15), price=price)
            for month, price in zip(MONTHS, random_walk(seed))
        ][:60]

    names = [
        "A.B.csv",
        "A.C.csv",
        "^I X+=%41.csv",
        "_hidden.csv",
        ".csv",
        "a/b:c.csv",
        "é[1]{2}*?.csv",
        'q,"r" .csv',
    ]
    files = {
        name: [HEADER, *make_data_lines(name)]
        for name in [*names, "old.csv.bak", "zip.csv.gz", "T.csv.csv", "T"]
    }
    files["DIRTY.csv"] = [
        f" {HEADER}\r",
        *make_data_lines("DIRTY", "{date},{price},{price},9,1,5,1e2\r"),
        *(
            f"2000-02-03,{text},{text},{text},1,1,{text}"
            for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS
        ),
        *(f"{text},3,3,3,3,3,3.5" for text in EDGE_CASE_DATES),
        *[
            "",
            " \t",
            HEADER,
            HEADER.upper(),
            ",,",
            "2000-03-01,4",
            "2000-03-02,4,4\r4",
            '"2000-03-03","4","4"',
        ],
        "<html>" + "x" * 20_000,
    ]
    files["SWAPPED.csv"] = [
        "Volume,Close,Date,Adj Close,Close",
        *make_data_lines("SWAPPED", "7,{price},{date},{price},1"),
    ]
    files["NARROW.csv"] = [
        "Date,Close",
        *make_data_lines("NARROW", "{date} 16:00:00+09:00,{price},3"),
    ]
    files["WIDE.csv"] = [
        f"{HEADER},Date,",
        *make_data_lines("WIDE", "{date},{price},{price},,+1,9223372036854775808,-4"),
    ]
    files["ORDER.csv"] = [
        "Date,Open,High,Low,Close,Adj Close,Volume",
        *make_data_lines("ORDER"),
    ]
    files["BLANKTOP.csv"] = ["", HEADER, *make_data_lines("BLANKTOP")]
    files["HEADLESS.csv"] = make_data_lines("HEADLESS")
    files["EMPTY.csv"] = [HEADER]
    return [
        (name, 3 * line_no - 5, line)
        for name, line_no, line in make_archive_rows(files)
    ][::-1]


def combined_csv_lines():
    lines = [
        f"Ticker,{HEADER}",
        '"A, B","2000-01-03 16:30:00","1"," 2 ","3","4","5","6.0"\r',
        '  "say ""hi""" ,2000-01-03,1,2,3,4,5,6,7,8',
        '"open,2000-01-03,1,2,3,4,5,6',
        "AFTER,2000-01-04,1,2",
        ',2000-01-05,"",2,"1,5"',
        '"",,',
        'in"side"quotes,2000-01-05',
        "",
        f"Ticker,{HEADER}",
        *(f"A-VERY-LONG-TICKER,{text},1,1,1,1,1,1" for text in EDGE_CASE_DATES),
        *(
            f"N,2000-01-03,{text},1,1,1,1,{text}"
            for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS
        ),
    ]
    return make_archive_rows(
        {"one.csv": lines, "two.txt": ["", *lines[:3]], "three.csv": lines[1:2]}
    )


def housing_file_lines():
    def make_series_lines(seed):
        return [
            f"{month},{level}"
            for month, level in zip(MONTHS, random_walk(seed, 0.01))
            if month != MONTHS[30]
        ]

    edge_case_lines = [
        "",
        "1998-01-20,51",
        "1998-01-02, 52 ,, \r",
        "1998-02-01,.",
        "1998-03-01,9,note",
        "1998-04-01,9, ,",
    ]
    return make_archive_rows(
        {
            "HPI_NSA.csv": [
                "observation_date,X",
                *make_series_lines("nsa"),
                *edge_case_lines,
                "1999-01-01,0",
                "1998,3",
            ],
            "HPI_SA.csv": [*make_series_lines("sa"), "2001-01-01,NaN"],
        }
    )


def mixed_feed_lines():
    lines = [
        f"{month},{level}"
        for month, level in zip(MONTHS[:50], random_walk("feed", 0.01))
        if month != MONTHS[30]
    ]
    for ticker in ("AAA", " aaa ", "Symbol", "ticker", "", "__X__"):
        lines += [
            f"{ticker},{month},1,2,3,{price},5"
            for month, price in zip(MONTHS[:50], random_walk(ticker))
        ]
    lines += [f"FLAT,{month},1,2,3,4,5,6" for month in MONTHS[:50]]
    lines += [
        "Ticker,Date,Open,High,Low,Close,Adj Close,Volume",
        "DATE,VALUE",
        "",
        "1997-05-20,55",
        "1997-06-01,7,",
    ]
    lines += ["AAA,1997-03-03,1,2,3,4", "AAA,1997-03-04,,,,44,"]
    random.Random(2).shuffle(lines)
    return [(7 * position, line) for position, line in enumerate(lines)]


BUILDERS = (
    stock_prices,
    price_updates,
    asset_listings,
    housing_data,
    index_releases,
    price_file_lines,
    combined_csv_lines,
    housing_file_lines,
    mixed_feed_lines,
)


def write_tables(spark, output_dir, empty=False):
    for builder in BUILDERS:
        df = frame(spark, [] if empty else builder(), SCHEMAS[builder.__name__])
        df.coalesce(2).write.parquet(f"{output_dir}/{builder.__name__}.parquet")
    return output_dir
