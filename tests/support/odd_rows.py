"""Synthetic edge-case rows appended to the sample tables."""

import math

from tests.support.build import (
    make_counts_workbook,
    make_feed_file,
    make_feed_text,
    parse_timestamp,
    make_monthly_rows,
    observed,
    make_rate_archive,
    record,
    workbook,
    make_zip,
)

_RATES_DATASET = "WS_CBPOL_csv_flat"
_SHARED_LINK_HTML = '<a href="http://odd.example/shared.xlsx">'

EDGE_CASE_ROWS = {
    "member_months": [
        *[record(1, "202301", received="2023-02-10")] * 3,
        *[(None,) * 7] * 2,
        *[record(1, "202302", age=None, employer=None, wage=None)] * 2,
        record(1, "202301", age=24, employer=2, wage=-100, received="2022-12-20"),
        *[
            record(2, period, received="2025-06-01")
            for period in ("020203", "999912", "201912", "202506", "202507")
        ],
        *[
            record(2, period)
            for period in ("202301\n", " 202301", "2023011", "２０２３０１")
        ],
        record(3, "202504", received="2025-06-14 23:59:59"),
        record(3, "202503", received="2025-06-15"),
        record(3, "202505", wage=2**45, received="2025-07-01"),
        *[
            record(4, period, status=None, employer=3)
            for period in ("201910", "201911", "201912", "202509")
        ],
        *[
            record(5, f"2019{month_number:02d}", employer=4)
            for month_number in range(2, 13)
        ],
        record(5, "202001", employer=4),
    ],
    "members": [
        (1, "Karl", "Ísland"),
        (2, "", ""),
        (3, None, "I\N{COMBINING ACUTE ACCENT}sland"),
        (5, "Annað", None),
    ],
    "lag_factors": [(-400, 2.0), (287, math.nan), (318, 0.0), (2**40, 1.5)],
    "employment": [
        ("2023M01", None, None, None, None, 10.0, 5.0),
        ("2023-2", "Karlar", None, None, None, math.inf, 5.0),
        ("2023M03*", "Konur", None, None, None, 5.0, 5.0),
        (None,) * 7,
    ],
    "median_wages": [
        *observed(make_monthly_rows(1, "2019-01", [0] * 30)),
        *observed(make_monthly_rows(2, "2021-01", [5, math.nan, ..., 7])),
        (3, None, 1.0),
    ],
    "purchasing_trends": [
        *observed(make_monthly_rows(1, "2019-12", [1, math.inf, 2])),
        *observed(make_monthly_rows(2, "2020-01", [math.nan, 3])),
        (2, parse_timestamp("2020-01-01"), -2.0),
    ],
    "feed_files": [
        make_feed_file(
            1,
            "prices",
            make_feed_text("2019-01", range(30), [".."] + [0] * 29),
            fetched="2025-07-31 23:59:59",
        ),
        make_feed_file(
            2,
            "prices",
            make_feed_text("2019-06", range(5, 45), range(40)),
            fetched="2025-08-01",
        ),
        make_feed_file(
            3, "prices", make_feed_text("2019-01", range(30), range(30)), area=2
        ),
        make_feed_file(4, "prices", "only;a;header", area=2),
        make_feed_file(5, "wages", make_feed_text("2020-01", [0, 1, 2], [-1, "NA", 3])),
        make_feed_file(6, "travellers", make_feed_text("2020-01", [0, 0], [0, 0])),
        make_feed_file(
            7,
            "stays",
            '\n\ny;m;n\n2020;Janúar;5\n2020;"Febrúar ";5\n   \n2020;Mars\n0202;Mars;1',
        ),
        make_feed_file(
            8,
            "hours",
            'm;s;u;h\n2020M01;"""Alls""";u;1\n2020M01;;u;1\n2020M01;;u;2\n9999M12;Alls;"a;b";3\r',
        ),
        make_feed_file(
            9, "survey", make_feed_text("2019-01", [0] + [900] * 29, range(30))
        ),
        make_feed_file(
            10,
            "survey",
            make_feed_text("2019-01", [0] * 30, [*range(28), "..", ".."]),
            area=2,
        ),
        make_feed_file(11, "unheard of", "a;b\n1;2"),
        make_feed_file(12, "slack", "\N{BYTE ORDER MARK}\r\n\n"),
    ],
    "link_pages": [
        (1, "http://odd.example", _SHARED_LINK_HTML),
        (2, "http://odd.example", _SHARED_LINK_HTML),
        (3, "http://odd.example", '<a href="/bare.xlsx">'),
        (4, "", ""),
    ],
    "workbooks": [
        (
            "http://odd.example/shared.xlsx",
            make_counts_workbook(n * n % 17 for n in range(320)),
        ),
        ("http://odd.example/bare.xlsx", workbook("")),
    ],
    "dataset_catalog": [
        *[(_RATES_DATASET, None, "odd.zip")] * 2,
        (_RATES_DATASET, "POLICY RATES", None),
        ("other", "x", "bare.zip"),
        (_RATES_DATASET.lower(), "policy  rates", "never.zip"),
    ],
    "rate_archives": [
        (
            "odd.zip",
            make_rate_archive(
                *[
                    "XX:Oddland,2020-1,1",
                    "XX: Oddland,2020-01,2",
                    "Oddland,2019-12,9",
                    "XX: Nameless,2020-01,1",
                ],
                *[
                    "Oddland,2020-01-30,1",
                    "Oddland,2020-01-31,1",
                    "Oddland,2020-01-31,2",
                    "Oddland,2020-02-30,5",
                ],
                *["XX:,2020-01,1", ",2020-01,1"],
            ),
        ),
        ("bare.zip", make_zip({})),
    ],
    "country_names": [("Oddland", "Noregur"), ("Nameless", None)],
}
