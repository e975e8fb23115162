"""Test the page, workbook and archive jobs against pure-Python reference implementations."""

import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime
from itertools import pairwise
from urllib.parse import urljoin

import pytest

from monthwise.plain_sql import load_statements
from monthwise.plans import document_intake, publish, quality, rates
from monthwise.streaming.documents import (
    stream_latest_policy_rate,
    stream_register_counts,
)
from monthwise.window import shift_months
from tests.support import slow_documents
from tests.support.build import month
from tests.support.compare import assert_rows_equal

START = month("2020-01")


def try_parse_date(text: str | None, date_format: str) -> date | None:
    with suppress(ValueError):
        return datetime.strptime(text or "", date_format).date()


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


@pytest.fixture(scope="module")
def check(spark, data):
    def assert_job_output(job, expected) -> None:
        assert expected, "the sample data has no such case"
        assert_rows_equal(job(spark, data), expected)

    return assert_job_output


@pytest.fixture(scope="module")
def table(duck):
    return lambda name: duck.table(name).fetchall()


@pytest.fixture(scope="module")
def candidates(table) -> dict:
    """Map each area to its workbook links as `(pos, url)` tuples."""
    return {
        area: [
            (
                pos,
                (
                    href
                    if href.startswith("http")
                    else "/".join(url.split("/")[:3]) + href
                ),
            )
            for pos, href in enumerate(slow_documents.links(html), 1)
            if href.endswith(".xlsx")
        ]
        for area, url, html in table("link_pages")
    }


@pytest.fixture(scope="module")
def chosen(candidates) -> dict:
    return {area: links[0][1] if links else None for area, links in candidates.items()}


@pytest.fixture(scope="module")
def cells(table) -> dict:
    """Map each workbook URL to its cells, keyed by the month derived from the cell's position."""
    return {
        url: {
            shift_months(month("2000-02"), n): cell
            for n, cell in enumerate(slow_documents.parse_workbook_cells(content))
        }
        for url, content in table("workbooks")
    }


@pytest.fixture(scope="module")
def registered(chosen, cells) -> dict:
    return {
        (area, day): cell[-1]
        for area, url in chosen.items()
        for day, cell in cells.get(url, {}).items()
    }


@pytest.fixture(scope="module")
def figures(duck) -> dict:
    """Map each feed measure to its values, keyed by area and month."""
    series = duck.sql(load_statements()["feed_series_table"]).fetchall()
    by_measure = group_by_key(
        (measure, ((area, day), value)) for area, measure, day, value, _ in series
    )
    return {measure: dict(values) for measure, values in by_measure.items()}


@pytest.fixture(scope="module")
def both_rates(figures, registered) -> dict:
    unemployed = figures["unemployed"]
    return {
        key: [
            n / population if population and n is not None else None
            for n in (unemployed[key], registered.get(key))
        ]
        for key, population in figures["population"].items()
        if key[1] >= START
    }


@pytest.fixture(scope="module")
def observations(table) -> dict:
    return {
        url: slow_documents.parse_archive_observations(content)
        for url, content in table("rate_archives")
    }


@pytest.fixture(scope="module")
def rates_by(table, observations):
    """Return a function that groups policy rates by country and period, for periods matching a date format."""
    catalog_urls = {
        url
        for dataset, _, url in table("dataset_catalog")
        if dataset == "WS_CBPOL_csv_flat"
    }
    return lambda date_format: group_by_key(
        ((re.sub(r"^[A-Z]{2}:\s*", "", area), day), percent / 100)
        for url in catalog_urls
        for area, period, percent in observations.get(url, [])
        if area is not None
        and percent is not None
        and (day := try_parse_date(period, date_format))
    )


@pytest.fixture(scope="module")
def monthly(rates_by) -> dict:
    return rates_by("%Y-%m")


@pytest.fixture(scope="module")
def daily(rates_by) -> list[tuple]:
    return sorted((*key, max(values)) for key, values in rates_by("%Y-%m-%d").items())


@pytest.fixture(scope="module")
def local_names(table) -> dict:
    return dict(table("country_names"))


def test_extract_links(check, table):
    links = {area: slow_documents.links(html) for area, _, html in table("link_pages")}
    check(
        document_intake.extract_links,
        [(area, *link) for area in links for link in enumerate(links[area], 1)],
    )


def test_workbook_link_choice(check, candidates):
    expected = [
        (area, len(links), *links[0]) for area, links in candidates.items() if links
    ]
    check(document_intake.workbook_link_choice, expected)


def test_workbook_link_candidates(check, candidates, cells):
    expected = [
        (area, pos, url, url in cells)
        for area, links in candidates.items()
        for pos, url in links
    ]
    check(quality.workbook_link_candidates, expected)


def test_scan_xlsx_range(check, cells):
    check(
        document_intake.scan_xlsx_range,
        [(url, *cell) for url in cells for cell in cells[url].values()],
    )


def test_assign_month_sequence(check, cells):
    expected = []
    for url, cells_by_month in cells.items():
        for day, (_, _, header, value) in cells_by_month.items():
            header_month = header and try_parse_date(
                f"{header[:4]}-{header[5:7]}", "%Y-%m"
            )
            drift_months = (
                header_month
                and (day.year - header_month.year) * 12 + day.month - header_month.month
            )
            expected.append(
                (url, day, value, len(cells_by_month), header_month, drift_months)
            )
    check(document_intake.assign_month_sequence, expected)


def test_recovered_register_counts(check, table, chosen, cells):
    expected = []
    for area, page_url, html in table("link_pages"):
        fallback_urls = [
            urljoin(page_url, href)
            for href in slow_documents.links(html)
            if href.endswith(".xlsx")
        ]
        url = next(filter(cells.get, [chosen[area], *fallback_urls]), None)
        expected += [
            (area, day, cell[-1], url, url != chosen[area])
            for day, cell in cells.get(url, {}).items()
        ]
    assert {row[-1] for row in expected} == {False, True}
    check(document_intake.recovered_register_counts, expected)


def test_scan_flat_archive(check, observations):
    check(
        document_intake.scan_flat_archive,
        [(url, *row) for url, rows in observations.items() for row in rows],
    )


def test_document_intake_audit(check, table, chosen, cells, observations):
    def audit_document(url: str | None, files: dict, values: dict) -> tuple:
        if url not in files:
            return url, "no_link" if url is None else "not_landed", 0
        if not slow_documents.is_zip(files[url]):
            return url, "unreadable", 0
        return url, "ok" if values[url] else "no_data", len(values[url])

    workbooks = dict(table("workbooks"))
    archives = dict(table("rate_archives"))
    catalog_urls = {url for *_, url in table("dataset_catalog")} - {None}
    check(
        document_intake.document_intake_audit,
        [
            ("workbook", area, *audit_document(url, workbooks, cells))
            for area, url in chosen.items()
        ]
        + [
            ("archive", None, *audit_document(url, archives, observations))
            for url in catalog_urls
        ],
    )


def test_stream_register_counts(check, registered, chosen):
    expected = [
        (area, day, n, chosen[area])
        for (area, day), n in registered.items()
        if day >= START
    ]
    check(stream_register_counts, expected)


def test_policy_rates(check, monthly, local_names):
    published_countries = {
        "Ísland",
        "Noregur",
        "Danmörk",
        "Svíþjóð",
        "Finnland",
        "Bandaríkin",
    }
    expected = [
        (day, country, rate, local_names[country])
        for (country, day), values in monthly.items()
        for rate in values
        if day >= START and local_names.get(country) in published_countries
    ]
    check(publish.policy_rates, expected)


def test_policy_rate_changes(check, daily):
    expected = [
        (country, day, previous_day, previous_rate, rate)
        for (previous_country, previous_day, previous_rate), (
            country,
            day,
            rate,
        ) in pairwise(daily)
        if country == previous_country and previous_rate != rate
    ]
    check(rates.policy_rate_changes, expected)


def test_policy_rate_month_end(check, daily, monthly):
    expected = []
    for key, (day, rate) in {
        (country, day.replace(day=1)): (day, rate) for country, day, rate in daily
    }.items():
        published_rate = max(monthly.get(key, []), default=None)
        expected.append(
            (
                *key,
                day,
                rate,
                published_rate,
                None if published_rate is None else rate == published_rate,
            )
        )
    check(rates.policy_rate_month_end, expected)


def test_conflict_published_flag_matches_published_rates(spark, data, check, monthly):
    published_keys = {
        (row.country, row.date) for row in publish.policy_rates(spark, data).collect()
    }
    conflicts = {key: values for key, values in monthly.items() if len(set(values)) > 1}
    expected = [
        (*key, len(values), min(values), max(values), key in published_keys)
        for key, values in conflicts.items()
    ]
    assert {row[-1] for row in expected} == {True, False}
    check(quality.conflicting_policy_rates, expected)


def test_untranslated_countries(check, monthly, local_names):
    dates_by_country = group_by_key(
        key for key, values in monthly.items() for _ in values if key[1] >= START
    )
    expected = [
        (
            country,
            "null_name" if country in local_names else "not_listed",
            len(days),
            min(days),
            max(days),
        )
        for country, days in dates_by_country.items()
        if local_names.get(country) is None
    ]
    check(rates.untranslated_countries, expected)


def test_stream_latest_policy_rate(check, monthly, local_names):
    latest = {
        country: (day, max(values))
        for (country, day), values in sorted(monthly.items())
    }
    check(
        stream_latest_policy_rate,
        [
            (country, *rate, local_names.get(country))
            for country, rate in latest.items()
        ],
    )
