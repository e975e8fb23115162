import html
import csv
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error, transform, when

from monthwise.functions import dates, delimited, labels, links, numbers
from tests.support import slow_documents
from tests.support.build import evaluate_expression, month

MARCH = month("2020-03")

# Each example is a batch of values, because running one Spark job per value would be too slow.
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def locale_number(text):
    return numbers.parse_plain_number(numbers.normalize_number_format(text))


def fields(line):
    return transform(delimited.split_raw_fields(line), delimited.field_text)


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            dates.parse_period_code,
            dict.fromkeys(
                ["2020M03", "2020-03", "2020M3", "2020M03*", "2020\n03"], MARCH
            ),
            ["2020M13", "2020M00", "2020", "36557", "20M03", " 2020M03", "２０２０M03"],
        ),
        (
            lambda code: when(
                dates.is_yyyymm(code),
                dates.month_index_to_date(dates.yyyymm_to_month_index(code)),
            ),
            {"202003": MARCH, "020212": date(202, 12, 1), "999901": date(9999, 1, 1)},
            [
                "202013",
                "202100",
                "2023-4",
                "2O2105",
                "2020031",
                "20203",
                "202003\n",
                "+20203",
            ],
        ),
        (
            dates.parse_year_month,
            dict.fromkeys(["2020-03", "2020-3"], MARCH),
            ["2020-03-15", "2020-Q1", "2020", "2020-13", "2020-0", "2020M03"],
        ),
        (
            dates.parse_day,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02", "2024-02-01 "],
        ),
        (
            lambda name: dates.parse_named_month(lit("2020"), name),
            {"Mars": MARCH, "Janúar": month("2020-01"), "Desember": month("2020-12")},
            ["mars", "Mar", "Janu\N{COMBINING ACUTE ACCENT}ar", "3"],
        ),
        (
            lambda year: dates.parse_named_month(year, lit("Mars")),
            {"2020": MARCH},
            ["20", "2020*", "12020"],
        ),
        (
            locale_number,
            {"1.234,5": 1234.5, "38.5": 385.0, "-0,25": -0.25, "1.2.3.": 123.0},
            ["..", "-", "NA", "1 204", ",5", "5,", "1,2,3", "1e3", "+1", "9" * 400],
        ),
        (
            numbers.parse_plain_number,
            {"12.5": 12.5, "-3": -3.0},
            ["1,5", ".5", "5.", "NaN", "Infinity", "1d", " 1"],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, parse, accepted, rejected
):
    expected = accepted | dict.fromkeys([*rejected, "", None])
    assert (
        dict(zip(expected, evaluate_expression(spark, parse, expected), strict=True))
        == expected
    )


def test_month_index_round_trips(spark):
    months = [date(1, 1, 1), month("2019-12"), month("2020-01"), date(9999, 12, 1)]
    assert (
        evaluate_expression(
            spark,
            lambda day: dates.month_index_to_date(dates.month_index(day)),
            months,
            "date",
        )
        == months
    )


def test_non_finite_values_and_division_by_zero_return_null(spark):
    assert evaluate_expression(
        spark, numbers.finite, [1.5, math.nan, math.inf, -math.inf], "double"
    ) == [1.5, None, None, None]
    assert evaluate_expression(
        spark,
        lambda previous: numbers.relative_change(lit(3), previous),
        [2, 0],
        "double",
    ) == [0.5, None]
    assert evaluate_expression(
        spark, lambda rest: numbers.share_of_total(lit(1), rest), [3, -1], "int"
    ) == [0.25, None]


def test_fields_are_unquoted_and_trimmed(spark):
    expected = {
        'a; b ;" c; d " ': ["a", "b", "c; d"],
        ';"";""""': ["", "", '"'],
        'say ""hi"";"say ""hi"""': ['say ""hi""', 'say "hi"'],
        'a;"never closed;b': ["a", "never closed;b"],
        "tab\t;": ["tab\t", ""],
    }
    assert evaluate_expression(spark, fields, expected) == list(expected.values())


@few_examples
@given(
    st.lists(
        st.lists(st.text('a;" ð', max_size=6), min_size=1, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_quoted_fields_match_csv_module(spark, records):
    lines = [
        ";".join('"{}"'.format(field.replace('"', '""')) for field in record)
        for record in records
    ]
    expected = [
        [field.strip(" ") for field in record]
        for record in csv.reader(lines, delimiter=";")
    ]
    assert evaluate_expression(spark, fields, lines) == expected


def test_long_field_is_not_truncated(spark):
    assert evaluate_expression(spark, fields, ['"' + 'ab;""' * 200_000 + '";1']) == [
        ['ab;"' * 200_000, "1"]
    ]


def test_header_is_first_non_empty_line(spark):
    texts = [
        "a;b\r\n1;2",
        "\N{BYTE ORDER MARK}\r\n\na\rb\n1",
        "\N{BYTE ORDER MARK}",
        " \nx",
    ]
    assert evaluate_expression(spark, delimited.header_line, texts) == [
        "a;b",
        "a\rb",
        "",
        " ",
    ]
    assert evaluate_expression(spark, delimited.header_line_number, texts) == [
        1,
        3,
        1,
        1,
    ]


def test_links_are_extracted_only_from_anchor_hrefs(spark):
    expected = {
        """<A HREF='a'><a\nhref = "b">x<a href=c/d.xlsx target=_blank><a/href=e>""": [
            "a",
            "b",
            "c/d.xlsx",
            "e",
        ],
        '<a title="1 > 0 href=no" href=" a>b " href="second">': [" a>b "],
        '<a data-href="no"><a hreflang=is><abbr href="no"><link href="no"><a name=top>': [],
        '<!-- <a href="no">\n --><script>"<a href=no>"</script ><STYLE><a href=no></style><a href=yes>': [
            "yes"
        ],
        '<script>"<!--"</script><a href=yes><!-- <script> --><a href=too>': [
            "yes",
            "too",
        ],
        """<img alt="<a href='no'>"><p>1 < 2, it's <a href="it's">""": ["it's"],
        '<a href=""><a href><a href="x"><a href="x">': ["", "", "x", "x"],
        '<a href="?a=1&amp;b=&#240;&#xF0;&eth;&apos;&amp;amp;&copy=1">': [
            "?a=1&b=ððð'&amp;&copy=1"
        ],
        '<a href="yes"><!-- never closed <a href="no">': ["yes"],
        '<a href="never closed>': [],
    }
    assert evaluate_expression(spark, links.anchor_targets, expected) == list(
        expected.values()
    )


attributes = st.builds(
    "".join,
    st.tuples(
        st.sampled_from([" ", "\n", " \t"]),
        st.sampled_from(["href", "HREF", "data-href", "hreflang", "title"]),
        st.sampled_from(
            [
                "",
                "=x",
                "=/y?a=b/",
                ' = "a > b"',
                "='\"'",
                '="<a href=z>"',
                '="&amp;"',
                '=""',
                '="-->"',
            ]
        ),
    ),
)
tags = st.builds(
    "<{}{}>".format,
    st.sampled_from(["a", "A", "abbr"]),
    st.lists(attributes, max_size=3).map("".join),
)
markup = tags | st.sampled_from(
    ["</a>", "it's 1 < 2", "<!--<a href=c>-->", "<script>'<a href=s>'</script>"]
)


@few_examples
@given(st.lists(st.lists(markup, max_size=5).map("".join), min_size=20, max_size=20))
def test_links_match_reference_html_parser(spark, pages):
    assert evaluate_expression(spark, links.anchor_targets, pages) == [
        slow_documents.links(page) for page in pages
    ]


def test_character_references_are_decoded_independently(spark):
    texts = [
        *[
            "a&sol;b&period;xlsx",
            "&AMP;&#38 &#x26;&amp",
            "x&amp;y&#1114112;",
            "&&;&#;&#x;&nosuch;&",
            "&#38;amp;",
        ],
        *[
            "&#0;&#xD800;&#128;&#129;&#xFEFF;&#x1F600;",
            "&#00000000000065;&#99999999999999999999;&#XfffffffffF;",
        ],
        *[f"x&{name}/" for name in html.entities.html5],
    ]
    assert evaluate_expression(spark, links.decode_entities, texts) == list(
        map(html.unescape, texts)
    )
    assert evaluate_expression(
        spark, links.decode_entities, ["?a&copy=1&region", None]
    ) == ["?a&copy=1&region", None]


pieces = st.sampled_from(
    [
        *"&&&;=#x/ ",
        "amp",
        "AMP",
        "copy",
        "frac12",
        "notin",
        "NewLine",
        "lt",
        "page",
        "65",
        "é",
    ]
)


@few_examples
@given(st.lists(st.lists(pieces, max_size=6).map("".join), min_size=200, max_size=200))
def test_decoding_is_consistent_with_and_without_entity_lookup(spark, texts):
    with_lookup = evaluate_expression(
        spark, links.decode_entities, [f"&eth;{text}" for text in texts]
    )
    assert [
        f"ð{text}" for text in evaluate_expression(spark, links.decode_entities, texts)
    ] == with_lookup


def test_query_string_ampersands_skip_entity_lookup(spark, monkeypatch):
    monkeypatch.setattr(
        links,
        "_named_characters",
        lambda reference: raise_error(reference).cast("string"),
    )
    hrefs = ["?a=1&b=2&copy=3", "?flag&on&copyright&&", "/R&D/a & b.xlsx#top"]
    assert evaluate_expression(
        spark, links.decode_entities, [f"{href}&amp;lt;" for href in hrefs]
    ) == [f"{href}&lt;" for href in hrefs]


def test_all_links_are_extracted_from_large_page(spark):
    page = (
        f"<script>{'x<' * 300_000}</script><div {'a=b ' * 50_000}>"
        + '<a href="x">' * 20_000
    )
    assert evaluate_expression(spark, links.anchor_targets, [page]) == [["x"] * 20_000]


def test_relative_links_are_prefixed_with_origin_only(spark):
    page_url = lit("https://example.com/a/b")
    resolved = evaluate_expression(
        spark,
        lambda href: links.to_absolute_url(href, page_url),
        ["/d.xlsx", "d.xlsx", "http://e.example/d"],
    )
    assert resolved == [
        "https://example.com/d.xlsx",
        "https://example.comd.xlsx",
        "http://e.example/d",
    ]


def test_segment_labels_propagate_nulls_except_for_age(spark):
    assert evaluate_expression(
        spark, labels.sex_group, ["Karl", "Kona", "karl", "", None]
    ) == ["Karlar", *["Konur"] * 3, None]
    assert evaluate_expression(
        spark, labels.citizenship, ["Ísland", "ÍSLAND", "", None]
    ) == ["islenskt", "erlent", "erlent", None]
    bands = evaluate_expression(
        spark, labels.age_band, [-1, 24, 25, 34, 35, 54, 55, None], "int"
    )
    assert bands == [
        *["Undir 25 ára"] * 2,
        *["25-34 ára"] * 2,
        "35-44 ára",
        "45-54 ára",
        *["55 ára og eldri"] * 2,
    ]


def test_only_two_letter_uppercase_prefix_is_stripped(spark):
    stripped = evaluate_expression(
        spark,
        labels.strip_code_prefix,
        ["IS: Iceland", "IS:Iceland", "is: x", "ISL: x", "A: BB: x"],
    )
    assert stripped == ["Iceland", "Iceland", "is: x", "ISL: x", "A: BB: x"]


def test_hover_text_formatting(spark):
    formatted = evaluate_expression(
        spark,
        labels.format_percent,
        [0.1234, 0.0625, -0.0004, -0.021, 12.5, None],
        "double",
    )
    assert formatted == ["12.3%", "6.2%", "0.0%", "-2.1%", "1250.0%", None]
    assert evaluate_expression(
        spark, lambda part: labels.concat_label_parts(lit("a"), part), ["b", None]
    ) == ["a b", "a NA"]
