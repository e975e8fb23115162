"""Extract and resolve links in HTML. Real pages are not well-formed XML, so tags are matched by regex, not XPath."""

import zlib
from html.entities import html5
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    crc32,
    decode,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    split_part,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_ATTRIBUTE_VALUE}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF = r"href(?=[\s/>=])"

_COMMENT = r"<!--(?:-?>|.*?(?:-->|\z))"
_SCRIPT_OR_STYLE = (
    rf"<(script|style){_TAG_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_TAG_NAME_END}|\z)"
)
_ANCHOR = rf"<a{_TAG_NAME_END}(?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+({_HREF}{_ATTRIBUTE_VALUE}){_ATTRIBUTES}>"
_OTHER_TAG = rf"<[a-z][^\s/>]*+{_ATTRIBUTES}"

# A single left-to-right pass consumes all markup, so anchor-like text nested inside it is never matched.
_MARKUP = "(?is)" + "|".join([_COMMENT, _SCRIPT_OR_STYLE, _ANCHOR, _OTHER_TAG])
_HREF_GROUP = 2

# A candidate character reference. A name spans all consecutive alphanumerics and is not decoded if followed by `=`.
_CHAR_REFERENCE = r"\A&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]++[;=]?)"
# A few short legacy entities need no semicolon. Other bare ampersands, as in `?a=1&b=2&flag`, are literal text.
_LEGACY_ENTITY_NAMES = "|".join(
    f"(?={initial})(?:{'|'.join(names)})"
    for initial, names in groupby(
        sorted(filter(str.isalnum, html5)), lambda name: name[0]
    )
)
_LEGACY_ENTITY = (
    rf"(?=[a-zA-Z0-9]{{2,6}}+(?![a-zA-Z0-9=]))(?:{_LEGACY_ENTITY_NAMES})(?![a-zA-Z0-9])"
)
_UNCOMMON_CHAR_REFERENCE = rf"&(?!amp;)(?:#[0-9xX]|[a-zA-Z0-9]++;|{_LEGACY_ENTITY})"
_N_ENTITY_BUCKETS = 512
# Numeric references 128 to 159 map to the corresponding Windows-1252 characters.
_C1_CONTROL_CHARS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

_SCHEME = "[a-zA-Z][a-zA-Z0-9+.-]*+:"
_ORIGIN_PATH_QUERY = rf"\A((?:{_SCHEME})?+(?://[^/?#]*+)?+)([^?#]*+)([^#]*+)"


def _build_entity_buckets() -> list[str]:
    """Hash all HTML5 entities by CRC32 into small buckets, each a string of name-value pairs: ` &amp; & &eth; ð`."""
    buckets = [""] * _N_ENTITY_BUCKETS
    for name, characters in html5.items():
        buckets[
            zlib.crc32(f"&{name}".encode()) % _N_ENTITY_BUCKETS
        ] += f" &{name} {characters}"
    return buckets


_ENTITY_BUCKETS = "\0".join(_build_entity_buckets())


def _named_characters(reference: Column) -> Column:
    # Spark constant-folds the split, so it runs once at planning time.
    bucket = get(
        split(lit(_ENTITY_BUCKETS), "\0"),
        (crc32(reference) % _N_ENTITY_BUCKETS).cast("int"),
    )
    return regexp_substr(
        split_part(bucket, concat(lit(" "), reference, lit(" ")), lit(2)), lit("^[^ ]+")
    )


def _decode_numeric_reference(reference: Column) -> Column:
    # Eight significant digits already exceed the Unicode range, so any further digits are ignored.
    digits = regexp_extract(reference, r"#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    code = (
        when(lower(reference).startswith("&#x"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("bigint")
    )
    code_point = when(
        code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF), code
    ).otherwise(0xFFFD)
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    return translate(character, _C1_CONTROL_CHARS, _WINDOWS_1252)


def _decode_leading_reference(part: Column) -> Column:
    reference = regexp_extract(part, _CHAR_REFERENCE, 0)
    decoded = when(
        reference.startswith("&#"), _decode_numeric_reference(reference)
    ).otherwise(_named_characters(reference))
    return concat(
        coalesce(decoded, reference), regexp_replace(part, _CHAR_REFERENCE, "")
    )


def decode_entities(text: Column) -> Column:
    """Decode references such as `&amp;`, `&eth;` and `&#240;` by HTML5 attribute rules: independently and only once."""
    fully_decoded = array_join(
        transform(split(text, "(?=&)"), _decode_leading_reference), ""
    )
    return when(text.rlike(_UNCOMMON_CHAR_REFERENCE), fully_decoded).otherwise(
        replace(text, lit("&amp;"), lit("&"))
    )


def _extract_attribute_value(attribute: Column) -> Column:
    return decode_entities(
        regexp_extract(attribute, r"""(?s)=\s*+(["']?+)(.*)\1\z""", 2)
    )


def anchor_targets(html: Column) -> Column:
    """Extract the first `href` of every anchor outside comments, scripts and styles, as an array in document order."""
    attributes = array_remove(regexp_extract_all(html, lit(_MARKUP), _HREF_GROUP), "")
    return transform(attributes, _extract_attribute_value)


def to_absolute_url(href: Column, page_url: Column) -> Column:
    """Return `href` unchanged if it starts with `http`, otherwise prepend the page's origin with no separator."""
    return when(href.startswith("http"), href).otherwise(
        concat(substring_index(page_url, "/", 3), href)
    )


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _ORIGIN_PATH_QUERY, group) for group in (1, 2, 3)]


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    origin, path, query = _split_url(url)
    # A path ending in a dot segment refers to a directory, so it gets a trailing slash.
    segments = split(
        regexp_replace(substr(path, lit(2)), r"(?<![^/])\.\.?\z", "$0/"), "/"
    )
    has_dots = path.startswith("/") & path.contains("/.")
    return concat(
        origin,
        when(has_dots, aggregate(segments, lit(""), apply_segment)).otherwise(path),
        query,
    )


def resolve_url(href: Column, page_url: Column) -> Column:
    """Resolve a link against the page URL per RFC 3986, stripping surrounding whitespace and the fragment.

    Unlike `to_absolute_url`, this handles relative references: `file`, `./file`, `../file`, `//host/file` and `?query`.
    """
    link = substring_index(btrim(href, lit(" \t\n\f\r")), "#", 1)
    origin, path, query = _split_url(page_url)
    base_prefix = (
        when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), substring_index(origin, "//", 1))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), concat(origin, path))
        .when(link == "", concat(origin, path, query))
        .otherwise(concat(origin, regexp_extract(path, r"(?s)\A(.*)/", 1), lit("/")))
    )
    # Wrap the URL in a single-element array so it is evaluated once rather than at each of its many uses.
    return transform(array(concat(base_prefix, link)), _remove_dot_segments)[0]
