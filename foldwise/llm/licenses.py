"""Detect licences by the digest of their canonical form.

Much like the SPDX matching guidelines, the canonical form ignores case, punctuation, whitespace, list numbering,
copyright lines and spelling variants. The digest of each full text is joined against the known licence digests. So is
the digest of each paragraph and line, because notices are usually embedded in a longer document. A multi-paragraph
licence matches when all its paragraphs appear consecutively. Rewrapping a long licence can move a number or a sample
copyright to the start of a line, so each full text also gets a flat digest that ignores line breaks. Matching is exact:
a text with one changed word is treated as a different licence.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    broadcast,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from foldwise.llm.documents import document_key, let, text_or_empty
from foldwise.llm.license_catalogue import FLAT_DIGESTS, known_licenses
from foldwise.runtime import create_small_dataframe

# (variant, standard) spelling pairs, as they appear after spaces and hyphens are removed.
EQUIVALENT_SPELLINGS = (
    ("acknowledgement", "acknowledgment"),
    ("centre", "center"),
    ("copyrightowner", "copyrightholder"),
    ("favour", "favor"),
    ("https", "http"),
    ("isation", "ization"),
    ("ise", "ize"),
    ("judgement", "judgment"),
    ("licenc", "licens"),
    ("programme", "program"),
    ("whilst", "while"),
    ("wilful", "willful"),
)
_NOTICE_OPENING = (
    "^(this(work|file|software|project|program|library|code|content|document)is)?"
    "(licensed|released|distributed|published|available)under(thetermsof)?(the)?"
)
# Clauses in the BSD licences that contain the copyright holder's name.
_HOLDER_NAMES = (
    "(neitherthename)s?of.{1,160}?(northenamesof)",
    "(thissoftwareisprovidedby).{1,160}?(asisandanyexpress)",
    "(disclaimedinnoeventshall).{1,160}?(beliableforanydirect)",
)
# Optional sections that vary between copies of a long licence: a leading copyright notice, the publisher's address in
# the GNU licences, and the "how to apply" appendix.
_FLAT_STRIP_PATTERNS = (
    "^(copyright|c?[0-9]{4}).{0,200}?"
    "(?=redistributionanduse|permission(isherebygranted|touse)|apachelicen|gnu[a-z]{0,7}generalpublic|mozillapublic)",
    "copyrightc?[0-9]+freesoftwarefoundation.{0,120}?(?=everyoneispermitted)",
    "endoftermsandconditions((appendix)?howtoapply.{0,2800}?"
    "(limitationsunderthelicense|insteadofthislicense|whynotlgplhtml|thatsallthereistoit))?$",
)
# A copyright line, optionally followed by "all rights reserved". Licence clauses about the "copyright notice" can also
# start a line, but do not match because they have no year or copyright symbol.
_COPYRIGHT_LINE = (
    r"\n[^\p{L}\p{N}\n©(]*+(copyright[ \t:]*+(©|\(c\)|\d{4}|[<\[{](year|yyyy))|©|\(c\)[ \t]*+\d{4})[^\n]*+"
    r"(\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+)?"
)
_LIST_NUMBER = r"\n[^\p{L}\p{N}\n]*+(\d{1,2}|[a-h])[.)][ \t]"
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]"
_PARAGRAPH_BREAK = r"\n\n+"
_SINGLE_BREAK = r"\n(?<!\n\n)(?!\n)"


def _canonical_lines(text: Column) -> Column:
    """Normalise text to lowercase letters and digits, preserving line breaks and prepending a newline."""
    lines = concat(lit("\n"), lower(text))
    lines = regexp_replace(
        regexp_replace(lines, _COPYRIGHT_LINE, "\n"), _LIST_NUMBER, "\n"
    )
    # Most removed characters are spaces, which a literal replace strips much faster than the regex.
    without_spaces = replace(replace(lines, lit("&"), lit("and")), lit(" "), lit(""))
    return regexp_replace(without_spaces, _NON_ALPHANUMERIC, "")


def _digest(canonical_lines: Column) -> Column:
    normalized = replace(canonical_lines, lit("\n"), lit(""))
    for variant, standard in EQUIVALENT_SPELLINGS:
        normalized = replace(normalized, lit(variant), lit(standard))
    for pattern in _HOLDER_NAMES:
        normalized = regexp_replace(normalized, pattern, "$1$2")
    return sha2(regexp_replace(normalized, _NOTICE_OPENING, "licensedunder"), 256)


def _flatten_text(text: Column) -> Column:
    normalized = regexp_replace(
        replace(lower(text), lit("&"), lit("and")), r"[^a-z\p{L}\p{N}]+", ""
    )
    return reduce(
        lambda acc, pattern: regexp_replace(acc, pattern, ""),
        _FLAT_STRIP_PATTERNS,
        normalized,
    )


def flat_digest(text: Column) -> Column:
    """Return the SHA-256 of the flattened text, used to catalogue a long licence without storing its text."""
    return _digest(_flatten_text(text))


def canonical_digest(text: Column) -> Column:
    """Return the hex-encoded SHA-256 of a text's canonical form."""
    return _digest(_canonical_lines(text))


def _split_match_units(canonical_lines: Column) -> Column:
    """Return the full text, its paragraphs, an empty separator and its lines, omitting redundant split levels."""

    def build_units(full_text: Column) -> Column:
        paragraphs = split(full_text, _PARAGRAPH_BREAK)
        lines = split(full_text, "\n+")
        line_units = when(full_text.rlike(_SINGLE_BREAK), lines).otherwise(array())
        return concat(
            array(full_text),
            array_remove(paragraphs, full_text),
            array(lit("")),
            line_units,
        )

    return let(btrim(canonical_lines, lit("\n")), build_units)


def _known_digests(
    spark: SparkSession,
    catalogue: Iterable[tuple[str, str]],
    flat_digests: Iterable[tuple[str, str]],
) -> DataFrame:
    """Build the digest lookup table: one row per ``part`` of each ``layout`` (full text, flat text or paragraphs)."""
    texts = create_small_dataframe(spark, catalogue, "license string, text string")
    full_text = btrim(_canonical_lines(col("text")), lit("\n"))
    layout_units = (
        array(full_text),
        array(_flatten_text(col("text"))),
        split(full_text, _PARAGRAPH_BREAK),
    )
    layouts = array_distinct(
        array(*(transform(units, _digest) for units in layout_units))
    )
    precomputed = create_small_dataframe(
        spark, flat_digests, "license string, digest string"
    ).select("license", array("digest"))
    all_layouts = (
        texts.filter(full_text != "")
        .select("license", explode(layouts).alias("digests"))
        .union(precomputed)
    )
    return all_layouts.select(
        "license",
        xxhash64("digests").alias("layout"),
        size("digests").alias("n_parts"),
        posexplode("digests").alias("part", "digest"),
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: Iterable[tuple[str, str]] | None = None,
    flat_digests: Iterable[tuple[str, str]] = FLAT_DIGESTS,
) -> DataFrame:
    """Return ``doc_id``, the canonical ``digest``, ``entire_license`` and ``licenses`` for each document.

    ``entire_license`` is the licence matching the full text, if any; ties go to the smallest identifier. ``licenses``
    is the sorted list of full-text matches or, if there are none, of licences matching consecutive paragraphs or lines.
    ``catalogue`` overrides the built-in (identifier, text) pairs, and ``flat_digests`` the built-in (identifier,
    ``flat_digest``) pairs; both are held in memory and broadcast. Null and empty texts match no licence, and texts are
    never truncated. Rows with the same id and text produce one result.
    """
    lookup = _known_digests(
        docs.sparkSession,
        known_licenses() if catalogue is None else catalogue,
        flat_digests,
    )
    all_units = array_prepend(
        _split_match_units(_canonical_lines(text_or_empty())),
        _flatten_text(text_or_empty()),
    )
    keyed = docs.select(document_key().alias("document"), "text")
    units = keyed.select(
        "document", posexplode_outer(all_units).alias("unit", "wording")
    )
    digests = units.select("document", "unit", _digest(col("wording")).alias("digest"))
    matches = digests.join(broadcast(lookup), "digest", "left").filter(
        "unit = 1 OR license IS NOT NULL"
    )
    # All parts of one licence occurrence share the same start index (unit - part).
    start = (col("unit") - col("part")).alias("start")
    occurrences = matches.groupBy(
        "document", "license", "layout", "n_parts", start
    ).agg(
        expr("min(digest) FILTER (WHERE unit = 1) AS digest"),
        size(collect_set("part")).alias("n_found"),
    )
    results = occurrences.groupBy("document").agg(
        F.min("digest").alias("digest"),
        expr(
            "collect_set(license) FILTER (WHERE n_parts = 1 AND start <= 1) AS entire"
        ),
        expr("collect_set(license) FILTER (WHERE n_found = n_parts) AS anywhere"),
    )
    licenses_expr = "sort_array(if(size(entire) > 0, entire, anywhere)) AS licenses"
    return results.selectExpr(
        "document.doc_id",
        "digest",
        "array_min(entire) AS entire_license",
        licenses_expr,
    )
