"""Detect licences by sentence matching, following German, Manabe and Inoue (2010).

Each normalised sentence is mapped to the identifiers of the known licence sentences it contains.
The document's sequence of identifiers is then matched against ordered rules, so a mere mention of
a licence name, or an out-of-order clause, does not match. Detection runs in a single scan.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from makeready.llm import license_rules as known
from makeready.llm.tables import read_corpus

# Sentence-ending punctuation (except in "v." for "version"), or a line with no letters or digits.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.)\s++|\n[^\p{L}\p{N}\n]*+\n\s*+"
_UNKNOWN = "unknown"


def scan_licenses(
    docs: DataFrame, rules: Sequence[known.LicenseRule] = known.RULES, max_gap: int = 3
) -> DataFrame:
    """Add or replace three columns describing the licences detected in ``text``.

    - ``license_matches``: each ``license`` found, with its zero-based ``first_sentence`` and
      ``last_sentence``.
    - ``licenses``: their distinct SPDX identifiers, sorted. The version is omitted if not stated.
    - ``license_category``: the most restrictive of ``license_rules.CATEGORIES`` among them, or
      ``none``. "All rights reserved" also appears in open licence headers, so it counts only when
      no other licence is found.

    Up to ``max_gap`` unknown sentences, such as list numbers, may separate a rule's sentences.
    Every row is kept and evaluated independently; null or empty text has no licence.
    """
    sequence = when(
        _has_license_keyword(col("text")), _build_identifier_sequence(col("text"))
    ).otherwise("")
    return (
        docs.withColumn("license_matches", _match_rules(sequence, rules, max_gap))
        .withColumn("licenses", array_sort(array_distinct("license_matches.license")))
        .withColumn("license_category", _resolve_category(col("licenses")))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document of the corpus."""
    scanned = scan_licenses(read_corpus(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "license_matches")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _has_license_keyword(text: Column) -> Column:
    return _evaluate_once(
        lower(text),
        lambda lowered: reduce(or_, map(lowered.contains, known.LICENSE_KEYWORDS)),
    )


def _normalise_sentence(sentence: Column) -> Column:
    words = regexp_replace(lower(sentence), r"(?<!\d)\.|\.(?!\d)", " ")
    words = trim(regexp_replace(words, r"[^\p{L}\d.+]+", " "))
    return replace(words, lit("licence"), lit("license"))


def _build_identifier_sequence(text: Column) -> Column:
    """Encode text as, e.g., ``0:unknown 1:mit-grant 2:mit-notice``, with a space after each entry."""

    def encode_sentence(sentence: Column, index: Column) -> Column:
        matched = when(
            _has_license_keyword(sentence),
            _evaluate_once(_normalise_sentence(sentence), _extract_identifiers),
        )
        matched = _evaluate_once(matched, lambda ids: when(size(ids) > 0, ids))
        identifiers = coalesce(matched, array(lit(_UNKNOWN)))
        return transform(
            identifiers,
            lambda identifier: concat(index, lit(":"), identifier, lit(" ")),
        )

    return array_join(
        flatten(transform(split(text, _SENTENCE_END_PATTERN), encode_sentence)), ""
    )


def _extract_identifiers(sentence: Column) -> Column:
    """Return the identifiers of the known sentences within a normalised sentence, in order.

    There may be several, because full stops are often missing.
    """

    def locate_pattern(pattern: str, identifier: Column) -> Column:
        position = regexp_instr(sentence, lit(pattern))
        return struct(position.alias("at"), identifier.alias("id"))

    def locate_grant(name: str, family: known.LicenseFamily) -> Column:
        pattern = rf"\b(?:{family.pattern})"
        identifier = lit(f"grant:{name}")
        if family.has_versions:
            version = regexp_extract(sentence, pattern + known.VERSION_PATTERN, 1)
            version = nullif(regexp_replace(version, r"^\d$", "$0.0"), lit(""))
            identifier = concat_ws("-", identifier, version)
        return locate_pattern(pattern, identifier)

    clauses = array(
        *(locate_pattern(pattern, lit(name)) for name, pattern in known.CLAUSES.items())
    )
    grants = array(
        *(locate_grant(name, family) for name, family in known.LICENSE_FAMILIES.items())
    )
    is_grant = sentence.rlike(known.GRANT_PATTERN) & ~sentence.rlike(
        known.NEGATION_PATTERN
    )
    candidates = concat(clauses, when(is_grant, grants).otherwise(array()))
    return sort_array(F.filter(candidates, lambda entry: entry["at"] > 0))["id"]


def _match_rules(
    sequence: Column, rules: Sequence[known.LicenseRule], max_gap: int
) -> Column:
    gap_pattern = rf"(?:\d+:{_UNKNOWN} ){{0,{max_gap}}}"
    patterns = [
        gap_pattern.join(
            rf"\b\d+:{identifier} " for identifier in rule.sentences.split()
        )
        for rule in rules
    ]

    def parse_match(match: Column) -> Column:
        candidates = (
            when(
                match.rlike(f"^{pattern}$"),
                regexp_replace(match, pattern, rule.license),
            )
            for rule, pattern in zip(rules, patterns)
        )
        return struct(
            coalesce(*candidates).alias("license"),
            regexp_extract(match, r"^(\d+):", 1).cast("int").alias("first_sentence"),
            regexp_extract(match, r"(\d+):\S+ $", 1).cast("int").alias("last_sentence"),
        )

    return transform(
        regexp_extract_all(sequence, lit("|".join(patterns)), 0), parse_match
    )


def _resolve_category(licenses: Column) -> Column:
    families = transform(licenses, lambda name: regexp_replace(name, r"-\d\.\d.*", ""))
    *grant_categories, proprietary = known.CATEGORIES

    def match_category(category: str) -> Column:
        members = [
            name
            for name, license_category in known.CATEGORY_BY_LICENSE.items()
            if license_category == category
        ]
        return when(arrays_overlap(families, lit(members)), category)

    return coalesce(
        *map(match_category, [*reversed(grant_categories), proprietary]), lit("none")
    )
