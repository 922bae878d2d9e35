"""Detect each file's licence by TF-IDF cosine similarity to templates, with directory-level inheritance.

A file's own licence notice takes precedence. Otherwise, it inherits from the nearest ancestor directory
that contains a licence file. Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lag,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from clonoseek.functions.literals import constant
from clonoseek.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from clonoseek.llm.texts import carried, with_passthrough_columns
from clonoseek.operators.skew import salted_join
from clonoseek.workspace import materialise

UNRECOGNISED = "NOASSERTION"
# Limits the size of the broadcast inverted index of template terms.
MAX_TEMPLATE_CHARACTERS = 10_000_000

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.lesser)?(\.(txt|md|rst))?$"
)
_SOURCE_SUFFIX = r"(?i)\.(?!(txt|md|rst|lesser)$)[a-z]+$"
_LEGAL_KEYWORD = r"(?i)licen[cs]|right|permission|redistribut|public domain"
_PARAGRAPH_BREAK = r"\n\h*\r?\n"
_TERM = r"\d+(?:\.\d+)?|\p{L}[\p{L}\d]*"


def _explode_terms(text: str) -> Column:
    return explode(regexp_extract_all(lower(text), lit(_TERM), 0)).alias("term")


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``(term, idf, postings)``, where each posting holds a template and the term's L2-normalised weight.

    IDF is computed over the templates' licences rather than the scanned files. Term weights therefore
    reflect how well a term distinguishes licences, and a file's result is independent of other files.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates must not exceed {MAX_TEMPLATE_CHARACTERS} characters."
        )
    records = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    templates_literal = constant(
        records, "array<struct<template: int, license: string, text: string>>"
    )
    templates_df = spark.range(1).select(inline(templates_literal))
    num_licenses = len({name for name, _ in templates})
    idf = 1 + log(
        (1 + num_licenses)
        / (1 + size(collect_set("license").over(Window.partitionBy("term"))))
    )
    l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    return (
        templates_df.select("template", "license", _explode_terms("text"))
        .groupBy("template", "license", "term")
        .count()
        .withColumn("idf", idf)
        .withColumn("weight", expr("(1 + ln(count)) * idf"))
        .withColumn("unit", col("weight") / l2_norm)
        .groupBy("term", "idf")
        .agg(expr("collect_list(struct(template, license, unit)) AS postings"))
    )


def _extract_notices(is_license_file: Column) -> Column:
    """Extract the lines and paragraphs of ``text`` with a legal keyword, plus the full text of a licence file."""
    lines = split("text", r"\R")
    paragraphs = split("text", _PARAGRAPH_BREAK)
    segments = concat(lines, paragraphs, array(when(is_license_file, col("text"))))
    notices = array_distinct(
        F.filter(segments, lambda segment: segment.rlike(_LEGAL_KEYWORD))
    )
    return when(col("text").rlike(_LEGAL_KEYWORD), notices)


def _extract_paragraphs() -> Column:
    """Split ``text`` into paragraphs if it contains a legal keyword; otherwise return null."""
    return when(col("text").rlike(_LEGAL_KEYWORD), split("text", _PARAGRAPH_BREAK))


def _max_template_terms(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> int:
    texts = spark.range(1).select(
        explode(constant([text for _, text in templates], "array<string>")).alias(
            "text"
        )
    )
    return texts.agg(zeroifnull(F.max(regexp_count("text", lit(_TERM))))).first()[0]


def _extract_candidate_notices(files: DataFrame, max_terms: int) -> DataFrame:
    """Return ``(file, notice, text)`` for each notice and each span of consecutive paragraphs with a legal keyword.

    The first and last paragraphs of a licence header can include surrounding text. A span may therefore
    have up to ``max_terms`` terms in each of those paragraphs, and another ``max_terms`` between them.
    """
    segments = files.selectExpr(
        "file",
        "size(notices) AS first_paragraph",
        "posexplode(concat(notices, paragraphs)) AS (place, text)",
    )
    file_window = Window.partitionBy("file")
    is_notice = expr("place < first_paragraph")
    ordered_window = file_window.orderBy("place")
    lookback_window = file_window.orderBy("start").rangeBetween(-max_terms, 0)
    return (
        segments.repartition("file")
        .withColumn("terms", regexp_count("text", lit(_TERM)))
        .filter(col("text").rlike(_TERM))
        .withColumn(
            "piece", when(~is_notice & (col("terms") <= max_terms), col("text"))
        )
        .withColumn("start", F.sum("terms").over(ordered_window) - col("terms"))
        .withColumn("previous", lag("piece").over(ordered_window))
        .withColumn("earlier", collect_list("previous").over(lookback_window))
        .filter(is_notice | expr("piece IS NOT NULL AND size(earlier) > 0"))
        .withColumn(
            "added", expr("explode(sequence(least(size(earlier), 1), size(earlier)))")
        )
        .withColumn(
            "text",
            expr(
                "concat_ws(' ', slice(earlier, size(earlier) - added + 1, added), text)"
            ),
        )
        .filter(col("text").rlike(_LEGAL_KEYWORD))
        .selectExpr("file", "shiftleft(bigint(place), 32) + added AS notice", "text")
    )


def _match_licenses(
    notices: DataFrame, inverted_index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``(file, license, cosine)`` for each file's best notice-template match, joining only on shared terms."""
    term_counts = (
        notices.select("file", "notice", _explode_terms("text"))
        .groupBy("file", "notice", "term")
        .count()
    )
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF. The posting with a
    # null template represents the notice itself, so its dot product is the notice's squared L2 norm.
    self_posting = "array(named_struct('template', int(NULL), 'license', string(NULL), 'unit', weight))"
    dot_products = (
        term_counts.join(broadcast(inverted_index), "term", "left")
        .withColumn("weight", expr("(1 + ln(count)) * coalesce(idf, 1)"))
        .selectExpr(
            "file",
            "notice",
            "weight",
            f"inline(concat({self_posting}, coalesce(postings, array())))",
        )
        .groupBy("file", "notice", "template", "license")
        .agg(expr("sum(weight * unit) AS product"))
    )
    l2_norm = sqrt(
        F.max(expr("if(template IS NULL, product, NULL)")).over(
            Window.partitionBy("file", "notice")
        )
    )
    return (
        dot_products.withColumn("cosine", F.round(col("product") / l2_norm, 6))
        .filter(col("template").isNotNull() & (col("cosine") >= min_cosine))
        .groupBy("file")
        .agg(
            F.min(
                struct(
                    col("license") == ALL_RIGHTS_RESERVED,
                    -col("cosine"),
                    "license",
                    "cosine",
                )
            ).alias("best")
        )
        .select("file", "best.license", "best.cosine")
    )


def _resolve_inherited_licenses(files: DataFrame, directories: DataFrame) -> DataFrame:
    """Return ``(directory, inherited)`` from the nearest ancestor with a licence file, including the directory itself."""
    declared_licenses = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            array_join(array_sort(collect_set("license")), " AND ").alias("license"),
            expr("min(cosine) AS cosine"),
            expr("min(path) AS path"),
        )
    )
    ancestors = directories.selectExpr(
        "directory", "explode(sequence(0, size(directory))) AS depth"
    )
    return (
        salted_join(
            ancestors.selectExpr("*", "slice(directory, 1, depth) AS ancestor"),
            declared_licenses,
            ["ancestor"],
        )
        .groupBy("directory")
        .agg(expr("max_by(struct(license, cosine, path), depth) AS inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Detect the licence of each ``(path, text)`` row by matching against ``(identifier, text)`` templates.

    The full text is searched for notices in lines, paragraphs, and paragraph spans up to the length of
    the longest template. Matches are ranked by similarity with ties broken by identifier, but any
    licence takes precedence over a bare "all rights reserved". Returns ``path``, the ``keep`` columns
    not overwritten by an output column, and:

    - ``license``: the identifier, or null. Multiple licences declared in one directory are inherited
      joined by ``AND``. An unmatched licence file is ``NOASSERTION`` and overrides ancestor licences.
    - ``origin``: ``license_file``, ``notice``, ``inherited`` or ``none``.
    - ``cosine`` and ``license_path``: the similarity score and the path of the matched file.

    Null or empty text has no notice. A row with a null path neither inherits nor propagates a licence.
    Duplicate rows are preserved.
    """
    is_license_file = (
        col("path").rlike(_LICENSE_FILE) & ~col("path").rlike(_SOURCE_SUFFIX)
    ).eqNullSafe(True)
    parsed_files = materialise(
        files.select(
            carried("path", *keep),
            "path",
            regexp_extract_all("path", lit("([^/]+)/")).alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_notices(is_license_file).alias("notices"),
            _extract_paragraphs().alias("paragraphs"),
            monotonically_increasing_id().alias("file"),
        )
    )
    notices = _extract_candidate_notices(
        parsed_files, _max_template_terms(files.sparkSession, templates)
    )
    direct_matches = _match_licenses(
        notices, _build_inverted_index(files.sparkSession, templates), min_cosine
    )
    license_or_unknown = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    classified = parsed_files.drop("notices", "paragraphs").join(
        direct_matches, "file", "left"
    )
    classified = materialise(classified.withColumn("license", license_or_unknown))

    directories = materialise(
        classified.filter("directory IS NOT NULL").groupBy("directory").count()
    )
    resolved = salted_join(
        classified,
        _resolve_inherited_licenses(classified, directories),
        ["directory"],
        "left",
        distinct_by=["file"],
    )
    effective = expr("if(license IS NULL, inherited, struct(license, cosine, path))")
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("license").isNotNull(), "notice")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    output_cols = {
        "license": effective.license,
        "origin": origin,
        "cosine": effective.cosine,
        "license_path": effective.path,
    }
    return with_passthrough_columns(
        resolved, *(column.alias(name) for name, column in output_cols.items())
    )
