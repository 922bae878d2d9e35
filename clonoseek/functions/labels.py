"""Parse gene calls, HLA alleles, packed chains and reagent labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    isnan,
    lit,
    lpad,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    upper,
    when,
    zip_with,
)

from clonoseek.functions.text import clean_sequence

BINDER_SUFFIX = "_binder"

# Reagent labels have the format hla_epitope_antigen_pathogen; negative controls have fewer parts.
REAGENT_PIECES = 4

# Captures the locus and allele group digits at the start of each comma-separated item.
_ALLELE = r"(?U)(?:\A|,)\s*(?:HLA-)?(A|B|C|DRB1)\*?([0-9]{1,2})"


def extract_gene(gene_call: str) -> Column:
    """Extract the gene from a call such as ``TRBV7-2*01``, dropping the allele; null if empty."""
    return nullif(substring_index(clean_sequence(gene_call), "*", 1), lit(""))


def extract_allele_groups(hla: Column | str) -> Column:
    """Extract the distinct, normalised allele groups from a comma-separated list of alleles.

    ``HLA-A*02:01``, ``HLA-A2`` and ``A0201`` all map to ``A*02``. Unrecognised items are ignored.
    """
    text, pattern = upper(hla), lit(_ALLELE)
    loci, digits = (regexp_extract_all(text, pattern, group) for group in (1, 2))
    return array_distinct(
        zip_with(loci, digits, lambda locus, n: concat_ws("*", locus, lpad(n, 2, "0")))
    )


def _chain_pattern(locus: str) -> str:
    return rf"(?:\A|;){locus}:([^;]+)"


def first_packed_chain(packed: Column | str, locus: str) -> Column:
    """Return the first chain for a locus in ``TRA:x;TRA:y;TRB:z`` verbatim, or an empty string."""
    return regexp_extract(coalesce(packed, lit("")), _chain_pattern(locus), 1)


def count_packed_chains(packed: Column | str, locus: str) -> Column:
    """Count the non-empty chains for a locus in ``TRA:x;TRA:y;TRB:z``."""
    return regexp_count(coalesce(packed, lit("")), lit(_chain_pattern(locus)))


def cell_phenotype(cd4: Column, cd8: Column) -> Column:
    """Return ``CD4`` or ``CD8``, whichever count is higher; ``DN`` for a tie or a missing count."""
    return (
        when(isnan(cd4) | isnan(cd8), "DN")
        .when(cd4 > cd8, "CD4")
        .when(cd8 > cd4, "CD8")
        .otherwise("DN")
    )


def is_control(label: Column | str) -> Column:
    """Check whether a reagent label is a negative control, with too few parts to specify a target."""
    return size(split(label, "_")) < REAGENT_PIECES


def parse_reagent_label(label: Column | str) -> dict[str, Column]:
    """Parse a non-control label into ``hla``, ``epitope``, ``antigen`` and ``pathogen``.

    Extra underscores are treated as part of the antigen.
    """
    parts = split(label, "_")
    return {
        "hla": substring_index(label, "_", 1),
        "epitope": get(parts, 1),
        "antigen": array_join(
            F.slice(parts, 3, greatest(size(parts) - 3, lit(0))), "_"
        ),
        "pathogen": substring_index(label, "_", -1),
    }
