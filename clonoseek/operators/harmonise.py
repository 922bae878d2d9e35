"""Map receptor databases with different schemas to the catalogue schema.

Each database is described by a :class:`Source`. Cleaning, validation and deduplication
are shared, so any number of sources go through a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from clonoseek.functions.text import clean_sequence, is_valid, trim_whitespace
from clonoseek.operators.columns import require_columns, with_computed_columns
from clonoseek.operators.ordering import keep_first, union_all
from clonoseek.operators.pairing import pair_by_complex

ANNOTATIONS = ("epitope", "antigen", "pathogen", "hla")
CATALOGUE_COLUMNS = ("cdr3b", "cdr3a", *ANNOTATIONS, "source_db")


@dataclass(frozen=True)
class Source:
    """Mapping from a source database to the catalogue schema. Expressions are SQL over the raw columns.

    Attributes:
        label: The ``source_db`` value to assign, or ``None`` to use the input's own column.
        columns: Required raw columns, in addition to ``row_id``.
        cdr3b, cdr3a, epitope, antigen, pathogen, hla: Expressions for the catalogue values before cleaning.
        evidence: Predicate that selects the trusted raw rows.
        assemble: Transforms the filtered rows of each scope into one row per receptor.
        precedence, tie_break: Deduplication keeps the row with the lowest ``(precedence, row_id, tie_break)``.
        either_chain: By default the beta must be valid, the alpha is not validated, and rows are
            deduplicated on beta and epitope. If true, either chain may be null but neither may be
            invalid, and the alpha is also part of the deduplication key.
    """

    label: str | None
    columns: tuple[str, ...]
    cdr3b: str = "cdr3b"
    cdr3a: str = "cdr3a"
    epitope: str = "epitope"
    antigen: str = "antigen"
    pathogen: str = "pathogen"
    hla: str = "hla"
    evidence: str = "true"
    assemble: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    precedence: str = "0"
    tie_break: str = "0"
    either_chain: bool = False


def export_cdr3_sql(chain_number: int) -> str:
    """Build SQL for an exported chain's curated CDR3, falling back to the calculated one if null or empty."""
    return f"coalesce(nullif(chain_{chain_number}_cdr3_curated, ''), chain_{chain_number}_cdr3_calculated)"


_EXPORT_ANNOTATIONS = {
    "epitope": "epitope_name",
    "antigen": "epitope_source_molecule",
    "pathogen": "epitope_source_organism",
    "hla": "assay_mhc_allele_names",
}
_EXPORT_COLUMNS = (
    *(
        f"chain_{n}_{suffix}"
        for n in (1, 2)
        for suffix in ("type", "cdr3_curated", "cdr3_calculated")
    ),
    *_EXPORT_ANNOTATIONS.values(),
)

IEDB = Source(
    label="IEDB",
    columns=_EXPORT_COLUMNS,
    cdr3b=f"""CASE WHEN chain_2_type = 'beta' THEN {export_cdr3_sql(2)}
                   WHEN chain_1_type = 'beta' THEN {export_cdr3_sql(1)} END""",
    cdr3a=f"""CASE WHEN chain_1_type = 'alpha' THEN {export_cdr3_sql(1)}
                   WHEN chain_2_type = 'alpha' THEN {export_cdr3_sql(2)} END""",
    precedence="if(chain_2_type = 'beta', 0, 1)",
    **_EXPORT_ANNOTATIONS,
)

CEDAR = Source(
    label="CEDAR",
    columns=_EXPORT_COLUMNS,
    assemble=lambda df, _: df.filter("chain_1_type = 'alpha' OR chain_2_type = 'beta'"),
    cdr3b=f"if(chain_2_type = 'beta', {export_cdr3_sql(2)}, NULL)",
    cdr3a=f"if(chain_1_type = 'alpha', {export_cdr3_sql(1)}, NULL)",
    precedence="if(chain_2_type = 'beta', if(chain_1_type = 'alpha', 0, 1), 2)",
    either_chain=True,
    **_EXPORT_ANNOTATIONS,
)


def vdjdb_source(min_score: int = 0, unpaired_ids: Sequence[object] = ()) -> Source:
    """Build the VDJdb source with a minimum confidence score; ``unpaired_ids`` are placeholder complex ids."""
    return Source(
        label="VDJdb",
        columns=(
            "complex_id",
            "gene",
            "cdr3",
            "species",
            "score",
            "epitope",
            "epitope_gene",
            "epitope_species",
            "mhc_a",
        ),
        evidence=f"species = 'HomoSapiens' AND coalesce(score, 0) >= {int(min_score)}",
        assemble=lambda df, scope: pair_by_complex(
            df, scope=scope, unpaired_ids=unpaired_ids
        ),
        cdr3b="beta.cdr3",
        cdr3a="alpha.cdr3",
        antigen="epitope_gene",
        pathogen="epitope_species",
        hla="mhc_a",
        precedence="if(beta IS NULL, 2, if(alpha IS NULL, 1, 0))",
        either_chain=True,
    )


VDJDB = vdjdb_source()

MCPAS = Source(
    label="McPAS",
    columns=(
        "species",
        "cdr3_beta_aa",
        "cdr3_alpha_aa",
        "epitope_peptide",
        "antigen_protein",
        "pathology",
        "mhc",
    ),
    evidence="species = 'Human'",
    cdr3b="cdr3_beta_aa",
    cdr3a="cdr3_alpha_aa",
    epitope="coalesce(epitope_peptide, '')",
    antigen="coalesce(antigen_protein, '')",
    pathogen="coalesce(pathology, '')",
    hla="coalesce(mhc, '')",
)

# Input rows are the binders extracted from a single-cell matrix.
TENX = Source(
    label="10xDcode",
    columns=("reagent_no", "cdr3b", "cdr3a", *ANNOTATIONS),
    cdr3a="nullif(cdr3a, '')",
    tie_break="reagent_no",
    **{name: f"upper({name})" for name in ANNOTATIONS},
)

# The same source as a long-format binder table; annotation case is preserved.
TENX_LONG = Source(
    label=TENX.label,
    columns=("cdr3b", "cdr3a", *ANNOTATIONS),
    assemble=lambda df, _: df.filter("epitope IS NOT NULL"),
)

MIXTCRPRED = Source(
    label="MixTCRpred",
    columns=("species", "cdr3_trb", "cdr3_tra", "epitope", "mhc"),
    evidence="species = 'HomoSapiens'",
    assemble=lambda df, _: df.filter("epitope IS NOT NULL"),
    cdr3b="cdr3_trb",
    cdr3a="cdr3_tra",
    antigen="epitope",
    pathogen="''",
    hla="mhc",
)

# Assays use different scales, so accept any positive response to the native peptide.
BATCAVE = Source(
    label="BATCAVE",
    columns=(
        "mhc_class",
        "tcr_source_organism",
        "peptide",
        "index_peptide",
        "peptide_activity",
        "cdr3b",
        "cdr3a",
        "peptide_type",
        "mhc",
    ),
    evidence="""lower(tcr_source_organism) = 'human' AND peptide = index_peptide
                AND peptide_activity > 0 AND NOT isnan(peptide_activity)""",
    epitope="index_peptide",
    antigen="peptide_type",
    pathogen="peptide_type",
    hla="mhc",
    precedence="if(mhc_class = 'I', 0, 1)",
)

NEOTCR = Source(
    label="NeoTCR",
    columns=("trb_cdr3", "tra_cdr3", "neoepitope", "antigen", "tumor", "hla_allele"),
    cdr3b="trb_cdr3",
    cdr3a="tra_cdr3",
    epitope="coalesce(neoepitope, '')",
    antigen="coalesce(antigen, '')",
    pathogen="coalesce(tumor, '')",
    hla="coalesce(hla_allele, '')",
)

# A user-supplied table that already uses the catalogue's column names.
CUSTOM = Source(label=None, columns=CATALOGUE_COLUMNS)

SOURCES = {
    "iedb": IEDB,
    "vdjdb": VDJDB,
    "mcpas": MCPAS,
    "tenx": TENX,
    "mixtcrpred": MIXTCRPRED,
    "batcave": BATCAVE,
    "neotcr": NEOTCR,
    "cedar": CEDAR,
}
ALL_SOURCES = tuple(SOURCES)


def validate_source_keys(source_keys: Iterable[str]) -> list[str]:
    """Return the deduplicated source keys, raising ``ValueError`` if any is unknown."""
    unique_keys = list(dict.fromkeys(source_keys))
    unknown_keys = [key for key in unique_keys if key not in SOURCES]
    if unknown_keys:
        raise ValueError(
            f"Unknown source keys {unknown_keys}; the known ones are {list(SOURCES)}."
        )
    return unique_keys


def _select_candidate_rows(
    source: Source, raw_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    require_columns(
        raw_df, ["row_id", *source.columns], f"The {source.label or 'custom'} table"
    )
    df = raw_df.filter(source.evidence)
    if source.assemble:
        df = source.assemble(df, scope)
    return df.selectExpr(
        *scope,
        *(
            f"{getattr(source, name)} AS {name}"
            for name in ("cdr3b", "cdr3a", *ANNOTATIONS)
        ),
        f"'{source.label}' AS source_db" if source.label else "source_db",
        f"{source.either_chain} AS _either_chain",
        f"""named_struct('precedence', {source.precedence}, 'row_id', bigint(row_id),
                         'tie_break', {source.tie_break}) AS _order""",
    )


def harmonise(
    inputs: Iterable[tuple[Source, DataFrame]], scope: Sequence[str] = ()
) -> DataFrame:
    """Convert each source's raw DataFrame to catalogue rows, using ``row_id`` as the file order.

    Rows are deduplicated within a source, never across sources. If ``scope`` columns are given, such
    as a file name, each group is processed independently and those columns are kept in the output.
    """
    candidates = union_all(
        [_select_candidate_rows(source, raw_df, scope) for source, raw_df in inputs]
    )
    no_invalid_chain = coalesce(is_valid("cdr3b") & is_valid("cdr3a"), lit(True))
    receptors = (
        with_computed_columns(
            candidates, cdr3b=clean_sequence("cdr3b"), cdr3a=clean_sequence("cdr3a")
        )
        .filter(
            when(col("_either_chain"), no_invalid_chain).otherwise(is_valid("cdr3b"))
        )
        .withColumns(
            {
                "epitope": trim_whitespace("epitope"),
                "_alpha": expr("if(_either_chain, cdr3a, NULL)"),
            }
        )
    )
    return (
        keep_first(
            receptors, ["cdr3b", "epitope", "_alpha", "source_db", *scope], ["_order"]
        )
        .withColumns(
            {name: trim_whitespace(name) for name in ("antigen", "pathogen", "hla")}
        )
        .selectExpr(*scope, *CATALOGUE_COLUMNS)
    )
