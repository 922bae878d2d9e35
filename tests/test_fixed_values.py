"""Check the BLOSUM62 matrix and column alias precedence against hard-coded expected values."""

import math

import pytest

from clonoseek.functions.blosum import BLOSUM62, pair_scores
from clonoseek.sources.database_files import harmonise_files, parse_database_files
from clonoseek.sources.uploads import resolve_columns
from tests.helpers import assert_rows

# The diagonal and all positive off-diagonal scores of the published BLOSUM62 matrix.
BLOSUM62_DIAGONAL = "A4 R5 N6 D6 C9 Q5 E5 G6 H8 I4 L4 K5 M5 F6 P7 S4 T5 W11 Y7 V4"
BLOSUM62_POSITIVE_PAIRS = "AS1 RQ1 RK2 ND1 NH1 NS1 DE2 QE2 QK1 EK1 HY2 IL2 IM1 IV3 LM2 LV1 MV1 FW1 FY3 ST1 WY2"


def test_blosum62_is_symmetric_and_matches_published_positive_scores():
    expected = {
        (entry[0], entry[0]): int(entry[1:]) for entry in BLOSUM62_DIAGONAL.split()
    }
    expected |= {
        pair: int(score)
        for a, b, score in BLOSUM62_POSITIVE_PAIRS.split()
        for pair in ((a, b), (b, a))
    }
    assert {pair: score for pair, score in BLOSUM62.items() if score > 0} == expected
    assert len(BLOSUM62) == 400 and all(
        BLOSUM62[b, a] == score for (a, b), score in BLOSUM62.items()
    )


def test_similarity_matches_hand_calculated_value(spark):
    row = (
        spark.sql("SELECT 'CAWDF' a, 'CSNLF' b")
        .select(pair_scores("a", "b")["similarity"])
        .first()
    )
    assert row[0] == pytest.approx(
        (9 + 1 - 4 - 4 + 6) / math.sqrt((9 + 4 + 11 + 6 + 6) * (9 + 4 + 6 + 4 + 6))
    )


@pytest.mark.parametrize(
    ("column", "best_first"),
    [
        (
            "beta_column",
            "cdr3b cdr3_beta cdr3_b junction_aa cdr3 CDR3 sequence TRB_CDR3",
        ),
        ("alpha_column", "cdr3a cdr3_alpha cdr3_a TRA_CDR3 cdr3_TRA junction_aa_alpha"),
        ("name_column", "name id cell_id barcode clone_id sample_id"),
    ],
)
def test_query_column_alias_precedence(spark, column, best_first):
    aliases = best_first.split()
    headers = {
        alias: ",".join(reversed(aliases[rank:])) for rank, alias in enumerate(aliases)
    }
    # The rightmost case variant takes precedence, but exact duplicates count only at their first position.
    headers[aliases[0].capitalize()] = (
        f"{aliases[0].upper()},{aliases[0].capitalize()},{aliases[0].upper()}"
    )
    null_overrides = (
        f"string(NULL) {name}" for name in ("seq_col", "alpha_col", "name_col")
    )
    uploads_df = spark.createDataFrame(
        list(headers.items()), "upload_id string, body string"
    )
    resolved_df = resolve_columns(
        uploads_df.selectExpr(
            "*", "'a.csv' file_name", "'beta' chain_mode", *null_overrides
        )
    )
    assert_rows(resolved_df.select("upload_id", column), zip(headers, headers))


@pytest.mark.parametrize(
    ("column", "best_first"),
    [
        ("cdr3b", "cdr3b cdr3_beta cdr3_b junction_aa cdr3 sequence seq"),
        ("cdr3a", "cdr3a cdr3_alpha cdr3_a junction_aa_alpha TRA_CDR3 cdr3_TRA"),
        ("epitope", "epitope peptide antigen_peptide"),
        ("antigen", "antigen antigen_gene gene antigen_protein"),
        ("pathogen", "pathogen organism species pathogen_species source_organism"),
        ("hla", "HLA mhc allele hla_allele"),
    ],
)
def test_database_column_alias_precedence(spark, column, best_first):
    aliases = best_first.split()
    headers = [["mine", *reversed(aliases[rank:])] for rank in range(len(aliases))]
    csv_texts = [
        ",".join(header) + "\n" + "CAAF," * (len(header) - 1) + "WIN"
        for header in headers
    ]
    files = [
        ("custom", f"{i}.csv", csv_text.encode())
        for i, csv_text in enumerate(csv_texts)
    ]
    files_df = spark.createDataFrame(
        files, "source_key string, file_name string, payload binary"
    )
    actual_df = harmonise_files(
        parse_database_files(files_df, ["custom"], "mine"), ["custom"]
    )
    assert_rows(actual_df.select(column), [("WIN",)] * len(aliases))
