"""Naive Python reference implementations of the readers and scores, for results that SQL cannot express."""

import functools
import io
import math
import re
import zipfile
from pathlib import PurePosixPath
from xml.etree import ElementTree

from pandas._libs.parsers import STR_NA_VALUES

from clonoseek.functions.blosum import BLOSUM62
from clonoseek.sources.database_files import CUSTOM_ALIASES
from clonoseek.sources.uploads import ALPHA_ALIASES, BETA_ALIASES, NAME_ALIASES

REQUIRED_CHAINS = {"beta": "b", "alpha": "a", "paired": "ab"}


def clean(sequence):
    return None if sequence is None else sequence.strip().upper()


def is_valid_sequence(sequence, min_length=1):
    return (
        sequence is not None
        and len(sequence) >= min_length
        and set(sequence) <= set("ACDEFGHIKLMNPQRSTVWY")
    )


def blosum_sum(x, y):
    return sum(map(BLOSUM62.__getitem__, zip(x, y)))


@functools.cache
def _self_score(sequence):
    return blosum_sum(sequence, sequence) if is_valid_sequence(sequence) else None


def similarity(x, y):
    if not (_self_score(x) and _self_score(y)) or len(x) != len(y):
        return None
    return blosum_sum(x, y) / math.sqrt(_self_score(x) * _self_score(y))


def edit_distance(x, y):
    distances = {}
    for i in range(len(x) + 1):
        for j in range(len(y) + 1):
            distances[i, j] = (
                i + j
                if not (i and j)
                else min(
                    distances[i - 1, j] + 1,
                    distances[i, j - 1] + 1,
                    distances[i - 1, j - 1] + (x[i - 1] != y[j - 1]),
                )
            )
    return distances[len(x), len(y)]


def split_table(text, separator):
    """Parse delimited text character by character. Return its non-empty records and whether all quotes are closed."""
    records, fields, state = [], None, "start"
    for character in text:
        if state != "quoted" and character in "\r\n":
            fields, state = None, "start"
            continue
        if fields is None:
            records.append(fields := [""])
        if character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif character == separator and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            state = (
                "quoted"
                if state == "quoted" or (state, character) == ("closed", '"')
                else "plain"
            )
    return records, state != "quoted"


def _normalise_records(header, records):
    padded_records = (
        (record + [""] * len(header))[: len(header)] for record in records
    )
    return header, [
        [None if value in STR_NA_VALUES else value for value in record]
        for record in padded_records
    ]


def parse_table(text, separator):
    """Return ``(header, records)``, or None if the text cannot be parsed."""
    records, quotes_closed = split_table(text or "", separator)
    if (
        quotes_closed
        and records
        and all(len(record) <= len(records[0]) for record in records)
    ):
        return _normalise_records(records[0], records[1:])
    return None


def parse_payload(payload, separator, encoding="utf-8-sig"):
    try:
        return parse_table(payload.decode(encoding), separator)
    except UnicodeDecodeError:
        return None


def parse_workbook(payload, sheet_name):
    if not zipfile.is_zipfile(io.BytesIO(payload)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(payload))
    xml = {
        name: ElementTree.fromstring(archive.read(name))
        for name in archive.namelist()
        if name.startswith("xl/")
    }
    sheets = [
        node
        for node in xml["xl/workbook.xml"].findall(".//{*}sheet")
        if sheet_name in (None, node.get("name"))
    ]
    if not sheets:
        return None
    relationship_id = next(
        value for key, value in sheets[0].items() if key.endswith("}id")
    )
    sheet_path = (
        xml["xl/_rels/workbook.xml.rels"]
        .find(f"*[@Id='{relationship_id}']")
        .get("Target")
    )
    strings = ["".join(item.itertext()) for item in xml.get("xl/sharedStrings.xml", [])]
    cells = {}
    for cell in xml[f"xl/{sheet_path}"].findall(".//{*}c"):
        text = "".join(cell.itertext())
        cells[int(cell.get("r")[1:]), ord(cell.get("r")[0]) - 64] = (
            strings[int(text)] if cell.get("t") == "s" else text
        )
    width = max(column for row, column in cells if row == 1)
    height = max(row for (row, _), text in cells.items() if text)
    grid = [
        [cells.get((row, column), "") for column in range(1, width + 1)]
        for row in range(1, height + 1)
    ]
    return _normalise_records(grid[0], grid[1:])


def find_column(header, aliases):
    for alias in aliases:
        matches = [
            name for name in dict.fromkeys(header) if name.lower() == alias.lower()
        ]
        if matches:
            return alias if alias in matches else matches[-1]
    return None


def detect_upload_format(upload):
    body = upload["body"] or ""
    if upload["file_name"] is None:
        return "fasta" if ">" in body else "list", None
    suffix = PurePosixPath(upload["file_name"]).suffix.lower()
    if suffix in (".tsv", ".csv", ".txt"):
        if {"junction_aa", "v_call", "productive"} <= set(
            re.split("[\r\n]", body)[0].split("\t")
        ):
            return "airr", "tab"
        return "tabular", "comma" if suffix == ".csv" else "tab"
    return (
        ("fasta", None)
        if suffix in (".fasta", ".fa", ".faa", ".fas") or body[:1] == ">"
        else ("tabular", "comma")
    )


def non_empty_lines(text):
    return [line.strip() for line in re.split("[\r\n]", text or "") if line.strip()]


def parse_fasta(text):
    """Parse FASTA text into ``{name: (sequence, first record number)}``."""
    lines = non_empty_lines(text)
    header_indices = [i for i, line in enumerate(lines) if line[0] == ">"]
    records = {}
    for record_number, (start, end) in enumerate(
        zip(header_indices, [*header_indices[1:], len(lines)]), 1
    ):
        name = [*lines[start][1:].split(), f"seq_{record_number}"][0]
        records[name] = (
            "".join(lines[start + 1 : end]).upper(),
            records.get(name, (None, record_number))[1],
        )
    return records


def _separator(upload):
    return {"tab": "\t", "comma": ","}[detect_upload_format(upload)[1]]


def resolve_upload_columns(upload):
    """Return a tabular upload's beta, alpha and name columns, and whether all required columns are present."""
    first_line = re.search("[^\r\n]+|$", upload["body"] or "")[0]
    header = sum(split_table(first_line, _separator(upload))[0], [])

    def resolve(override, aliases):
        return (
            find_column(header, aliases)
            if override is None
            else override if override in header else None
        )

    alpha_col = upload["alpha_col"]
    if alpha_col is None and upload["chain_mode"] == "alpha":
        alpha_col = upload["seq_col"]
    chain_cols = {
        "b": resolve(upload["seq_col"], BETA_ALIASES),
        "a": resolve(alpha_col, ALPHA_ALIASES),
        "?": None,
    }
    name_col = resolve(upload["name_col"], NAME_ALIASES)
    has_chains = all(
        chain_cols[chain] is not None
        for chain in REQUIRED_CHAINS.get(upload["chain_mode"], "?")
    )
    return (
        chain_cols["b"],
        chain_cols["a"],
        name_col,
        has_chains and (upload["name_col"] is None or name_col is not None),
    )


def as_dicts(table):
    header, records = table or ([], [])
    return [dict(reversed(list(zip(header, record)))) for record in records]


def table_queries(upload):
    """Parse a tabular upload into ``{name: (alpha, beta, first record number)}``."""
    beta_col, alpha_col, name_col, is_valid = resolve_upload_columns(upload)
    queries = {}
    for number, record in enumerate(
        as_dicts(parse_table(upload["body"], _separator(upload))) if is_valid else [], 1
    ):
        chains = {
            chain: clean(record[{"a": alpha_col, "b": beta_col}[chain]])
            for chain in REQUIRED_CHAINS[upload["chain_mode"]]
        }
        if not {None, "", "NAN"} & set(chains.values()):
            name = record.get(name_col) or f"seq_{number}"
            queries[name] = (
                chains.get("a"),
                chains.get("b"),
                queries.get(name, [number])[-1],
            )
    return queries


def airr_queries(upload):
    """Parse an AIRR upload into ``{cell: (alpha, beta)}``."""
    cells = {}
    required = REQUIRED_CHAINS.get(upload["chain_mode"], "")
    for record in as_dicts(parse_table(upload["body"], "\t")):
        chain = {"TRA": "a", "TRB": "b"}.get((record["v_call"] or "")[:3], "?")
        junction = clean(record["junction_aa"])
        if (
            record.get("cell_id")
            and record["productive"] in ("T", "t")
            and is_valid_sequence(junction)
            and chain in required
        ):
            cells.setdefault(record["cell_id"], {}).setdefault(chain, junction)
    return {
        cell: (chains.get("a"), chains.get("b"))
        for cell, chains in cells.items()
        if len(chains) == len(required)
    }


def is_fasta_pair(upload):
    return upload["chain_mode"] == "paired" and upload["alpha_body"] is not None


def parse_upload_queries(upload):
    """Parse an upload in any format into ``{name: (alpha, beta)}``."""
    file_format = detect_upload_format(upload)[0]
    mode = upload["chain_mode"]
    betas, alphas = parse_fasta(upload["body"]), parse_fasta(upload["alpha_body"])
    if is_fasta_pair(upload):
        return {
            name: (alphas[name][0], betas[name][0]) for name in betas.keys() & alphas
        }
    if file_format == "airr":
        return airr_queries(upload)
    if file_format == "tabular":
        return {name: query[:2] for name, query in table_queries(upload).items()}
    if mode not in ("alpha", "beta"):
        return {}
    if file_format == "list":
        betas = {
            f"seq_{number}": [line.upper()]
            for number, line in enumerate(non_empty_lines(upload["body"]), 1)
        }
    return {
        name: (record[0], None) if mode == "alpha" else (None, record[0])
        for name, record in betas.items()
    }


def upload_status(upload):
    file_format, delimiter = detect_upload_format(upload)
    table = parse_table(upload["body"], _separator(upload)) if delimiter else None
    status_checks = {
        "ok": lambda: parse_upload_queries(upload),
        "bad_mode": lambda: upload["chain_mode"] not in REQUIRED_CHAINS,
        "no_common_names": lambda: is_fasta_pair(upload),
        "needs_alpha_file": lambda: upload["chain_mode"] == "paired" and not delimiter,
        "unreadable": lambda: delimiter and not table,
        "missing_column": lambda: table
        and (
            "cell_id" not in table[0]
            if file_format == "airr"
            else not resolve_upload_columns(upload)[3]
        ),
    }
    return next(
        (status for status, check in status_checks.items() if check()), "no_sequences"
    )


def build_file_histories(deliveries):
    """Return ``{(source_key, file_name): [payload, ...]}``, oldest first, excluding failed fetches."""
    histories = {}
    for row in sorted(
        deliveries, key=lambda row: (row["fetched_at"], row["delivery_id"])
    ):
        if row["payload"] is not None:
            histories.setdefault((row["source_key"], row["file_name"]), []).append(
                row["payload"]
            )
    return histories


def parse_file(source_key, file_name, payload):
    if file_name.lower().endswith(".xlsx"):
        return parse_workbook(
            payload, {"cedar": "Sheet1", "neotcr": "All"}.get(source_key)
        )
    separator = {".csv": ",", ".tsv": "\t", ".txt": "\t"}.get(file_name[-4:].lower())
    return separator and parse_payload(
        payload, separator, "latin-1" if source_key == "mcpas" else "utf-8-sig"
    )


def parse_custom_entries(file_name, payload):
    """Parse a user's database file into ``{(beta, epitope): catalogue row}``."""
    table = parse_file("custom", file_name, payload)
    columns = {
        field: find_column(table[0] if table else [], aliases)
        for field, aliases in CUSTOM_ALIASES.items()
    }
    entries = {}
    for record in as_dicts(table):
        beta = clean(record.get(columns["cdr3b"] or "beta_aa"))
        alpha = clean(record.get(columns["cdr3a"]))
        annotations = [
            record.get(columns[field], "")
            for field in ("epitope", "antigen", "pathogen", "hla")
        ]
        annotations = [value and value.strip() for value in annotations]
        if is_valid_sequence(beta):
            entries.setdefault(
                (beta, annotations[0]),
                (beta, alpha, *annotations, PurePosixPath(file_name).stem),
            )
    return entries


def number(text):
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def unpivot_donor_binders(table):
    """Unpivot a wide cell matrix into one row per cell and bound target, in file order."""
    for cell in as_dicts(table):
        chains = (cell.get("cell_clono_cdr3_aa") or "").split(";")
        beta, alpha = (
            next((x[4:] for x in chains if x[:4] == prefix and x[4:]), "")
            for prefix in ("TRB:", "TRA:")
        )
        cd4 = number(cell.get("CD4", 0))
        cd8 = number(cell.get("CD8a", 0))
        phenotype = (
            "DN" if None in (cd4, cd8) or cd4 == cd8 else "CD4" if cd4 > cd8 else "CD8"
        )
        for column in table[0]:
            parts = column.split("_")
            is_binder = (cell[column] or "").lower() == "true" or number(cell[column])
            if beta and len(parts) > 4 and parts[-1] == "binder" and is_binder:
                target = parts[1], parts[0], "_".join(parts[2:-2]), parts[-2]
                count = number(cell.get(column[:-7], 0))
                yield cell.get("barcode"), cell.get(
                    "donor"
                ), beta, alpha, *target, count, phenotype
