"""Search T-cell receptor repertoires against receptors of known specificity, on Apache Spark."""

from clonoseek.operators.search import MatchRule, search, sort_hits
from clonoseek.session import build_session
from clonoseek.sources.catalogues import StoredCatalogue, load_catalogue
from clonoseek.sources.csv_files import write_csv
from clonoseek.sources.large_files import read_query_file

__all__ = [
    "MatchRule",
    "StoredCatalogue",
    "build_session",
    "load_catalogue",
    "read_query_file",
    "search",
    "sort_hits",
    "write_csv",
]
