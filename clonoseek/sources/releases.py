"""Resolve the active VDJdb release.

Releases are complete snapshots of the database, so they must never be combined: a later release
removes and corrects entries of an earlier one. The active release is the full release whose file name
sorts last. The slim build omits records and is only a fallback when no full release is readable.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from clonoseek.operators.ordering import max_over_intervals, add_row_numbers
from clonoseek.operators.skew import salted_join
from clonoseek.sources.database_files import (
    IS_FULL_RELEASE,
    harmonise_files,
    parse_database_files,
)
from clonoseek.sources.deliveries import receipts
from clonoseek.workspace import materialise

_LAYOUT = f"if({IS_FULL_RELEASE}, 'full', 'slim')"
_CONTENT_KEYS = ["file_name", "sha256"]


def _warn_unless_full(file_name: str | None, layout: str | None) -> None:
    if layout != "full":
        description = f"the slim build {file_name}" if layout else "no release"
        warnings.warn(
            f"There is no readable full VDJdb release, so {description} is in force.",
            stacklevel=3,
        )


def filter_to_active_release(
    parsed_files: DataFrame, release_name: str | None = None
) -> DataFrame:
    """Drop all VDJdb files except ``release_name`` (default: the active release). Other sources are kept."""
    releases = parsed_files.filter(
        "source_key = 'vdjdb' AND problem IS NULL"
    ).selectExpr("file_name", f"{_LAYOUT} AS layout")
    if release_name is None:
        release_name, layout = releases.orderBy(
            "layout", desc("file_name")
        ).first() or (None, None)
        _warn_unless_full(release_name, layout)
    elif releases.filter(col("file_name") == release_name).isEmpty():
        raise ValueError(f"{release_name} is not a readable VDJdb release.")
    return parsed_files.filter(
        (col("source_key") != "vdjdb") | (col("file_name") == release_name)
    )


class ReleaseHistory:
    """The history of active releases over a series of deliveries. Each distinct file content is parsed once."""

    def __init__(self, deliveries: DataFrame) -> None:
        fetched = deliveries.filter("source_key = 'vdjdb' AND payload IS NOT NULL")
        numbered_receipts = materialise(
            add_row_numbers(
                materialise(receipts(fetched)),
                [],
                ["fetched_at", "delivery_id"],
                "turn",
            )
        )
        aggregates = expr("min(delivery_id) AS content_id"), expr("count(*) AS count")
        contents = materialise(
            numbered_receipts.groupBy(_CONTENT_KEYS).agg(*aggregates)
        )
        deduplicated = fetched.withColumnRenamed("delivery_id", "content_id").join(
            contents, "content_id", "left_semi"
        )
        self._opened = materialise(parse_database_files(deduplicated, ["vdjdb"]))
        layouts = (
            self._opened.filter("problem IS NULL")
            .selectExpr("content_id", f"{_LAYOUT} AS layout")
            .distinct()
        )
        content_layouts = contents.drop("count").join(layouts, "content_id", "left")
        self.periods = materialise(
            self._periods(
                salted_join(
                    numbered_receipts,
                    content_layouts,
                    _CONTENT_KEYS,
                    row_counts=contents,
                )
            )
        )

    @staticmethod
    def _periods(numbered_receipts: DataFrame) -> DataFrame:
        """Return one period per run of consecutive deliveries with the same active content.

        Adjacent rows are compared with self-joins to avoid a single-partition window.
        """
        versions = materialise(
            add_row_numbers(
                materialise(numbered_receipts), ["file_name"], ["turn"], "version"
            )
        )
        next_versions = versions.selectExpr(
            "file_name", "version - 1 AS version", "turn AS stop"
        )
        candidates = versions.filter("layout IS NOT NULL").join(
            next_versions, ["file_name", "version"], "left"
        )
        release_sql = (
            "struct(layout = 'full' AS is_full, file_name, layout, content_id) AS value"
        )
        active_releases = materialise(
            max_over_intervals(
                candidates.selectExpr("turn AS start", "stop", release_sql),
                versions.count(),
            )
        )

        changes = (
            versions.selectExpr("turn AS point", "delivery_id")
            .join(active_releases, "point", "left")
            .join(
                active_releases.selectExpr("point + 1 AS point", "value AS previous"),
                "point",
                "left",
            )
            .filter("NOT value <=> previous")
        )
        starts = add_row_numbers(materialise(changes), [], ["point"], "period")
        ends = starts.selectExpr(
            "period - 1 AS period", "delivery_id AS until_delivery"
        )
        return (
            starts.filter("value IS NOT NULL")
            .join(ends, "period", "left")
            .selectExpr(
                "delivery_id AS from_delivery",
                "until_delivery",
                "value.file_name",
                "value.layout",
                "value.content_id",
            )
        )

    def entries(self) -> DataFrame:
        """Return each period's catalogue rows with its start delivery and end delivery (null if still active)."""
        activated_files = self._opened.join(self.periods, "content_id", "left_semi")
        catalogue_rows = materialise(
            harmonise_files(activated_files, ["vdjdb"], scope=["content_id"])
        )
        return salted_join(
            self.periods, catalogue_rows, ["content_id"], many_to_many=True
        ).drop("content_id")

    def unreadable_files(self) -> DataFrame:
        """Return each distinct unreadable file content with its lowest ``delivery_id`` and its ``problem``."""
        return self._opened.filter("problem IS NOT NULL").selectExpr(
            "content_id AS delivery_id", "file_name", "problem"
        )

    def warn_unless_full(self) -> None:
        """Warn if the slim fallback, or no release at all, is active after the last delivery."""
        current_release = (
            self.periods.filter("until_delivery IS NULL")
            .select("file_name", "layout")
            .first()
        )
        _warn_unless_full(*current_release or (None, None))
