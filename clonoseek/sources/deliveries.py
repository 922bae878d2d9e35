"""Incrementally update stores from a landing table of fetched database files.

A delivery is one fetch of a file: ``delivery_id``, ``source_key``, ``file_name``, ``fetched_at``
and ``payload``, which is null if the fetch failed. Deliveries are ordered by ``fetched_at``,
then ``delivery_id``, regardless of arrival order or how they are batched across runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clonoseek.operators.catalogue import null_invalid_alpha
from clonoseek.operators.harmonise import CATALOGUE_COLUMNS
from clonoseek.operators.ordering import add_row_numbers
from clonoseek.operators.skew import salted_join
from clonoseek.sources.database_files import (
    FILE_KEYS,
    harmonise_files,
    parse_database_files,
)
from clonoseek.sources.parsing import unreadable
from clonoseek.sources.versions import VersionStore
from clonoseek.workspace import materialise, materialise_and_count

_RECENCY_ORDER = "struct(fetched_at, delivery_id)"
_FILE_SCHEMA = "source_key string, file_name string"
_RECEIPT_SCHEMA = f"delivery_id bigint, {_FILE_SCHEMA}, fetched_at timestamp, sha256 string, size_bytes bigint"


def _get_latest_per_file(deliveries_df: DataFrame, *columns: str) -> DataFrame:
    latest = expr(f"max_by(struct({', '.join(columns)}), {_RECENCY_ORDER}) AS latest")
    return deliveries_df.groupBy(*FILE_KEYS).agg(latest).select(*FILE_KEYS, "latest.*")


def get_current_files(deliveries_df: DataFrame) -> DataFrame:
    """Return each file with its latest ``payload``, ignoring failed fetches.

    Only the latest delivery IDs are selected and materialised, which keeps payloads out of the aggregation.
    """
    latest_ids_df = materialise(
        _get_latest_per_file(
            deliveries_df.filter("payload IS NOT NULL"), "delivery_id"
        ).select("delivery_id")
    )
    return deliveries_df.join(latest_ids_df, "delivery_id", "left_semi").drop(
        "delivery_id", "fetched_at"
    )


def receipts(deliveries_df: DataFrame) -> DataFrame:
    """Return delivery metadata, replacing each payload with its hash and size."""
    return deliveries_df.selectExpr(
        "delivery_id",
        *FILE_KEYS,
        "fetched_at",
        "sha2(payload, 256) sha256",
        "bigint(length(payload)) size_bytes",
    )


def get_last_two_releases(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest payload (``is_new``) and the last different one for each file that ever changed."""
    fetched_df = receipts(deliveries_df).filter("sha256 IS NOT NULL")
    latest_df = _get_latest_per_file(
        fetched_df, "delivery_id AS new_id", "sha256 AS new_sha256"
    )
    older_df = salted_join(fetched_df, latest_df, FILE_KEYS).filter(
        "sha256 <> new_sha256"
    )
    release_ids_df = _get_latest_per_file(
        older_df, "new_id", "delivery_id AS old_id"
    ).selectExpr("stack(2, new_id, true, old_id, false) AS (delivery_id, is_new)")
    return deliveries_df.join(release_ids_df, "delivery_id").select(
        *FILE_KEYS, "is_new", "payload"
    )


def build_delivery_log(receipts_df: DataFrame) -> DataFrame:
    """Compute each receipt's ``status`` (failed, new, unchanged or changed) and ``is_current`` flag.

    Each delivery is matched to its predecessor with a self-join on row number, so a file with an
    unbounded delivery history is spread across tasks instead of causing skew.
    """
    fetched_df = add_row_numbers(
        receipts_df.filter("sha256 IS NOT NULL"),
        FILE_KEYS,
        ["fetched_at", "delivery_id"],
        "turn",
    )
    previous_df = fetched_df.selectExpr(
        *FILE_KEYS, "turn + 1 AS turn", "sha256 AS previous"
    )
    status_df = fetched_df.join(previous_df, [*FILE_KEYS, "turn"], "left").selectExpr(
        "*",
        "CASE WHEN turn = 1 THEN 'new' WHEN sha256 = previous THEN 'unchanged' ELSE 'changed' END status",
    )
    current_df = _get_latest_per_file(
        status_df.filter("status <> 'unchanged'"), "delivery_id", "true AS is_current"
    ).drop(*FILE_KEYS)
    failed_df = receipts_df.filter("sha256 IS NULL").selectExpr(
        "*", "'failed' AS status"
    )
    return (
        status_df.join(current_df, "delivery_id", "left")
        .unionByName(failed_df, allowMissingColumns=True)
        .selectExpr(
            "delivery_id",
            *FILE_KEYS,
            "status",
            "sha256",
            "size_bytes",
            "is_current IS NOT NULL AS is_current",
        )
    )


class IncrementalStore:
    """Tables derived from delivered files, recomputed only for files whose content changed.

    Each version contains the full manifest and the rows of the files that changed in that version.
    The manifest records each file's latest delivery and hash, and the version containing its rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.versions = VersionStore(spark, root)

    def manifest(self) -> DataFrame:
        """Return each file's latest receipt and the ``version`` in which its content was stored."""
        return self.versions.read_newest(
            "manifest", f"{_RECEIPT_SCHEMA}, version bigint"
        )

    def _apply(
        self,
        deliveries_df: DataFrame,
        derive_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
        rebuild: bool = False,
    ) -> None:
        """Commit the output of ``derive_tables`` for new and changed files; a no-op if already up to date."""
        next_version = self.versions.next_number()
        receipt_columns = "delivery_id, fetched_at, sha256, size_bytes"
        incoming_df = receipts(deliveries_df).filter("sha256 IS NOT NULL")
        is_unchanged = f"latest.sha256 = stored.sha256 AND NOT ({rebuild} AND latest.delivery_id <=> latest_at_hand)"
        merged_df = (
            self.manifest()
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*FILE_KEYS)
            .agg(
                expr(f"max_by(struct({receipt_columns}), {_RECENCY_ORDER}) AS latest"),
                expr("max_by(struct(delivery_id, sha256, version), version) AS stored"),
                expr(
                    f"max_by(delivery_id, if(version IS NULL, {_RECENCY_ORDER}, NULL)) AS latest_at_hand"
                ),
            )
            .selectExpr(
                *FILE_KEYS,
                "latest.*",
                f"if({is_unchanged}, stored.version, {next_version}L) AS version",
                "NOT latest.delivery_id <=> stored.delivery_id AS is_newer",
            )
        )
        manifest_df, updated_count = materialise_and_count(
            merged_df, f"is_newer OR version = {next_version}"
        )
        if not updated_count:
            return
        changed_ids_df = manifest_df.filter(f"version = {next_version}").select(
            "delivery_id"
        )
        changed_df = deliveries_df.join(
            changed_ids_df, "delivery_id", "left_semi"
        ).drop("delivery_id", "fetched_at")
        tables = {
            name: df.selectExpr("*", f"{next_version}L version")
            for name, df in derive_tables(changed_df).items()
        }
        self.versions.commit(
            next_version, {**tables, "manifest": manifest_df.drop("is_newer")}
        )

    def _current(self, table: str, columns: str) -> DataFrame:
        manifest_df = self.manifest()
        active_versions = [
            row.version for row in manifest_df.select("version").distinct().collect()
        ]
        stored_df = self.versions.read(
            table, f"{_FILE_SCHEMA}, {columns}, version bigint", active_versions
        )
        return stored_df.join(manifest_df, [*FILE_KEYS, "version"], "left_semi").drop(
            "version"
        )


class FileStore(IncrementalStore):
    """Store for the current content of every delivered file and a log of all deliveries."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, f"{root}/files")
        self._receipts = VersionStore(spark, f"{root}/receipts")

    def _received(self) -> DataFrame:
        return self._receipts.read("receipts", _RECEIPT_SCHEMA)

    def refresh(self, deliveries_df: DataFrame) -> None:
        """Upsert new and changed files. Reprocessing a delivery is a no-op."""
        self._apply(
            deliveries_df,
            lambda changed_df: {"content": changed_df.select(*FILE_KEYS, "payload")},
        )
        new_deliveries_df = deliveries_df.join(
            self._received().select("delivery_id"), "delivery_id", "left_anti"
        )
        if not new_deliveries_df.isEmpty():
            self._receipts.commit(
                self._receipts.next_number(), {"receipts": receipts(new_deliveries_df)}
            )

    def files(self) -> DataFrame:
        """Return each file with its current ``payload``."""
        return self._current("content", "payload binary")

    def log(self) -> DataFrame:
        """Return the delivery log across all runs; see :func:`build_delivery_log`."""
        return build_delivery_log(self._received())


class FileCatalogue(IncrementalStore):
    """Store for the catalogue rows of every delivered file, across all sources and formats."""

    def refresh(
        self,
        deliveries_df: DataFrame,
        fallback_beta: str | None = None,
        rebuild: bool = False,
    ) -> None:
        """Harmonise new and changed files, replacing their previous rows.

        ``rebuild`` reprocesses every file whose latest delivery is in ``deliveries_df``.
        """

        def derive_tables(changed_df: DataFrame) -> dict[str, DataFrame]:
            parsed_df = materialise(
                parse_database_files(changed_df, fallback_beta=fallback_beta),
                "source_key",
            )
            return {
                "entries": null_invalid_alpha(harmonise_files(parsed_df)),
                "unreadable": unreadable(parsed_df, FILE_KEYS),
            }

        self._apply(deliveries_df, derive_tables, rebuild)

    def entries(self) -> DataFrame:
        """Return the current catalogue rows, each with its source file."""
        return self._current(
            "entries", ", ".join(f"{name} string" for name in CATALOGUE_COLUMNS)
        )

    def unreadable_files(self) -> DataFrame:
        """Return the files whose current content could not be parsed, each with its ``problem``."""
        return self._current("unreadable", "problem string")
