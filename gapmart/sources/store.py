"""Versioned table storage for a job's output directory."""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.types import StructType

from gapmart.errors import MissingInputError, RejectedRowsError, StaleKeysError
from gapmart.operators.staging import new_staging_path, observe
from gapmart.sources import csv_tables
from gapmart.sources.filesystem import StoragePath

log = logging.getLogger(__name__)

COMMIT_FILE = "_table.json"
_VERSION_PATTERN = re.compile(r"v([0-9]+)")


class TableVersion(NamedTuple):
    """A table version with its commit metadata (`receipt`) and its data as read back (`rows`)."""

    name: str
    number: int
    receipt: dict
    rows: DataFrame


class TableStore:
    """A store of named, versioned tables, each of which is overwritten atomically.

    Each write goes to a new Parquet directory, `<root>/<table>/v<n>`, and ends by creating a commit
    file there. Readers see the latest committed version, so a job can read the table it is
    overwriting and an interrupted job never corrupts the last good version. Data from earlier runs
    is never deleted; `superseded` lists what can be cleaned up. Supports one writer per table.

    The commit metadata records the dimension versions that a table's foreign keys reference. A
    dimension's surrogate keys cannot be reassigned while a stored table still references it.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        """If `root` is omitted, use a new directory under the session's shared staging directory.

        With the `csv` format, each table is also exported to the fixed path `<root>/<table>/csv`.
        """
        if file_format not in ("parquet", "csv"):
            raise ValueError(
                f"tables are written as parquet or csv, not as {file_format}"
            )
        self.spark = spark
        self.root = str(root or new_staging_path(spark, "output")).rstrip("/")
        self.file_format = file_format
        self._own_versions: dict[str, list[int]] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        foreign_keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, log its row count, and return it as read back from storage.

        Rows with a null in any of `foreign_keys` are kept, and their count is logged as a warning.
        """
        draft = self.draft(name, df, foreign_keys, partition_by=partition_by)
        self.export(draft)
        self.publish(draft)
        return draft.rows

    def draft(
        self,
        name: str,
        df: DataFrame,
        foreign_keys: Sequence[str] = (),
        dimensions: Mapping[str, int] | None = None,
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write a draft (uncommitted version), recording the dimension versions it references."""
        version = max(self._versions(name), default=0) + 1
        null_key_counts = {key: count_if(isnull(key)) for key in foreign_keys}
        observed_df, observation = observe(df, _rows=count("*"), **null_key_counts)
        observed_df.write.parquet(
            self._folder(name, version), partitionBy=list(partition_by)
        )
        self._own_versions.setdefault(name, []).append(version)

        counts = observation.get
        metadata = {
            "rows": counts.pop("_rows"),
            "unmapped": counts,
            "dimensions": dict(dimensions or {}),
            "schema": df.schema.jsonValue(),
        }
        return self._load(name, version, metadata)

    def export(self, draft: TableVersion, exclude_columns: Sequence[str] = ()) -> None:
        """Export a draft as CSV if the store's format is `csv` or the table was exported before."""
        if (
            self.file_format == "csv"
            or self._at(self.export_location(draft.name)).exists()
        ):
            csv_dir = f"{self._folder(draft.name, draft.number)}.csv"
            draft.rows.drop(*exclude_columns).write.options(
                **csv_tables.WRITE_OPTIONS
            ).csv(csv_dir)

    def publish(self, *drafts: TableVersion) -> None:
        """Commit the drafts, or none of them if another table would be left with stale keys."""
        draft_names = {draft.name for draft in drafts}
        for draft in (draft for draft in drafts if self.has(draft.name)):
            dependents = sorted(self.pointing_to(draft.name) - draft_names)
            if (
                dependents
                and not _find_changed_keys(self.read(draft.name), draft.rows).isEmpty()
            ):
                raise StaleKeysError(
                    f"renumbering {draft.name} would corrupt {', '.join(dependents)} in {self.root}; "
                    "rebuild them together, or extend the stored keys"
                )
        for name, version, metadata, _ in drafts:
            version_dir = self._folder(name, version)
            export_dir = self.export_location(name)
            if self._at(f"{version_dir}.csv").exists():
                if self._at(export_dir).exists():
                    self._at(export_dir).move_to(f"{version_dir}.replaced.csv")
                self._at(f"{version_dir}.csv").move_to(export_dir)
            self._at(f"{version_dir}/{COMMIT_FILE}").create_text(json.dumps(metadata))
            log.info("%s: %d rows written to %s", name, metadata["rows"], version_dir)
            for key, null_count in metadata["unmapped"].items():
                if null_count:
                    log.warning(
                        "%s: %d rows have an unmapped %s", name, null_count, key
                    )

    def quarantine(self, name: str, rejected: DataFrame, strict: bool = False) -> None:
        """Write rejected rows to `quarantine_<name>`. If `strict`, raise when there are any."""
        table = f"quarantine_{name}"
        self.write(table, rejected)
        if rejected_count := self.receipt(table)["rows"]:
            message = f"{rejected_count} rows of {name} cannot be used; see {self.location(table)}"
            if strict:
                raise RejectedRowsError(message)
            log.warning(message)

    def has(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def tables(self) -> list[str]:
        return sorted(filter(self.has, self._at(self.root).children()))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of the table, with the schema it was written with."""
        return self.version(name).rows

    def read_export(self, name: str) -> DataFrame:
        """Read the table's CSV export, which must contain all of its columns."""
        return csv_tables.read_csv(
            self.spark, self.export_location(name), self.read(name).schema
        )

    def version(self, name: str, version: int | None = None) -> TableVersion:
        """Load a committed version of the table, defaulting to the current one."""
        version = version or self._required(name)
        return self._load(name, version, self._receipt_in(self._folder(name, version)))

    def location(self, name: str) -> str:
        """Return the Parquet directory of the table's current version."""
        return self._folder(name, self._required(name))

    def export_location(self, name: str) -> str:
        """Return the fixed directory that holds only the table's latest CSV export."""
        return f"{self.root}/{name}/csv"

    def receipt(self, name: str) -> dict:
        """Return the commit metadata: `rows`, `unmapped` key counts, `dimensions` and `schema`."""
        return self._receipt_in(self.location(name))

    def pointing_to(self, dimension: str) -> set[str]:
        """Return the names of the tables with foreign keys to this dimension."""
        return {
            name
            for name in self.tables()
            if dimension in self.receipt(name)["dimensions"]
        }

    def stale_keys(self, name: str) -> dict[str, DataFrame]:
        """Return the keys removed or reassigned since the table was built, per dimension.

        The result is empty unless a job stopped between publishing a dimension and its fact tables.
        """
        changed_keys = {
            dimension: _find_changed_keys(
                self.version(dimension, version).rows, self.read(dimension)
            )
            for dimension, version in self.receipt(name)["dimensions"].items()
            if version != self._current(dimension)
        }
        return {
            dimension: keys
            for dimension, keys in changed_keys.items()
            if not keys.isEmpty()
        }

    def superseded(self, name: str) -> list[str]:
        """List the directories of old, unreferenced versions and of replaced CSV exports."""
        current_version = self._current(name) or 0
        referenced_versions = {
            self.receipt(table)["dimensions"].get(name) for table in self.tables()
        }
        old_versions = [
            v
            for v in self._versions(name)
            if v < current_version and v not in referenced_versions
        ]
        entries = sorted(self._at(f"{self.root}/{name}").children())
        old_exports = [
            f"{self.root}/{name}/{e}" for e in entries if e.endswith(".replaced.csv")
        ]
        return [self._folder(name, version) for version in old_versions] + old_exports

    def retire_own(self, name: str) -> None:
        """Delete the superseded versions written by this instance, e.g. during a streaming run."""
        superseded_dirs = self.superseded(name)
        for version in self._own_versions.get(name, []):
            if (version_dir := self._folder(name, version)) in superseded_dirs:
                self._at(version_dir).remove_own()

    def _at(self, path: str) -> StoragePath:
        return StoragePath(self.spark, path)

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def _versions(self, name: str) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch, self._at(f"{self.root}/{name}").children()
        )
        return sorted(int(match[1]) for match in matches if match)

    def _current(self, name: str) -> int | None:
        for version in reversed(self._versions(name)):
            if self._at(f"{self._folder(name, version)}/{COMMIT_FILE}").exists():
                return version
        return None

    def _required(self, name: str) -> int:
        if (version := self._current(name)) is None:
            raise MissingInputError(f"table {name} has not been built in {self.root}")
        return version

    def _receipt_in(self, version_dir: str) -> dict:
        return {"dimensions": {}} | json.loads(
            self._at(f"{version_dir}/{COMMIT_FILE}").read_text()
        )

    def _load(self, name: str, version: int, metadata: dict) -> TableVersion:
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return TableVersion(
            name, version, metadata, reader.parquet(self._folder(name, version))
        )


def _find_changed_keys(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a dimension's surrogate keys (its first column) that were removed or reassigned."""
    common_columns = [
        name for name in old_df.columns if name in new_df.columns and name != "is_new"
    ]
    return (
        old_df.select(*common_columns)
        .subtract(new_df.select(*common_columns))
        .select(common_columns[0])
    )
