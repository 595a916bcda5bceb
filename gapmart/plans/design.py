"""Job that infers, writes and validates a normalised schema for the raw extracts."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gapmart.operators import dependencies, normal_forms
from gapmart.operators.reshape import create_literal_table
from gapmart.session import run_in_parallel
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table

ROW_KEY = "line_no"

# Columns that describe a row's entity. A measure or filing timestamp can also identify rows and
# determine other columns, but mostly because it is nearly unique. So only these form the natural
# key. A dependency on other columns is reported, but splits a table only if that reduces its size.
DESCRIPTIVE_COLUMNS = {
    "disclosures": ("company", "sector", "region", "registry_code", "listed"),
    "enrolments": (
        "academic_year",
        "institution_code",
        "institution",
        "course_code",
        "degree_level",
        "field",
        "sex",
    ),
}


class SchemaFinding(NamedTuple):
    """One row of the schema report; see `normal_form_design` for the meaning of each kind."""

    kind: str
    subject: str
    columns: str | None
    row_count: int
    exceptions: int | None


def normal_form_design(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = dependencies.TOLERANCE,
    min_evidence: float = dependencies.MIN_EVIDENCE,
) -> DataFrame:
    """Discover each extract's keys and functional dependencies, and write it as normalised tables.

    Returns a schema report with five kinds of rows:

    - `key`: the column `subject` is unique.
    - `natural_key`: `subject` lists the descriptive columns that identify a row. The key has
      `row_count` distinct values, and `exceptions` rows are duplicates.
    - `dependency`: `subject`, with `row_count` distinct values, determines `columns`, with
      `exceptions` violations.
    - `table`: `subject` was written with these `columns` and `row_count` rows.
    - `join_back`: the rejoined output tables differ from the extract in `exceptions` rows.

    A dependency may have up to `tolerance` times the violations expected of independent columns.
    If fewer than `min_evidence` are expected, it may be spurious and is not used to split a table.
    """
    store = TableStore(spark, out_dir)
    normalize = partial(
        _normalize_extract, store=store, tolerance=tolerance, min_evidence=min_evidence
    )
    tasks = [
        partial(normalize, n, read_table(spark, data_dir, n))
        for n in DESCRIPTIVE_COLUMNS
    ]
    results = zip(DESCRIPTIVE_COLUMNS, run_in_parallel(spark, *tasks))
    return create_literal_table(
        spark,
        [(name, *finding) for name, findings in results for finding in findings],
        extract="string",
        kind="string",
        subject="string",
        columns="string",
        row_count="bigint",
        exceptions="bigint",
    )


def _normalize_extract(
    name: str,
    extract: DataFrame,
    store: TableStore,
    tolerance: float,
    min_evidence: float,
) -> list[SchemaFinding]:
    discovery = dependencies.discover_dependencies(extract, tolerance, min_evidence)
    descriptive = DESCRIPTIVE_COLUMNS[name]
    split_candidates = [
        dep
        for dep in discovery.dependencies
        if dep.evidence >= min_evidence
        and (dep.saves_cells() or set(dep.determinant) <= set(descriptive))
    ]
    lookups = normal_forms.choose_lookup_tables(split_candidates)
    tables = normal_forms.split(extract, ROW_KEY, lookups)
    write_tasks = [
        partial(store.write, f"{name}_{suffix}", table)
        for suffix, table in tables.items()
    ]
    written_tables = dict(zip(tables, run_in_parallel(store.spark, *write_tasks)))

    main_table_hashes = discovery.hashes.select(*written_tables["rows"].columns)
    natural_key, mismatch_count = run_in_parallel(
        store.spark,
        partial(_find_natural_key, main_table_hashes, descriptive, discovery.rows),
        partial(normal_forms.lost_rows, extract, written_tables, ROW_KEY, lookups),
    )

    findings = [
        SchemaFinding("key", key, None, discovery.rows, 0) for key in discovery.keys
    ] + [natural_key]
    for dep in discovery.dependencies:
        subject = ", ".join(dep.determinant)
        findings.append(
            SchemaFinding(
                "dependency", subject, dep.dependent, dep.values, dep.exceptions
            )
        )
    for suffix, table in written_tables.items():
        row_count = store.receipt(f"{name}_{suffix}")["rows"]
        findings.append(
            SchemaFinding(
                "table", f"{name}_{suffix}", ", ".join(table.columns), row_count, None
            )
        )
    return [
        *findings,
        SchemaFinding("join_back", name, None, discovery.rows, mismatch_count),
    ]


def _find_natural_key(
    table: DataFrame, descriptive: Sequence[str], rows: int
) -> SchemaFinding:
    key = dependencies.natural_key(
        table, [name for name in descriptive if name in table.columns]
    )
    distinct_count = dependencies.count_distinct_combinations(table, key)
    return SchemaFinding(
        "natural_key", ", ".join(key), None, distinct_count, rows - distinct_count
    )
