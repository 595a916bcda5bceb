"""Jobs that build, refresh and validate the warehouse: three star schemas, one year dimension."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gapmart.operators.reshape import union_with_source_label
from gapmart.plans.disclosure_star import disclosure_steps
from gapmart.plans.enrolment_star import enrolment_star_load, enrolment_steps
from gapmart.plans.indicator_star import indicator_star_load, indicator_steps
from gapmart.plans.inputs import read_stored_dimension
from gapmart.plans.steps import BuildStep, get_foreign_keys, write_tables
from gapmart.quality import integrity
from gapmart.session import run_in_parallel
from gapmart.sources.store import TableStore
from gapmart.sources.tables import read_table

# The tables of each star schema, keyed by source extract. All three share the year dimension.
STAR_TABLES = {
    "enrolments": ("year", "field", "enrolment_fact"),
    "disclosures": ("region", "sector", "disclosure_wide", "company", "metric_fact"),
    "indicators": ("measure", "method", "observation_fact"),
}
TABLES = tuple(table for tables in STAR_TABLES.values() for table in tables)
REFRESHED_STARS = ("enrolments", "indicators")


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "all",
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the whole warehouse, one star schema or one table, and return the row counts.

    `target` is `all`, an extract name or a table name. Dependencies outside the target must
    already exist. Existing tables with foreign keys to the target are rebuilt with it, because
    its surrogate keys may change. All tables are then registered as SQL views; see
    `register_tables`.
    """
    tables_by_target = {
        "all": TABLES,
        **STAR_TABLES,
        **{table: (table,) for table in TABLES},
    }
    if target not in tables_by_target:
        raise ValueError(
            f"the target must be one of {', '.join(tables_by_target)}, not {target}"
        )
    store = TableStore(spark, out_dir)
    tables_to_build = _include_dependent_tables(store, tables_by_target[target])

    # Open all inputs first, so that a missing one fails the job before anything is written.
    read_source = partial(read_table, spark, data_dir)
    stars = [
        star
        for star, tables in STAR_TABLES.items()
        if set(tables) & set(tables_to_build)
    ]
    step_factories = []
    if "enrolments" in stars:
        step_factories.append(
            partial(enrolment_steps, read_source("enrolments"), store, strict)
        )
    if "disclosures" in stars:
        step_factories.append(
            partial(
                disclosure_steps, read_source("disclosures"), read_source("blocklist")
            )
        )
    if "indicators" in stars:
        step_factories.append(
            partial(indicator_steps, read_source("indicators"), store, strict)
        )

    steps = {}
    for star_steps in run_in_parallel(spark, *step_factories):
        steps.update(star_steps)
    write_tables(store, {table: steps[table] for table in tables_to_build})
    register_tables(store, database)
    row_counts = {
        table: store.read(table).agg(count("*").alias("row_count"))
        for table in tables_to_build
    }
    return union_with_source_label(row_counts, "table_name")


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loads: Sequence[str] = REFRESHED_STARS,
    strict: bool = False,
) -> DataFrame:
    """Load new enrolment and indicator data into a warehouse, preserving its surrogate keys.

    Year and field dimensions missing from `out_dir` are seeded from `data_dir`. The enrolment load
    extends both, and the indicator load looks up its year keys in the result. Either of the `loads`
    can be rerun independently. Returns the enrolment fact and the observation count per year.
    """
    if unknown_loads := sorted(set(loads) - set(REFRESHED_STARS)):
        raise ValueError(
            f"the loads are {' and '.join(REFRESHED_STARS)}, not {', '.join(unknown_loads)}"
        )
    store = TableStore(spark, out_dir, "csv")
    read_dimension = partial(read_stored_dimension, spark, data_dir)
    missing_dimensions = [name for name in ("year", "field") if not store.has(name)]
    write_tables(
        store,
        {name: BuildStep(partial(read_dimension, name)) for name in missing_dimensions},
    )
    if "enrolments" in loads or not store.has("enrolment_fact"):
        enrolment_star_load(spark, data_dir, store.root, strict=strict, base=store.root)
    if "indicators" in loads or not store.has("observation_fact"):
        indicator_star_load(spark, data_dir, store.root, strict=strict)

    enrolments = store.read("enrolment_fact")
    observations_by_year = store.read("observation_fact").groupBy("year", "year_id")
    facts = {
        "enrolment": enrolments.select(
            "year", "year_id", "field", "field_id", "men", "women"
        ),
        "observation": observations_by_year.agg(count("*").alias("observations")),
    }
    return union_with_source_label(facts, "fact")


def warehouse_key_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every primary and foreign key constraint in the warehouse.

    A valid warehouse has zero `violations`. Foreign key violations are rows with dangling or stale
    keys; null keys are counted separately. The warehouse in `out_dir` is built first if it is
    incomplete.
    """
    store = TableStore(spark, out_dir)
    if not all(map(store.has, TABLES)):
        warehouse_build(spark, data_dir, store.root)
    table_checks = {}
    for name in TABLES:
        df = store.read(name)
        reassigned_keys = store.stale_keys(name)
        if df.columns[0].endswith("_id"):
            key_checks = {df.columns[0]: integrity.check_primary_key(df, df.columns[0])}
            for key in get_foreign_keys(df):
                referenced_table = key.removesuffix("_id")
                key_checks[key] = integrity.check_foreign_key(
                    df,
                    store.read(referenced_table),
                    key,
                    reassigned_keys.get(referenced_table),
                )
            table_checks[name] = union_with_source_label(key_checks, "column_name")
    return union_with_source_label(table_checks, "table_name")


def register_tables(store: TableStore, database: str | None = None) -> None:
    """Register the published tables as temporary views, or as permanent views in `database`."""
    for table in filter(store.has, TABLES):
        if database is None:
            store.read(table).createOrReplaceTempView(table)
        else:
            escaped_path = store.location(table).replace("`", "``")
            create_view = f"CREATE OR REPLACE VIEW {database}.{table}"
            store.spark.sql(f"{create_view} AS SELECT * FROM parquet.`{escaped_path}`")


def _include_dependent_tables(store: TableStore, tables: Sequence[str]) -> list[str]:
    """Return `tables` plus the existing tables that reference them, directly or transitively."""
    selected = set(tables)
    for table in (
        table for table in TABLES if table not in tables and store.has(table)
    ):
        if selected & set(store.receipt(table)["dimensions"]):
            selected.add(table)
    return [table for table in TABLES if table in selected]
