"""Build and write a set of tables in dependency order."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from gapmart.errors import MissingInputError, StaleKeysError
from gapmart.session import SparkThreadPool
from gapmart.sources.store import TableStore, TableVersion


@dataclass(frozen=True)
class BuildStep:
    """The build definition of one table: `build` receives the tables in `needs`, in that order.

    `copied` lists columns denormalised from a dimension so that readers can avoid a join. They are
    not exported.
    """

    build: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()
    copied: tuple[str, ...] = ()


def write_tables(store: TableStore, steps: Mapping[str, BuildStep]) -> None:
    """Run the steps, in parallel where possible. Dependencies outside `steps` must already exist.

    When replacing existing tables, all new versions are published together after every write has
    finished. On an initial load each table is published as it completes, so that an interrupted
    load can be resumed.
    """
    external_deps = {table for step in steps.values() for table in step.needs} - set(
        steps
    )
    if missing := sorted(table for table in external_deps if not store.has(table)):
        raise MissingInputError(
            f"build these tables in {store.root} first: {', '.join(missing)}"
        )
    if stale := sorted(filter(store.stale_keys, external_deps)):
        raise StaleKeysError(
            f"rebuild these tables in {store.root} first: {', '.join(stale)}"
        )
    is_initial_load = not any(map(store.has, steps))
    draft_futures: dict[str, Future] = {}

    def write_draft(name: str) -> TableVersion:
        step = steps[name]
        inputs = [
            draft_futures[t].result() if t in steps else store.version(t)
            for t in step.needs
        ]
        df = step.build(*[version.rows for version in inputs])
        foreign_keys = get_foreign_keys(df.drop(*step.copied))
        dimension_versions = {
            dep.name: dep.number for dep in inputs if f"{dep.name}_id" in foreign_keys
        }
        return store.draft(name, df, foreign_keys, dimension_versions)

    def finalize_table(name: str) -> TableVersion:
        version = draft_futures[name].result()
        store.export(version, steps[name].copied)
        if is_initial_load:
            for table in set(steps[name].needs) - external_deps:
                finalize_futures[table].result()
            store.publish(version)
        return version

    finalize_futures: dict[str, Future] = {}
    sorter = TopologicalSorter(
        {name: set(step.needs) - external_deps for name, step in steps.items()}
    )
    with SparkThreadPool(store.spark, 2 * len(steps)) as pool:
        for name in sorter.static_order():
            draft_futures[name] = pool.submit(write_draft, name)
            finalize_futures[name] = pool.submit(finalize_table, name)
    versions = [future.result() for future in finalize_futures.values()]
    if not is_initial_load:
        store.publish(*versions)


def get_foreign_keys(df: DataFrame) -> list[str]:
    """Return the foreign key columns of a star schema table.

    The first column is the primary key; any other `<name>_id` column references the table `name`.
    """
    return [column for column in df.columns[1:] if column.endswith("_id")]
