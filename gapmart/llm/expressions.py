"""Column expressions shared by the text operators. All are evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def find_all_matches(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def assign_fold(key_column: str, num_folds: int) -> Column:
    """Assign each row a deterministic fold: the CRC-32 of its key as a string, modulo `num_folds`."""
    return crc32(col(key_column).cast("string").cast("binary")) % num_folds


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    Spark re-evaluates expressions inside a higher-order function's lambda for every array element,
    which would otherwise make processing quadratic in the text length.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def array_cumsum(values: Column) -> Column:
    """Return the inclusive prefix sums of an array, using a scan that doubles its offset each step."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def compute_prefix_sums(initial_values: Column) -> Column:
        last_step = floor(log2(greatest(size(initial_values), lit(1))))
        return aggregate(sequence(lit(0), last_step), initial_values, add_shifted)

    return bind_once(values, compute_prefix_sums)
