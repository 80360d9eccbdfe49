"""Column expressions that avoid quadratic cost on long texts and arrays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

from ladderlake.functions.binding import evaluate_once

_CHUNK_CHARS = 512


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string. Casts to string first, since an all-null column may have any type."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum, in log2(size) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            items,
            scan_step,
        )

    return evaluate_once(values, scan)


def span_struct(start: Column, end: Column) -> Column:
    """Build a text span from zero-based code point offsets, with an exclusive end."""
    return struct(start.alias("start"), end.alias("end"))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span. ``substring`` scans from the start, so the text is chunked first."""

    def extract_span(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk = (start / _CHUNK_CHARS).cast("int")
        last_chunk = (end / _CHUNK_CHARS).cast("int")
        covering_text = array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return substr(covering_text, start % _CHUNK_CHARS + 1, end - start)

    return evaluate_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0),
        lambda chunks: transform(
            spans, lambda span: extract_span(chunks, span["start"], span["end"])
        ),
    )


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in an ``input`` struct to avoid name collisions, and add the given columns."""
    return df.select(
        struct("*").alias("input"),
        *[value.alias(name) for name, value in columns.items()],
    )


def restore_input_columns(df: DataFrame, *new_columns: Column | str) -> DataFrame:
    """Unnest the ``input`` struct and append ``new_columns``, which replace input columns of the same name."""
    new_names = {name.lower() for name in df.select(*new_columns).columns}
    retained_names = [
        name
        for name in df.schema["input"].dataType.names
        if name.lower() not in new_names
    ]
    return df.select(
        *[col("input")[name].alias(name) for name in retained_names], *new_columns
    )
