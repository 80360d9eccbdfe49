"""Extract the main text of web pages using wrappers inferred from each host's pages.

A host's pages are never shuffled into one partition. Each task aligns the pages it reads, and only
those partial wrappers are shuffled and merged: first in salted groups, then per host. An earlier
pass finds the element names shared by a host's pages, so that all tasks generalize labels consistently.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    spark_partition_id,
)

from ladderlake.llm.arrays import bounded_slices, to_object_array
from ladderlake.llm.articles import extract_article_text, content_digest
from ladderlake.llm.columns import (
    null_to_empty,
    restore_input_columns,
    nest_input_columns,
)
from ladderlake.llm.markup import read_page
from ladderlake.llm.urls import url_host
from ladderlake.llm.wrappers import Term, generalize_labels, named_elements
from ladderlake.operators.joins import lookup_join

# A task flushes its buffered wrappers when it reaches this limit.
_MAX_OPEN_WRAPPERS = 512

# The final stage merges at most this many wrappers per host.
_SALT_BUCKETS = 256

_WRAPPER_SCHEMA = "host string, wrapper string"


def _iter_row_blocks(*columns: pa.Array) -> Iterator[zip]:
    """Convert Arrow columns to rows of Python values, a few megabytes at a time."""
    sizes = reduce(
        pc.add,
        (pc.binary_length(column).cast(pa.int64()).fill_null(0) for column in columns),
    )
    for block in bounded_slices(sizes, 4 << 20, 1000):
        yield zip(*(to_object_array(column[block]) for column in columns))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, ...]]:
    return (
        row
        for batch in batches
        for block in _iter_row_blocks(*batch.columns)
        for row in block
    )


def _extract_element_names(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_record(host: str, html: str) -> dict:
        page = read_page(html)
        names = {name for name, _ in named_elements(page)}
        # Shift the unsigned digest into the range of Spark's signed long.
        return {
            "host": host,
            "page": content_digest(page) - (1 << 63),
            "names": list(names),
        }

    schema = pa.schema(
        {"host": pa.string(), "page": pa.int64(), "names": pa.list_(pa.string())}
    )
    for batch in batches:
        for block in _iter_row_blocks(*batch.columns):
            yield pa.RecordBatch.from_pylist(
                [build_record(*row) for row in block], schema
            )


def _find_shared_names(host_pages: DataFrame) -> DataFrame:
    """Return, per host, the digests of element names that occur at the same location on distinct pages."""
    pages = host_pages.mapInArrow(
        _extract_element_names, "host string, page long, names array<string>"
    )
    occurrences = pages.select("host", "page", explode("names").alias("name"))
    names = occurrences.groupBy("host", "name").agg(
        (F.min("page") < F.max("page")).alias("is_shared")
    )
    return (
        names.filter("is_shared")
        .groupBy("host")
        .agg(array_join(collect_list("name"), " ").alias("names"))
    )


def _wrappers_to_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    columns = {
        "host": list(wrappers),
        "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
    }
    wrappers.clear()
    return pa.record_batch(
        {name: pa.array(values, pa.string()) for name, values in columns.items()}
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Term] = {}
    parse_shared_names = lru_cache(_MAX_OPEN_WRAPPERS)(
        lambda names: frozenset(names.split())
    )
    for host, html, names in _rows(batches):
        page = read_page(html)
        generalize_labels(page, parse_shared_names(names))
        wrappers.setdefault(host, Term()).learn(page, content_digest(page))
        if len(wrappers) == _MAX_OPEN_WRAPPERS:
            yield _wrappers_to_batch(wrappers)
    yield _wrappers_to_batch(wrappers)


def _align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Term] = {}
    for host, host_rows in groupby(_rows(batches), key=lambda row: row[0]):
        wrappers[host] = reduce(
            Term.merge, (Term.from_json(wrapper_json) for _, wrapper_json in host_rows)
        )
        if len(wrappers) == _MAX_OPEN_WRAPPERS:
            yield _wrappers_to_batch(wrappers)
    yield _wrappers_to_batch(wrappers)


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all its pages, as a JSON-serialized ``Term``.

    The order of a wrapper's terms may depend on the input partitioning, but the extracted text does
    not. Pages without a host are skipped. Every element name shared by two distinct pages gets a
    term, with no limit on their number. Runs Spark jobs.
    """
    host_pages = pages.select(
        url_host(url).alias("host"), null_to_empty(html).alias("html")
    ).filter("host != ''")
    pages_with_names = lookup_join(host_pages, _find_shared_names(host_pages), ["host"])
    partial_wrappers = pages_with_names.select(
        "host", "html", null_to_empty("names").alias("names")
    ).mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    # All of a task's output gets the same salt, so a task retry can't double-count a page.
    wrappers = partial_wrappers.withColumn("salt", spark_partition_id() % _SALT_BUCKETS)
    for keys in (["host", "salt"], ["host"]):
        by_host = (
            wrappers.repartition(*keys)
            .select("host", "wrapper")
            .sortWithinPartitions("host", "wrapper")
        )
        wrappers = by_host.mapInArrow(_align_wrappers, _WRAPPER_SCHEMA)
    return wrappers


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's article as ``text``, with its blocks in page order and separated by blank lines.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments.
    ``wrappers`` may come from an earlier crawl; by default they are inferred from these pages. A page
    without a host or a wrapper is aligned only with itself. Null or empty HTML gives an empty text.
    Every row is kept, including duplicates. Ties between regions go to the first. Runs Spark jobs.
    """

    @arrow_udf("string")
    def apply_wrapper(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_wrapper = lru_cache(_MAX_OPEN_WRAPPERS)(
            lambda serialized: serialized and Term.from_json(serialized)
        )
        for batch in batches:
            for block in _iter_row_blocks(*batch):
                texts = [
                    extract_article_text(read_page(page), parse_wrapper(serialized))
                    for serialized, page in block
                ]
                yield pa.array(texts, pa.string())

    wrappers = (
        infer_wrappers(pages, url, html)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    joined = lookup_join(
        nest_input_columns(pages, host=url_host(url)), wrappers, ["host"]
    )
    return restore_input_columns(
        joined,
        apply_wrapper("wrapper", null_to_empty(col("input")[html])).alias("text"),
    )
