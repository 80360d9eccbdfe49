"""Small test corpora and related helpers. All texts in this package are synthetic."""

import os
import re
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from ladderlake.definitions import load_sql_definition
from ladderlake.llm.vocabulary import load_vocabulary

split_words = re.compile(r"[^\x20\x09-\x0D]+").findall

# Edge cases: unusual whitespace, control characters, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's we'LL  they've \n\n spaced \u00a0 out\u2003here \u3000\u0085 end ",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301 A\u030a 한글 \u1112\u1161\u11ab ſ'ſ",
    "😀 👩\u200d👩\u200d👧 中文字 ٣٤ ½ 12345 \x00\x1c\x1f\x7f \ufeff\ufffd",
    "<|endoftext|>",
    "a <|endoftext|> b<|startoftext|><|endoftext|>c  <|ENDOFTEXT|> <|endof",
    "a" * 1001 + " " + "ab" * 500 + "!" * 77 + "\n" * 9,
]


def documents(spark, texts, partitions=3, **columns):
    """Build a DataFrame with ``doc_id`` (the list index by default), ``text`` and any extra string columns."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_sorted(df, *keys):
    """Collect rows as dicts, sorted by the given keys (``doc_id`` by default) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(key, "ascending") for key in keys or ["doc_id"]])
        .to_pylist()
    )


def generate_text(seed, word_count=80):
    """Generate a reproducible sequence of random words specific to the seed."""
    rng = Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(word_count))


def generate_random_strings(parts, count, part_limit, seed=0):
    """Generate ``count`` random strings, each a concatenation of fewer than ``part_limit`` parts."""
    rng = Random(seed)
    return [
        "".join(rng.choices(parts, k=rng.randrange(part_limit))) for _ in range(count)
    ]


@cache
def tokenizer_pair(name):
    """Load a tokenizer file with both this package's loader and the ``tokenizers`` library."""
    return load_vocabulary(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


def run_corpus_sql(name, **tables):
    """Run a SQL definition in DuckDB on Arrow tables and return its rows sorted by the first column."""
    with duckdb.connect() as connection:
        for view, table in tables.items():
            connection.register(view, table)
        result = connection.execute(f"FROM ({load_sql_definition(name)}) ORDER BY 1")
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
