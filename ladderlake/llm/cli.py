"""Run one text operator from Parquet to Parquet. One command's output can be the next one's input."""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from ladderlake.llm.bpe import decode, encode
from ladderlake.llm.chat import format_conversations, format_reply_trees
from ladderlake.llm.extraction import extract_main_text
from ladderlake.llm.fingerprints import with_fingerprints
from ladderlake.llm.jaccard import drop_near_duplicates, jaccard_components
from ladderlake.llm.packing import assemble_sequences, pack_documents
from ladderlake.llm.personal_data import find_personal_data, mask_personal_data
from ladderlake.llm.quality import drop_poor_documents, judge_documents
from ladderlake.llm.token_counts import with_token_counts
from ladderlake.llm.urls import SiteRule, Verdict, judge_urls
from ladderlake.llm.vocabulary import load_vocabulary
from ladderlake.operators.scratch import scratch_scope
from ladderlake.session import start_session


def _site_rule(verdict: Verdict, site: str) -> SiteRule:
    host, _, path = site.partition("/")
    return SiteRule(verdict, host.lower(), f"/{path}")


_SITE_OPTION_KWARGS = {
    "dest": "sites",
    "action": "append",
    "metavar": "HOST[/PATH]",
    "help": "may be given several times",
}

# Each option sets the operator parameter of the same name. Omitted options use the operator's defaults.
_OPTIONS = {
    "--doc-id": {"metavar": "COLUMN", "help": "the column of integer ids"},
    "--host": {
        "metavar": "COLUMN",
        "help": "the column that says where a document comes from",
    },
    "--allow": {**_SITE_OPTION_KWARGS, "type": partial(_site_rule, "allow")},
    "--block": {**_SITE_OPTION_KWARGS, "type": partial(_site_rule, "block")},
    "--width": {"type": int, "help": "the words in a shingle"},
    "--percent": {"type": int, "help": "the least similarity that links two documents"},
    "--branches": {
        "type": int,
        "help": "how many of each tree's best branches to format",
    },
    "--vocabulary": {
        "required": True,
        "metavar": "FILE",
        "help": "a tokenizer; absolute, or in TOKENIZER_DIR",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that closes each document",
    },
    "--pad-id": {
        "type": int,
        "required": True,
        "help": "the id that fills a short sequence",
    },
    "--sequence-length": {"type": int, "help": "the tokens in a sequence"},
}

_COMMANDS = {
    "judge-urls": (judge_urls, "--allow", "--block"),
    "extract": (extract_main_text,),
    "judge-quality": (judge_documents, "--host"),
    "drop-poor": (drop_poor_documents, "--host"),
    "fingerprint": (with_fingerprints,),
    "group-duplicates": (jaccard_components, "--doc-id", "--width", "--percent"),
    "drop-duplicates": (drop_near_duplicates, "--doc-id", "--width", "--percent"),
    "find-personal-data": (find_personal_data,),
    "mask-personal-data": (mask_personal_data,),
    "format-chats": (format_conversations,),
    "format-reply-trees": (format_reply_trees, "--branches"),
    "count-tokens": (with_token_counts, "--vocabulary"),
    "encode": (encode, "--vocabulary"),
    "decode": (decode, "--vocabulary"),
    "pack": (
        pack_documents,
        "--doc-id",
        "--vocabulary",
        "--end-id",
        "--sequence-length",
    ),
    "assemble": (assemble_sequences, "--pad-id", "--sequence-length"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m ladderlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (operator, *flags) in _COMMANDS.items():
        help_text = (operator.__doc__ or "").replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=help_text.partition("\n")[0],
            description=help_text,
            argument_default=SUPPRESS,
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        subparser.set_defaults(operator=operator)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, starting a session unless one is given. Fails without overwriting if the output exists."""
    options = vars(_build_parser().parse_args(argv))
    operator, input_path, output_path = map(
        options.pop, ("operator", "input", "output")
    )
    if "vocabulary" in options:
        options["vocabulary"] = load_vocabulary(options["vocabulary"])
    spark = spark or start_session(operator.__name__)
    with scratch_scope():
        operator(spark.read.parquet(input_path), **options).write.parquet(output_path)
