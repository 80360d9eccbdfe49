"""Allow or block pages by URL. One automaton per rule type matches all its rules in a single pass.

Site rules match the host and path as written. Glob rules match the canonical URL, so they can't be
bypassed with an equivalent form of the same address.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    concat,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    url_decode,
    when,
)

from ladderlake.functions.binding import evaluate_once
from ladderlake.llm.columns import (
    null_to_empty,
    restore_input_columns,
    prefix_scan,
    nest_input_columns,
)
from ladderlake.llm.globs import GlobAutomaton, escape_glob
from ladderlake.operators.frames import with_column_once

Verdict = Literal["allow", "block"]

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_USER_OR_PORT_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(?::[0-9]*+)?+\z"

# Matches a percent sign that doesn't encode an RFC 3986 unreserved character (a letter, a digit or -._~).
_PRESERVED_PERCENT_PATTERN = "(?i)%(?!2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block rule for a lowercase host and all its subdomains, limited to the prefix ``path``."""

    verdict: Verdict
    host: str
    path: str = "/"

    def __post_init__(self):
        if not self.path.startswith("/"):
            raise ValueError(f"A rule's path must start with a slash: {self.path!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return f"*.{escape_glob(self.name)}**"


@dataclass(frozen=True)
class GlobRule:
    """Allow or block rule for canonical URLs that match a ``GlobAutomaton`` pattern."""

    verdict: Verdict
    pattern: str


# Default blocklist: gambling, pharmacy, adult, spam and advertising keywords in the host (delimited
# by dots or hyphens), directories that contain no prose, and extensions of files that aren't pages.
_BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "spam",
    "ads",
    "adserver",
)
_BLOCKED_PATH_SEGMENTS = ("wp-admin", "cgi-bin", "login", "cart", "checkout")
_BLOCKED_EXTENSIONS = ("exe", "apk", "iso", "zip", "css", "js")

BLOCKLIST_RULES = tuple(
    GlobRule("block", pattern)
    for pattern in (
        *[
            f"*{before}{word}{after}**"
            for word in _BLOCKED_HOST_WORDS
            for before in ".-"
            for after in ".-"
        ],
        *[
            f"*/{parent}{segment}/**"
            for segment in _BLOCKED_PATH_SEGMENTS
            for parent in ("", "*/")
        ],
        *[
            f"*/**.{extension}{query}"
            for extension in _BLOCKED_EXTENSIONS
            for query in ("", r"\?**")
        ],
        r"**\?**sessionid=**",
    )
)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_case_and_escapes(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and lowercase ASCII letters."""
    escaped = replace(
        regexp_replace(text, _PRESERVED_PERCENT_PATTERN, "%25"), lit("+"), lit("%2B")
    )
    return _ascii_lower(url_decode(escaped))


def _normalize_path(path: Column) -> Column:
    """Remove empty path segments and resolve ``.`` and ``..``."""

    def resolve_parents(reversed_parts: Column) -> Column:
        # Scanning from the end, keep a segment only if it increases the running maximum depth.
        depth_deltas = transform(
            reversed_parts, lambda segment: when(segment == "..", -1).otherwise(1)
        )
        max_depths = prefix_scan(
            prefix_scan(array_prepend(depth_deltas, 0), add), greatest
        )
        return evaluate_once(
            max_depths,
            lambda depth: F.filter(
                reversed_parts, lambda _, i: depth[i + 1] > depth[i]
            ),
        )

    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = reverse(evaluate_once(reverse(segments), resolve_parents))
    normalized = concat_ws("/", lit(""), resolved, when(path.rlike(r"/\.{0,2}\z"), ""))
    return when(path == "", "/").when(path.rlike("/[/.]"), normalized).otherwise(path)


def url_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to lowercase ``.host/path?query``, so that every host label follows a dot.

    Strips the scheme, user info, port, fragment and the host's trailing dot, and resolves dot segments.
    Decodes escapes of unreserved characters and preserves other or malformed ones. Returns ``./`` for null.
    """
    host, path, query = (
        _normalize_case_and_escapes(_extract_url_part(url, group))
        for group in (1, 2, 3)
    )
    return concat(
        lit("."),
        regexp_replace(host, _USER_OR_PORT_PATTERN, ""),
        evaluate_once(path, _normalize_path),
        query,
    )


def judge_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = BLOCKLIST_RULES,
    url: str = "url",
    otherwise: Verdict = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, the matched site ``rule``, the ``verdict`` and the matched ``pattern``.

    The longest matching site rule takes precedence, with ties going to the first listed. If none match,
    the first matching glob rule applies, falling back to ``otherwise``. A URL that is null or lacks
    ``://`` gets an empty host and path. Every row is evaluated, including duplicates, without a shuffle.
    """
    rules = [
        *sorted(sites, key=lambda site: -len(site.name)),
        *globs,
        GlobRule(otherwise, "**"),
    ]
    patterns = [rule.pattern for rule in rules]
    glob_start = len(sites)
    site_matcher = GlobAutomaton([*patterns[:glob_start], "**"])
    glob_matcher = GlobAutomaton(patterns[glob_start:])
    outcomes = pa.array(
        [
            (
                rule.name if isinstance(rule, SiteRule) else None,
                rule.verdict,
                rule.pattern,
            )
            for rule in rules
        ],
        pa.struct(
            {"rule": pa.string(), "verdict": pa.string(), "pattern": pa.string()}
        ),
    )

    @arrow_udf("rule string, verdict string, pattern string")
    def match_rule(host_paths: pa.Array, canonical_urls: pa.Array) -> pa.Array:
        site_idx = site_matcher.first_match(host_paths.cast(pa.string())).to_numpy()
        glob_idx = glob_matcher.first_match(canonical_urls.cast(pa.string())).to_numpy()
        return outcomes.take(
            np.where(site_idx < glob_start, site_idx, glob_start + glob_idx)
        )

    df = nest_input_columns(
        pages,
        host=url_host(url),
        path=_extract_url_part(url, 2),
        url=null_to_empty(url),
    )
    # Spark can't evaluate nested higher-order array functions as a Python UDF argument.
    df = with_column_once(df, "canonical", canonical_url("url"))
    outcome = match_rule(concat(lit("."), "host", "path"), "canonical")
    return restore_input_columns(
        df.withColumn("outcome", outcome), "host", "path", "outcome.*"
    )
