"""Format reply trees as conversations with a loss mask, using only built-in Spark functions.

Branches are enumerated and ranked on ids and scores alone. Texts are joined only to the selected branches.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    get,
    inline,
    lag,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ladderlake.functions.binding import evaluate_once
from ladderlake.llm.columns import (
    extract_span_texts,
    null_to_empty,
    prefix_scan,
    span_struct,
)
from ladderlake.operators.frames import union_all
from ladderlake.operators.joins import skew_join
from ladderlake.operators.ranking import top_k_per_group
from ladderlake.operators.scratch import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_KEYS = ["tree_id", "leaf_id"]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped losslessly so that they contain no control strings: backslashes are
    doubled, and one is inserted after the first character of each marker or ``reserved`` string.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        markers = self.controls[:3]
        suffixes = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        if any(marker.startswith(suffix) for marker in markers for suffix in suffixes):
            raise ValueError(
                "No marker may end as one begins, or a text could complete it."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        controls = "|".join(map(_quote_regex, self.controls))
        return regexp_replace(text, rf"(?s)(?=\\|{controls}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of ``role`` and ``text`` structs as ``formatted`` text and its ``loss_spans``."""

        def render_turn(turn: Column) -> Column:
            body = self.escape(turn["text"])
            header = concat(
                lit(self.start), self.escape(turn["role"]), lit(self.separator)
            )
            return struct(
                concat(header, body, lit(self.end)).alias("text"),
                when(turn["role"].isin(*self.trained_roles), length(body)).alias(
                    "trained"
                ),
            )

        def build_loss_span(part: Column, end: Column) -> Column:
            body_end = end - len(self.end)
            return when(
                part["trained"].isNotNull(),
                span_struct(body_end - part["trained"], body_end),
            )

        def concat_turns(parts: Column) -> Column:
            end_offsets = prefix_scan(
                transform(parts, lambda part: length(part["text"])), add
            )
            return struct(
                array_join(parts["text"], "").alias("formatted"),
                array_compact(zip_with(parts, end_offsets, build_loss_span)).alias(
                    "loss_spans"
                ),
            )

        return evaluate_once(transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(parts: Column) -> Column:
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        inner_markers = f"{_quote_regex(self.separator)}|{_quote_regex(self.end)}"
        turns = array_remove(split(formatted, _quote_regex(self.start)), "")
        return transform(
            turns, lambda turn: evaluate_once(split(turn, inner_markers), parse_turn)
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        return self.unescape(array_join(extract_span_texts(formatted, loss_spans), ""))


def _leaf_to_root_paths(edges: DataFrame) -> DataFrame:
    """Return each message on every leaf-to-root path, with its ``distance`` from the leaf.

    Uses pointer jumping: a jump links a message to its ancestor 1, 2, 4, ... levels up. Each self-join
    extends the paths and doubles the jump length, so a depth of d takes log2(d) joins, on ids alone.
    """
    replies = edges.filter(col("parent_id").isNotNull())
    jumps = replies.selectExpr(
        "tree_id", "message_id AS origin", "parent_id AS message_id", "1L AS distance"
    )
    parents = jumps.select(_MESSAGE_KEYS).distinct()
    leaves = skew_join(
        edges.select(_MESSAGE_KEYS),
        parents,
        _MESSAGE_KEYS,
        "left_anti",
        nulls_match=True,
    )
    path_segments = [
        materialize(
            leaves.selectExpr("*", "message_id AS origin", "0L AS distance"), "leaves"
        )
    ]

    # In a tree, each doubling reduces the jump count. If it stops falling, the remaining jumps lead into a cycle.
    previous_count, jump_count = None, jumps.count()
    while jump_count not in (0, previous_count):
        sources = union_all(path_segments).withColumn("is_jump", lit(False))
        sources = sources.unionByName(jumps.withColumn("is_jump", lit(True)))
        next_jumps = jumps.selectExpr(
            "tree_id",
            "origin AS message_id",
            "message_id AS target",
            "distance AS reach",
        )
        ancestors = skew_join(
            sources, next_jumps, _MESSAGE_KEYS, nulls_match=True
        ).selectExpr(
            "tree_id",
            "origin",
            "target AS message_id",
            "distance + reach AS distance",
            "is_jump",
        )
        ancestors = materialize(ancestors.hint("rebalance"), "ancestors")
        path_segments.append(ancestors.filter("NOT is_jump").drop("is_jump"))
        jumps = ancestors.filter("is_jump").drop("is_jump")
        previous_count = jump_count
        jump_count = jumps.count()

    paths = union_all(path_segments)
    if jump_count:
        origin_keys = ["tree_id", "origin"]
        paths = skew_join(
            paths, jumps.select(origin_keys), origin_keys, "left_anti", nulls_match=True
        )
    return paths.withColumnRenamed("origin", "leaf_id")


def _select_best_paths(edges: DataFrame, branches: int | None) -> DataFrame:
    """Return the paths of each tree's top-ranked branches, with each branch's mean ``score``."""
    edges = materialize(edges, "links")
    scores = edges.select(*_MESSAGE_KEYS, "score")
    paths = materialize(
        skew_join(_leaf_to_root_paths(edges), scores, _MESSAGE_KEYS, nulls_match=True),
        "paths",
    )
    stats = paths.groupBy(_BRANCH_KEYS).agg(
        avg("score").alias("score"), count("*").alias("length")
    )
    if branches is not None:
        stats = top_k_per_group(
            stats, ["tree_id"], [desc("score"), desc("length"), "leaf_id"], branches
        )
    return skew_join(
        paths.drop("score"),
        stats.select(*_BRANCH_KEYS, "score"),
        _BRANCH_KEYS,
        nulls_match=True,
    )


def _select_message_texts(messages: DataFrame) -> DataFrame:
    return messages.select(
        *_MESSAGE_KEYS,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )


def _render_branches(
    path_texts: DataFrame, template: ChatTemplate, say_repeats: bool
) -> DataFrame:
    """Render the messages on each path into one row per branch."""

    def deduplicate_turns(turns: Column) -> Column:
        return F.filter(
            turns, lambda turn, i: ~turn["place"].eqNullSafe(get(turns, i - 1)["place"])
        )

    turns = sort_array(
        collect_list(struct((-col("distance")).alias("place"), "role", "text"))
    )
    conversations = path_texts.groupBy(_BRANCH_KEYS).agg(
        F.max("score").cast("double").alias("score"),
        (turns if say_repeats else evaluate_once(turns, deduplicate_turns)).alias(
            "turns"
        ),
    )
    rendered = inline(array(template.render(col("turns"))))
    return conversations.select(
        *_BRANCH_KEYS, "score", size("turns").alias("n_turns"), rendered
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each tree, or all if None. Runs Spark jobs.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. Each output row has ``tree_id``, ``leaf_id``, the branch's mean ``score``,
    ``n_turns``, ``formatted`` and ``loss_spans``. Ties go to the longer branch, then the lower leaf id.

    A null role or text is treated as empty. Null and NaN scores are ignored, and unscored branches rank
    last. A message whose parent is null or missing is a root. Null is a valid tree id.
    Messages with a null id or a cycle in their ancestry are dropped. Rows with the same ids are
    deduplicated, keeping the highest score, the lowest parent id and the role and text that sort first.
    """
    # Decimal sums are order-independent, so branches with equal scores tie exactly.
    edges = (
        messages.filter(col("message_id").isNotNull())
        .groupBy(_MESSAGE_KEYS)
        .agg(
            F.min("parent_id").alias("parent_id"),
            F.max(col("score").try_cast("decimal(27,9)")).alias("score"),
        )
    )
    path_texts = skew_join(
        _select_best_paths(edges, branches),
        _select_message_texts(messages),
        _MESSAGE_KEYS,
        nulls_match=True,
    )
    return _render_branches(path_texts, template, say_repeats=False)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as linear reply trees.

    The output columns match :func:`format_reply_trees`. Every row is rendered, including duplicates. Null
    turns sort last. Ties are broken by role and then text, treating null as empty. Runs Spark jobs.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    texts = _select_message_texts(
        turns.select(
            col("conv_id").alias("tree_id"), turn.alias("message_id"), "role", "text"
        )
    )
    tree_window = Window.partitionBy("tree_id").orderBy("message_id")
    edges = (
        texts.select(_MESSAGE_KEYS)
        .distinct()
        .withColumns(
            {
                "parent_id": lag("message_id").over(tree_window),
                "score": lit(None).cast("double"),
            }
        )
    )
    # A linear tree becomes one row anyway, so shuffle its texts straight to that partition and attach the path there.
    combined = texts.unionByName(_select_best_paths(edges, 1), allowMissingColumns=True)
    message_window = tree_window.rangeBetween(Window.currentRow, Window.currentRow)
    path_texts = combined.withColumns(
        {name: F.max(name).over(message_window) for name in ("leaf_id", "distance")}
    )
    return _render_branches(
        path_texts.filter(col("text").isNotNull()), template, say_repeats=True
    )
