"""Chat formatting: convert reply trees to training text with a loss mask.

Uses only built-in DataFrame functions, so no Python runs on the executors. A turn is rendered as

    <turn>role<text>message text</turn>

followed by a newline. A marker inside a role or text, with or without backslashes after its `<`,
is escaped by adding one more backslash there. All other text is unchanged, content cannot inject
a turn, and `unescape_markers` restores the original.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.numbers import floor_div
from roadwatch.llm.frames import evaluate_once, stored
from roadwatch.operators.multisets import union_by_name
from roadwatch.sources.scratch import checkpoint

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
MARKER_SUFFIX_PATTERN = r"(\\*(?:turn|text|/turn)>)"

PATH_KEY = ("conv_id", "leaf_id")

# Maximum number of turns sorted together by one task and held in one formatted row.
TURNS_PER_PART = 2048


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each conversation, one row per path.

    Messages have `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked
    by mean message score, then by length, then by smallest leaf id. The result has `conv_id`,
    `leaf_id`, `branch_rank`, `branch_score`, the formatted `text`, and `loss_spans`: the UTF-8
    byte ranges that contain message text from the `trained_roles`.

    A path with more than `part_turns` messages is split across tasks into multiple rows, numbered
    by `part` from 0 to `n_parts` - 1. Concatenating their texts in that order gives the full
    conversation, and each row's spans are relative to its own text.

    A null role or text is treated as empty. Scores that are null, non-finite or beyond 1e19 are
    ignored, and paths with no valid score rank last. A message with a null or missing parent is a
    root. Messages with a null `conv_id` or `message_id`, or in or below a cycle, are dropped. Rows
    are deduplicated on both ids, taking the minimum parent, maximum score and minimum (role, text).
    Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    valid_messages = messages.filter("conv_id IS NOT NULL AND message_id IS NOT NULL")
    by_message = valid_messages.groupBy("conv_id", "message_id")
    # Decimal sums are order-independent, so branches with equal scores tie exactly.
    score = F.max(F.col("score").try_cast("decimal(28, 9)")).alias("score")
    tree = stored(by_message.agg(F.min("parent_id").alias("parent_id"), score))
    path_nodes = enumerate_paths(tree)
    content = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    texts = by_message.agg(F.min(content).alias("content"))
    top_paths = path_nodes.join(
        _select_top_branches(path_nodes, tree, branches), list(PATH_KEY)
    )
    return _render_conversations(
        top_paths.join(texts, ["conv_id", "message_id"]), trained_roles, part_turns
    )


def enumerate_paths(tree: DataFrame) -> DataFrame:
    """Return one row per message on each root-to-leaf path.

    The result has `conv_id`, `leaf_id`, `message_id` and `height`, the distance from the leaf.

    Uses pointer jumping: iteration k holds each message's ancestor 2^k levels up. One self-join
    doubles that distance and the known part of every path, so depth d takes log2(d) iterations and
    row size does not grow with d.
    """
    ids = tree.select("conv_id", "message_id")
    replies = tree.join(
        ids.toDF("conv_id", "parent_id"), ["conv_id", "parent_id"], "left_semi"
    )
    parents = tree.select("conv_id", F.col("parent_id").alias("message_id")).distinct()
    conv_sizes = stored(tree.groupBy("conv_id").agg(F.count("*").alias("size")))

    def build_pointers(
        df: DataFrame, target_col: str, height: int, on_path: bool
    ) -> DataFrame:
        return df.select(
            "conv_id",
            F.col("message_id").alias("origin"),
            F.col(target_col).alias("message_id"),
            F.lit(height).cast("long").alias("height"),
            F.lit(on_path).alias("on_path"),
        )

    leaves = ids.join(parents, ["conv_id", "message_id"], "left_anti")
    initial = union_by_name(
        build_pointers(leaves, "message_id", 0, True),
        build_pointers(replies, "parent_id", 1, False),
    )
    frontier = checkpoint(initial.join(conv_sizes, "conv_id"))
    path_nodes = frontier.filter("on_path")
    while not (jumps := frontier.filter("NOT on_path")).isEmpty():
        next_jumps = jumps.select(
            "conv_id", F.col("origin").alias("message_id"), F.struct("*").alias("jump")
        )
        frontier = checkpoint(
            union_by_name(path_nodes, jumps)
            .join(next_jumps, ["conv_id", "message_id"])
            .withColumn("message_id", F.col("jump.message_id"))
            .withColumn("height", F.col("height") + F.col("jump.height"))
            # Terminate on cycles: only a cycle lets the height reach the conversation's size.
            .filter("height < size")
            .drop("jump")
        )
        path_nodes = union_by_name(path_nodes, frontier.filter("on_path"))
    # Materialize the union, or Spark would repeat both joins below for each iteration's output.
    path_nodes = stored(
        path_nodes.selectExpr("conv_id", "origin AS leaf_id", "message_id", "height")
    )
    roots = ids.join(replies, ["conv_id", "message_id"], "left_anti")
    rooted_paths = path_nodes.join(
        roots, ["conv_id", "message_id"], "left_semi"
    ).select(*PATH_KEY)
    return stored(path_nodes.join(rooted_paths, list(PATH_KEY), "left_semi"))


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear chains of replies.

    Every row is kept. Ties on `turn` are ordered by role and text, and null turns sort last.
    Long conversations are sorted in blocks of turn numbers, and each block's row offset comes from
    a running total of block sizes. The result is materialized so the texts are sorted only once.
    """
    block = F.coalesce(floor_div("turn", TURNS_PER_PART), F.lit(2**63 - 1)).alias(
        "block"
    )
    with_block = turns.select("conv_id", block, "turn", "role", "text")
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("block"))
    block_sizes = with_block.groupBy("conv_id", "block").count()
    block_offsets = block_sizes.withColumn(
        "before", running_count - F.col("count")
    ).filter("before > 0")
    message_id = F.zeroifnull("before") + F.col("place")
    return stored(
        with_block.withColumn("place", F.row_number().over(block_window))
        .join(block_offsets, ["conv_id", "block"], "left")
        .select("conv_id", message_id.alias("message_id"), "role", "text")
    ).withColumns(
        {"parent_id": F.nullifzero(F.col("message_id") - 1), "score": F.lit(0.0)}
    )


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, "<" + MARKER_SUFFIX_PATTERN, r"<\\$1")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + MARKER_SUFFIX_PATTERN, "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = F.split(F.substr(rendered_turn, F.lit(len(TURN_START) + 1)), TEXT_START)
        return F.struct(
            unescape_markers(parts[0]).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape_markers(
            F.substring(data, span.start + 1, span.end - span.start).cast("string")
        )

    return evaluate_once(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def _select_top_branches(
    path_nodes: DataFrame, tree: DataFrame, branches: int
) -> DataFrame:
    """Return the top `branches` paths of each conversation.

    Spark applies the limit within each task before it shuffles for the ranking.
    """
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc_nulls_last("branch_score"), F.desc("length"), "leaf_id"
    )
    return (
        path_nodes.join(tree, ["conv_id", "message_id"])
        .groupBy(*PATH_KEY)
        .agg(
            F.avg("score").cast("double").alias("branch_score"),
            F.count("*").alias("length"),
        )
        .withColumn("branch_rank", F.row_number().over(rank_window))
        .filter(F.col("branch_rank") <= branches)
    )


def _render_conversations(
    path_nodes: DataFrame, trained_roles: Sequence[str], part_turns: int
) -> DataFrame:
    header = F.concat(
        F.lit(TURN_START), escape_markers(F.col("content.role")), F.lit(TEXT_START)
    )
    rendered_turn = F.concat("head", "body", F.lit(TURN_END))
    part_window = Window.partitionBy(*PATH_KEY, "part").orderBy(F.desc("height"))
    end_offset = (
        F.sum(F.octet_length(rendered_turn)).over(part_window) - len(TURN_END)
    ).cast("int")
    span = F.struct((F.col("end") - F.octet_length("body")).alias("start"), "end")
    is_trained_role = F.col("content.role").isin(*trained_roles)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered_turn.alias("written")))
    )
    return (
        path_nodes.withColumns(
            {"head": header, "body": escape_markers(F.col("content.text"))}
        )
        .withColumn(
            "part", floor_div(F.col("length") - F.col("height") - 1, part_turns)
        )
        .withColumn("n_parts", F.ceil(F.col("length") / part_turns))
        .withColumn("end", end_offset)
        .groupBy(*PATH_KEY, "branch_rank", "branch_score", "part", "n_parts")
        .agg(
            F.array_join(sorted_turns.written, "").alias("text"),
            F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias(
                "loss_spans"
            ),
        )
    )
