"""Select the best root-to-leaf paths in reply trees, using only DataFrame functions.

Paths are traversed by pointer doubling with self-joins, so a thread of a thousand replies takes ten
joins. The upward pass computes each message's depth and path score. Leaves are ranked on these, and
only the selected ones are expanded into paths, reusing the same ancestor tables. The traversal does
not read message text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    inline,
    lit,
    md5,
    struct,
)

from tillhouse.operators.joins import drop_keys, null_safe_join, lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import materialize, release

MESSAGE_KEY = ["conv_id", "message_id"]

# Spark pushes rank limits up to this value into each task, before a tree's leaves are shuffled.
_SMALL_BRANCH_LIMIT = 1000


def select_best_paths(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the messages on the best paths of each ``conv_id``, with ``branch`` and ``position``.

    Paths are ranked by highest mean message ``score``, then greatest length, then smallest leaf id.
    Branches and positions are zero-based.

    A message whose ``parent_id`` is null or unknown is a root. A null or NaN score counts as 0. For
    a duplicate ``message_id``, the maximum parent id and score are used. Messages with a null id,
    and those in or descended from a cycle, are excluded.

    Args:
        messages: Rows with ``conv_id``, ``message_id``, ``parent_id`` and ``score``.
        max_branches: The maximum number of paths per conversation, or None for all.
    """
    nodes = materialize(
        messages.filter("message_id IS NOT NULL")
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.max("parent_id").alias("above"),
            expr("zeroifnull(max(nanvl(double(score), NULL))) AS score"),
            lit(1).cast("long").alias("length"),
        )
    )
    ancestor_tables = _build_ancestor_tables(nodes)
    parents = nodes.filter("above IS NOT NULL").selectExpr(
        "conv_id", "above AS message_id"
    )
    leaves = drop_keys(
        ancestor_tables[-1].filter("above IS NULL"), parents, MESSAGE_KEY
    )
    paths = _rank_leaves(leaves, max_branches).selectExpr(
        *MESSAGE_KEY, "branch", "length - 1 AS position"
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        stack_expr = f"stack(2, message_id, position, above, position - {2**level})"
        paths = (
            lookup(
                paths,
                ancestors.filter("above IS NOT NULL").select(*MESSAGE_KEY, "above"),
                MESSAGE_KEY,
            )
            .selectExpr("conv_id", "branch", f"{stack_expr} AS (message_id, position)")
            .filter("position >= 0")
        )
    paths = materialize(paths)
    release(*ancestor_tables)
    return paths


def get_best_path_turns(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Add ``role`` and ``text`` to the output of ``select_best_paths``, keeping duplicate messages.

    A message has one position for each branch that contains it. With a small branch limit, a window
    attaches the positions, which avoids shuffling text already partitioned by conversation, as after
    ``turns_to_linear_trees``. Otherwise the root of a wide tree can have any number of positions, so
    a join is used, which lets Spark split skewed partitions.
    """
    paths = select_best_paths(messages, max_branches)
    content = messages.select(*MESSAGE_KEY, "role", "text")
    if not _is_small_branch_limit(max_branches):
        joined = null_safe_join(paths, content, MESSAGE_KEY, "inner")
        return joined.select(*content.columns, "branch", "position")
    positions = paths.select(*MESSAGE_KEY, struct("branch", "position").alias("place"))
    combined = content.unionByName(
        positions.repartition("conv_id"), allowMissingColumns=True
    )
    return (
        combined.filter("message_id IS NOT NULL")
        .withColumn(
            "places", collect_list("place").over(Window.partitionBy(*MESSAGE_KEY))
        )
        .filter("place IS NULL")
        .select(*content.columns, inline("places"))
    )


def turns_to_linear_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to linear reply trees.

    Each row's parent is the previous row. Null turns sort last. Rows with the same turn, including
    duplicates, are all kept, with ties broken by role and then by the MD5 of the text.
    """
    sort_keys = [asc_nulls_last(key) for key in ("turn", "role", md5("text"))]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    numbered = turns.select("conv_id", row_number.alias("message_id"), "role", "text")
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0 AS score"
    )


def _is_small_branch_limit(max_branches: int | None) -> bool:
    return max_branches is not None and max_branches <= _SMALL_BRANCH_LIMIT


def _rank_leaves(leaves: DataFrame, max_branches: int | None) -> DataFrame:
    """Assign a ``branch`` to each tree's top leaves without sending all its leaves to one task."""
    sort_keys = ["shortfall", "brevity", "message_id"]
    leaves = leaves.selectExpr(
        "*", "-score / length AS shortfall", "-length AS brevity"
    )
    if _is_small_branch_limit(max_branches):
        rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
        top_leaves = leaves.withColumn("rank", rank).filter(col("rank") <= max_branches)
        return top_leaves.withColumn("branch", col("rank").cast("long") - 1)
    ranked = with_running_aggregates(
        leaves, ["conv_id"], sort_keys, sums={"branch": lit(1)}
    )
    return (
        ranked if max_branches is None else ranked.filter(col("branch") < max_branches)
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Return tables mapping each message to its ancestor (``above``) at distance 1, 2, 4 and so on.

    ``score`` and ``length`` cover the path up to but excluding that ancestor. Each doubling resolves
    at least one message to its root, so iteration stops when only cycles remain.
    """
    tables, previous_unresolved = [nodes], None
    while (num_unresolved := tables[-1].filter("above IS NOT NULL").count()) not in (
        0,
        previous_unresolved,
    ):
        current = tables[-1]
        previous_unresolved = num_unresolved
        ancestors = current.selectExpr(
            "conv_id", "message_id AS above", "struct(above, score, length) AS upper"
        )
        doubled = lookup(
            current.filter("above IS NOT NULL"), ancestors, ["conv_id", "above"]
        ).selectExpr(
            *MESSAGE_KEY,
            "upper.above AS above",
            "score + zeroifnull(upper.score) AS score",
            "length + zeroifnull(upper.length) AS length",
        )
        tables.append(materialize(doubled.unionByName(current.filter("above IS NULL"))))
    return tables
