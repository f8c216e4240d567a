"""A hash tree over a dataset, to prove that rows are what they were.

Every row is a leaf.  The leaves of a group (here a language) stand in order
and are hashed in runs of ``fanout`` until one node remains, and the groups'
last nodes are hashed in the same way to the root.  A row together with the
siblings on its way up gives the root again; if a value of the row has
changed, it does not.

Levels are built by pivoting: conditional aggregates spread the leaves below
a node into one column per slot, and joining the columns of a run gives what
its parent hashes.  The same run without a slot's own column is that slot's
siblings.  One aggregate has the slots of several levels, so that a tree of a
billion leaves takes ten shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.ranks import in_order
from meterline.llm.tables import settled

FANOUT = 2
#: Levels that one aggregate spreads into columns.
LEVELS = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts in lowercase hex; null parts are left out."""
    return f"sha2(cast(concat_ws('', {', '.join(parts)}) as binary), 256)"


def leaf(*columns: str) -> str:
    """The hash of a row's values, each written with its length, so that no
    two rows are written alike."""
    texts = [f"cast(`{column}` as string)" for column in columns]
    return digest(*[f"coalesce(octet_length({text}) || ':' || {text}, '-')" for text in texts])


def _slots(levels: int, fanout: int) -> list[list[str]]:
    """The node columns of a pivot, level by level from the leaves up."""
    return [[f"n{level}_{slot}" for slot in range(fanout ** (levels - level))] for level in range(levels + 1)]


def _pivot(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per run of ``fanout ** levels`` nodes with a column per node and
    per inner node above them; ``n<levels>_0`` is the top one.

    A level at which a tree has one node left hands that node up unchanged.
    """
    columns = _slots(levels, fanout)
    size = len(columns[0])
    carried = {"n0": "node"} | ({"row": "row"} if "row" in nodes.columns else {})
    pivot = (nodes.groupBy("tree", "nodes", F.expr(f"place div {size}").alias("place"))
             .agg(*[F.expr(f"max(case when place % {size} = {i} then {value} end) as {name}_{i}")
                    for name, value in carried.items() for i in range(size)]))
    for level in range(levels):
        runs = [columns[level][i:i + fanout] for i in range(0, len(columns[level]), fanout)]
        pivot = pivot.selectExpr("*", *[
            f"case when {run[0]} is null or nodes <= {fanout ** level} then {run[0]} else {digest(*run)} end as {parent}"
            for run, parent in zip(runs, columns[level + 1])])
    return pivot


def _siblings(slot: int, fanout: int, levels: int) -> str:
    """What stands before and after a slot's own column in its run, level by level."""
    steps = []
    for level, columns in enumerate(_slots(levels, fanout)[:-1]):
        own = slot // fanout ** level
        first = own - own % fanout
        before, after = (", ".join(["''", *part]) for part in (columns[first:own], columns[own + 1:first + fanout]))
        steps.append(f"if(nodes > {fanout ** level}, named_struct('before', concat_ws({before}), 'after', concat_ws({after})), null)")
    return f"array_compact(array({', '.join(steps)}))"


def grow(leaves: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> list[DataFrame]:
    """Builds the trees over ``leaves`` and returns their pivots from the
    leaves up, as stored tables.

    A leaf has its ``tree``, the tree's number of leaves (``nodes``), its
    ``place`` from 0, its hash (``node``) and, if wanted, a ``row`` to carry.
    """
    size = fanout ** levels
    pivots, nodes = [], leaves
    while True:
        pivots.append(settled(_pivot(nodes, fanout, levels)))
        nodes = pivots[-1].select("tree", F.expr(f"(nodes + {size - 1}) div {size}").alias("nodes"), "place",
                                  F.col(f"n{levels}_0").alias("node"))
        if nodes.where("nodes > 1").isEmpty():
            return pivots


def tops(pivots: list[DataFrame], levels: int = LEVELS) -> DataFrame:
    """The last node of each tree: (``tree``, ``node``)."""
    return pivots[-1].select("tree", F.col(f"n{levels}_0").alias("node"))


def ways_up(pivots: list[DataFrame], above: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Every leaf (``tree``, ``place``, ``node``, ``row``) with ``steps``, the
    siblings on its way up, continued by those in ``above`` for its tree.

    Descends from the top: a run's slots share the steps above it, so each
    join has one row per run and not one per leaf.
    """
    size = fanout ** levels
    found = above.withColumn("place", F.lit(0).cast("long"))
    for pivot in reversed(pivots):
        carried = "row_0" in pivot.columns
        slots = ", ".join(f"if(n0_{i} is null, null, named_struct('slot', {i}, 'node', n0_{i}, {f"'row', row_{i}, " * carried}"
                          f"'own', {_siblings(i, fanout, levels)}))" for i in range(size))
        kept = [name for name in found.columns if name not in ("tree", "place", "steps", "node", "row")]
        found = (pivot.join(found.drop("node", "row"), ["tree", "place"])
                 .select("tree", "place", "steps", *kept, F.expr(f"explode(array_compact(array({slots}))) as at"))
                 .select("tree", (F.col("place") * size + F.col("at.slot")).alias("place"), *kept, "at.node",
                         *["at.row"] * carried, F.concat("at.own", "steps").alias("steps")))
    return found


def verified_manifest(docs: DataFrame, received: dict[str, str] | None = None, id: str = "doc_id", group: str = "lang",
                      columns: tuple[str, ...] = LEAF_COLUMNS, fanout: int = FANOUT) -> DataFrame:
    """Hashes a dataset to one root and checks every row against it.

    ``columns`` make up a row's leaf.  ``received`` names, for some of them,
    the column with the value as it arrived, which may differ from the one
    that was hashed.  Leaves ascend by ``id`` within each value of ``group``.

    Returns one row per input row: the id, ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (over all siblings on its way up),
    ``folded_root`` (what the row as received and those siblings give) and
    ``verified`` (whether that is the root).  Nulls are values of their own,
    in ids and groups too, and come first.  Rows that repeat an id are leaves
    of their own in the order of their hashes.  An empty table has no rows.
    """
    received = received or {}
    differs = " or ".join(f"not `{column}` <=> `{other}`" for column, other in received.items()) or "false"
    arrived = f"case when {differs} then {leaf(*[received.get(c, c) for c in columns])} end"
    # a prefix keeps the order of groups and sets a null one before an empty one
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = settled(docs.select(tree.alias("tree"), F.col(id).alias("id"), F.expr(leaf(*columns)).alias("node"), F.expr(arrived).alias("arrived")))
    leaves = in_order(hashed, "tree", F.col("id"), F.col("node")).select(
        "tree", F.col("members").alias("nodes"), F.col("rank").alias("place"), "node", F.struct("id", "arrived").alias("row"))
    trees = grow(leaves, fanout)
    subroots = in_order(settled(tops(trees).withColumn("all", F.lit(0))), "all", F.col("tree"))
    crown = grow(subroots.select(F.lit("").alias("tree"), F.col("members").alias("nodes"), F.col("rank").alias("place"), "node",
                                 F.struct(F.col("tree").alias("of")).alias("row")), fanout)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    start = tops(crown).select("tree", F.col("node").alias("root"), no_steps.alias("steps"))
    above = ways_up(crown, start, fanout).select(F.col("row.of").alias("tree"), "root", F.col("node").alias("subroot"), "steps")
    folded = f"aggregate(steps, coalesce(row.arrived, node), (node, step) -> {digest('step.before', 'node', 'step.after')})"
    siblings = "transform(steps, step -> step.before || step.after)"
    return (ways_up(trees, above, fanout)
            .select(F.col("row.id").alias(id), F.col("node").alias("leaf"), "subroot", "root", F.expr(digest(siblings)).alias("proof_sha256"),
                    F.expr(folded).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
