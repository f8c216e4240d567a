"""Exact duplicates by naming blocks of text.

A text, without its ASCII white space, is cut into blocks of fixed size.
Blocks are sorted, and equal blocks at the same place get the same integer
name: the smallest number of a row that has this block there.  Two names
that stand side by side are then a block of their own and named the same
way, until each document has one name.  Equal names mean equal texts, since
blocks and names are compared in full and no hash decides.

All steps are DataFrame operations.  A block that many documents share is
reduced to one row per task before the shuffle that names it, and the join
that hands out names is an ordinary one, which adaptive execution splits
where a block is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tables import KEY, documents, keep_chosen, settled

BLOCK_BYTES = 8192
WHITE_SPACE = " \t\n\v\f\r"


def _packed(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _blocks(text: Column, size: int) -> Column:
    """The UTF-8 bytes of a text in blocks; the empty text has one, empty."""
    octets = text.cast("binary")
    last = F.greatest(F.octet_length(octets) - 1, F.lit(0)) / size
    return F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(octets, i * size + 1, F.lit(size)))


def _named(rows: DataFrame, *content: str) -> DataFrame:
    """Adds ``name``: the smallest row number among rows with the same content."""
    names = rows.groupBy(*content).agg(F.min("row").alias("name"))
    return rows.join(names, [*content])


def text_identities(docs: DataFrame, id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: ``row``, a number of its own, ``id``,
    ``identity``, which only equal texts share, and the text's ``length`` in
    code points and ``digest`` (SHA-256 in hex, without white space).  Ids may
    be null or repeat."""
    whole = F.coalesce(F.col(text), F.lit(""))
    packed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.char_length(whole).alias("length"),
        _packed(whole).alias("packed"))
    cut = packed.select("row", "id", "length", F.sha2(F.col("packed").cast("binary"), 256).alias("digest"),
                        _blocks(F.col("packed"), block_bytes).alias("blocks"))
    rows = cut.select("row", "id", "length", "digest", F.size("blocks").alias("width"), F.posexplode("blocks").alias("place", "block"))
    level = settled(_named(rows, "width", "place", "block").drop("block"))
    done = []
    while True:
        done.append(level.where("width = 1").select("row", "id", F.col("name").alias("identity"), "length", "digest"))
        level = level.where("width > 1")
        if level.isEmpty():
            break
        pairs = (level.groupBy("row", "id", "length", "digest", F.ceil(F.col("width") / 2).cast("int").alias("width"),
                               F.floor(F.col("place") / 2).cast("int").alias("place"))
                 .agg(F.min_by("name", "place").alias("left"),
                      F.max(F.when(F.col("place") % 2 == 1, F.struct("place", "name"))).alias("right")))
        pairs = pairs.select("row", "id", "length", "digest", "width", "place", "left", F.col("right").isNotNull().alias("paired"),
                             F.coalesce("right.name", "left").alias("right"))
        level = settled(_named(pairs, "width", "place", "left", "paired", "right").drop("left", "paired", "right"))
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups documents whose texts are equal without ASCII white space.

    Of a group, the row with the longest original text stays, then the one
    with the smallest id; rows without an id come last.  Returns one row per
    input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  A null text counts as empty.  Rows are told apart even
    if they repeat an id or have none, and one row of each group is kept.
    """
    found = settled(text_identities(docs, id, text, block_bytes))
    best = (found.groupBy("identity")
            .agg(F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("nameless"), "id", "row")).alias("best"),
                 F.count("*").alias("group_size")))
    return found.join(best, "identity").select(
        F.col("id").alias(id), F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps one document of each group of equal texts, whether or not ids
    repeat or are missing."""
    return keep_chosen(docs, lambda keyed: exact_duplicates(keyed, id=KEY).where("kept"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(documents(spark, data_dir))
