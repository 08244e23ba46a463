"""Documents with identical texts, found without shuffling those that have no copy.

The first pass counts how many texts fall on each cell of a Bloom filter and keeps the cells hit more than
once.  The second pass tests every text against them: a text with a cell of its own has no copy and passes
straight through, the others are grouped by their digest.  The filter can only take a single text for a
repeated one, never the other way round, so the result is exact.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import cut_lineage, read_table

BLOCK_CELLS = 32_768  # cells of one bitmap, as the bitmap functions make them: 4 KB
CELLS_PER_TEXT = 16
MAX_BLOCKS = 16_384
LARGE_GROUPS = 1_000


def _cells(blocks: int) -> list[Column]:
    """Block and two places within it for a digest, from disjoint bits of one hash."""
    hashed = F.xxhash64("digest")
    block = F.pmod(F.shiftrightunsigned(hashed, 30), F.lit(blocks)).cast("int").alias("block")
    places = [F.shiftrightunsigned(hashed, 15 * i).bitwiseAND(F.lit(BLOCK_CELLS - 1)).cast("int") for i in (0, 1)]
    return [block, F.array(*places).alias("places")]


def _is_set(bitmap: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1


def repeated_cells(digests: DataFrame, blocks: int) -> DataFrame:
    """Bloom filter (block, bitmap) of the cells that more than one row of ``digests`` falls on."""
    cells = digests.select(*_cells(blocks)).select("block", F.explode("places").alias("place"))
    hit = cells.groupBy("block", "place").agg(F.count("*").alias("n")).where("n > 1")
    return hit.groupBy("block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("bitmap"))


def exact_copies(docs: DataFrame, max_blocks: int = MAX_BLOCKS, large_groups: int = LARGE_GROUPS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are identical; null counts as an empty text.

    Returns, for each row, doc_id, keep_id (the largest doc_id of its group), group_size (rows), kept and
    text_sha256.  Exactly one row of each group is kept: of several rows with the largest doc_id, any one.
    A null doc_id is smaller than all others.  Other columns are ignored, and no rows give no rows.

    The filter is broadcast and takes at most ``max_blocks`` times 4 KB.  From about one text per 16 cells on
    it lets ever more single texts through to the grouping, which costs time but changes no result.  Groups
    that hold at least one in ``large_groups`` of all rows, which are at most so many, are broadcast to their
    rows, so a text repeated in a large part of the corpus is never gathered in one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = docs.select(
        F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")
    )
    digests = cut_lineage(digests, "text_digests")
    total = digests.count()
    blocks = min(max_blocks, total * CELLS_PER_TEXT // BLOCK_CELLS + 1)

    repeated = F.broadcast(cut_lineage(repeated_cells(digests, blocks), "repeated_cells"))
    places = [F.col("places")[i] for i in (0, 1)]
    possible = F.coalesce(_is_set(F.col("bitmap"), places[0]) & _is_set(F.col("bitmap"), places[1]), F.lit(False))
    tested = digests.select("*", *_cells(blocks)).join(repeated, "block", "left").select(*digests.columns, possible.alias("possible"))
    single = tested.where("not possible").select("doc_id", "digest", "row", F.struct("doc_id", "row").alias("keep"), F.lit(1).cast("long").alias("group_size"))

    candidates = tested.where("possible").drop("possible")
    groups = candidates.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    groups = cut_lineage(groups, "text_groups")
    is_large = F.col("group_size") * large_groups >= total
    large = F.broadcast(groups.where(is_large))
    in_large = candidates.join(large, "digest")
    in_others = candidates.join(large, "digest", "left_anti").join(groups.where(~is_large), "digest")

    return single.unionByName(in_large).unionByName(in_others).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of identical texts it belongs to."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
