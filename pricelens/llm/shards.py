"""Place documents on shards by weighted hash draws down a tree of regions, racks and shards.

At each level every branch draws a number from the document's key and its own name, scaled by its
weight, and the best draw wins.  A branch's draws depend on nothing but itself, so a change of weight
moves documents only into or out of the branches whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.numbering import number_within

Tree = dict[str, dict[str, dict[int, float]]]  # region -> rack -> shard -> weight


def even_tree(shards: int, rack_size: int = 4, region_size: int = 8) -> Tree:
    """``shards`` shards of equal weight, filled into racks and regions in order."""
    tree: Tree = {}
    for s in range(shards):
        rack = tree.setdefault(f"region{s // region_size}", {}).setdefault(f"rack{s // rack_size}", {})
        rack[s] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own, so that documents only move into it."""
    return tree | {f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _draw(key: str, name: str, weight: float) -> Column:
    """The logarithm of an even random number, divided by the weight: the largest wins in proportion."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(name), F.col(key)), 12)
    return F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(weight)


def _winner(key: str, weights: dict[str, float]) -> Column:
    draws = [F.struct(_draw(key, name, w).alias("draw"), F.lit(name).alias("name")) for name, w in weights.items() if w > 0]
    return F.array_max(F.array(*draws))["name"]


def _choose(chosen: Column, options: dict[str, Column]) -> Column:
    out = F.lit(None)
    for name, value in options.items():
        out = F.when(chosen == name, value).otherwise(out)
    return out


def place(rows: DataFrame, key: str, tree: Tree, name: str) -> DataFrame:
    """Add the int column ``name``: the shard drawn for the long column ``key`` (never NULL)."""
    racks = {r: {k: sum(shards.values()) for k, shards in branch.items()} for r, branch in tree.items()}
    region = _winner(key, {r: sum(branch.values()) for r, branch in racks.items()})
    rows = rows.withColumn("_region", region)
    rows = rows.withColumn("_rack", _choose(F.col("_region"), {r: _winner(key, branch) for r, branch in racks.items()}))
    leaves = {k: _winner(key, {str(s): w for s, w in shards.items()}) for branch in tree.values() for k, shards in branch.items()}
    return rows.withColumn(name, _choose(F.col("_rack"), leaves).cast("int")).drop("_region", "_rack")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard, a gapless slot in it, and the shard it would have with one shard more.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored, whatever their
    names.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more; 1 for NULL),
    ``text_crc32`` (0 for NULL or empty), ``shard``, ``slot`` and ``grown_shard``.  The place depends on
    ``doc_id`` and the number of shards only, so equal texts may part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    tree = even_tree(shards)
    rows = place(place(rows, "doc_id", tree, "shard"), "doc_id", with_new_shard(tree, shards), "grown_shard")
    return number_within(rows, "shard", "slot")
