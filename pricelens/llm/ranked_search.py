"""Rank documents for many queries at once by the words they share.

Terms are dealt to owners.  Bundles of queries travel from owner to owner, each time meeting the posting
lists of that owner's terms for one block of documents, and carry along what every document has scored so
far.  Scores are integers, so the order of the owners does not matter; after the last one the best are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.llm.keyfilter import key_bitmap, maybe_in
from pricelens.llm.words import distinct, hashed_words, lists
from pricelens.sources.storage import ensure_checkpoint_dir

OWNERS = 3
BUNDLE = 256  # queries that travel together
BLOCK = 8192  # documents scored in one go
# A term is a run of letters, digits and characters beyond ASCII.
_GAPS = np.ones(256, bool)
_GAPS[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = False

POSTINGS = "block long, term long, places array<int>, counts array<int>, ids array<long>"
SCORES = "bundle long, block long, item_id long, places array<int>, scores array<long>, ids array<long>"


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end of the last one."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))


def _split(bounds: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the different terms of each query, as 64-bit hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [distinct(words) for part in hashed_words(batch.column(1), True, _GAPS) for _, words in part.texts()]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(terms)], ["item_id", "terms"])

    return (queries.select("item_id", "text").mapInArrow(read, "item_id long, terms array<long>")
            .select("item_id", F.explode("terms").alias("term")).distinct())


def posting_lists(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``POSTINGS``: for each block of documents, where the ``terms`` stand and how often.

    One more row a block, without a term, has the ids of its documents and how many terms each holds.
    A few terms that are not wanted may slip in.
    """
    wanted = key_bitmap(terms, "term")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, BLOCK) for k in range(0, whole.num_rows, BLOCK)):
                found, lengths = [np.zeros((3, 0), np.int64)], np.zeros(batch.num_rows, np.int64)
                for part in hashed_words(batch.column(1), True, _GAPS):
                    sizes = np.diff(part.bounds)
                    lengths[part.first:part.first + len(sizes)] = sizes
                    hit = maybe_in(wanted.value, part.hashes)
                    term, place = part.hashes[hit].view(np.int64), np.repeat(np.arange(len(sizes)) + part.first, sizes)[hit]
                    order = np.lexsort((term, place))
                    term, place = term[order], place[order]
                    new = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (place[1:] != place[:-1])))[:len(term)])
                    found.append(np.stack([term[new], place[new], np.diff(np.append(new, len(term)))]))
                term, place, count = np.concatenate(found, axis=1)
                order = np.argsort(term, kind="stable")
                bounds = _runs(term[order])
                ids, n = batch.column(0).to_numpy(), len(bounds) - 1
                at = np.concatenate((bounds, [bounds[-1] + len(ids)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n + 1, ids[0])), pa.array([*term[order][bounds[:-1]].tolist(), None], pa.int64()),
                     _split(at, np.concatenate((place[order], np.arange(len(ids)))), pa.int32()),
                     _split(at, np.concatenate((count[order], lengths)), pa.int32()),
                     _split(np.array([*[0] * (n + 1), len(ids)]), ids, pa.int64())],
                    ["block", "term", "places", "counts", "ids"])

    return docs.select("doc_id", "text").mapInArrow(index, POSTINGS)


def _score(best: int | None):
    """Add an owner's posting lists to the scores of one bundle and block; after the last owner, keep the ``best``."""
    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        totals: dict[int, np.ndarray] = {}
        items = carried.column("item_id").to_pylist()
        home = items.index(None)  # the documents themselves
        ids, room = (carried.column(c)[home].values.to_numpy() for c in ("ids", "scores"))
        for item, places, scores in zip(items, carried.column("places"), carried.column("scores")):
            if item is not None:
                totals[item] = np.zeros(len(ids), np.int64)
                totals[item][places.values.to_numpy()] = scores.values.to_numpy()
        for items, weight, places, counts in zip(*(postings.column(c) for c in ("items", "weight", "places", "counts"))):
            places, counts = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            gain = weight.as_py() * (1_000_000_000 * counts // (1000 * counts + 20 * room[places]))
            for item in items.as_py():
                if item not in totals:
                    totals[item] = np.zeros(len(ids), np.int64)
                totals[item][places] += gain
        kept = [np.flatnonzero(total) for total in totals.values()]
        if best is not None:
            kept = [at[np.lexsort((ids[at], -total[at]))[:best]] for at, total in zip(kept, totals.values())]
        scores = [total[at] for at, total in zip(kept, totals.values())]
        owned = [ids[at] for at in kept] if best is not None else [ids[:0]] * len(kept)
        if best is None:
            kept, scores, owned = [*kept, np.arange(0)], [*scores, room], [*owned, ids]
        items = [*totals, None][:len(kept)]

        def column(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
            return _split(np.cumsum([0, *map(len, values)]), np.concatenate([np.zeros(0, np.int64), *values]), kind)

        bundle, block = (pa.array([carried.column(c)[0].as_py()] * len(items), pa.int64()) for c in ("bundle", "block"))
        return pa.table({"bundle": bundle, "block": block, "item_id": pa.array(items, pa.int64()), "places": column(kept, pa.int32()),
                         "scores": column(scores, pa.int64()), "ids": column(owned, pa.int64())})

    return add


def search_documents(docs: DataFrame, queries: DataFrame, best: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each query, equal scores by ``doc_id``.

    ``docs`` needs ``doc_id`` (unique long) and ``text``, ``queries`` needs ``item_id`` (long) and ``text``;
    other columns are ignored, whatever their names.  A-Z are folded to lower case.  A term weighs more the
    fewer documents hold it, and counts for less in long documents and when repeated.  Only documents with a
    score above 0 are returned.  NULL texts have no terms; rows of one ``item_id`` are one query, and rows
    without an ``item_id`` none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    terms = query_terms(queries.filter("item_id is not null")).checkpoint()
    postings = posting_lists(docs, terms.select("term").distinct()).checkpoint()
    blocks = postings.filter("term is null")
    total = blocks.select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0).alias("texts"), F.sum("n").alias("terms")).first()
    texts, length = total["texts"], max(1, total["terms"] or 0)

    held = postings.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("texts"))
    weight = F.floor(F.lit(1000.0) * F.log(F.lit(2.0 * texts + 2) / (2 * F.col("texts") + 1)))
    bundles = max(1, -(-terms.select("item_id").distinct().count() // BUNDLE))
    weighted = (terms.join(held, "term").select("term", "item_id", weight.alias("weight")).filter("weight > 0")
                .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"), "term")
                .agg(F.first("weight").alias("weight"), F.collect_list("item_id").alias("items"))
                .withColumn("owner", F.pmod(F.xxhash64("term"), F.lit(OWNERS))).checkpoint())

    carried = (blocks.withColumn("scores", F.expr(f"transform(counts, n -> 50L + (50L * {texts} * n) div {length}L)"))
               .select(F.explode(F.expr(f"sequence(0L, {bundles - 1}L)")).alias("bundle"), F.col("block").alias("block"),
                       F.lit(None).cast("long").alias("item_id"), F.array().cast("array<int>").alias("places"), "scores", "ids"))
    for owner in range(OWNERS):
        owned = (postings.join(weighted.filter(F.col("owner") == owner), "term")
                 .select("bundle", "block", "items", "weight", "places", "counts"))
        carried = (carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
                   .applyInArrow(_score(best if owner == OWNERS - 1 else None), SCORES))
    rank = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (carried.select("item_id", F.inline(F.arrays_zip(F.col("ids").alias("doc_id"), F.col("scores").alias("score"))))
            .withColumn("rank", rank).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))
