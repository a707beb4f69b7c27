"""Ranked lexical search of a set of items over a whole corpus, in integer arithmetic.

Every task holds a block of documents as bitmaps: for an item, one bit per term says which of
its terms a document has. Documents with the same mask share an upper bound for their score, so
an item's masks are tried from the highest bound down until no further one can reach the best
documents found so far. Scores are exact; the bounds only decide what need not be scored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbeam.llm.licenses import normalised_words
from reelbeam.session import materialize

#: Items are searched in blocks of about this many bytes of text, which every task receives.
ITEM_BLOCK_BYTES = 8 << 20
#: Documents are scored in portions of at least this many, to keep the work in whole arrays.
PORTION = 256
_NO_ID = np.iinfo(np.int64).max
_HITS = "doc bigint, n bigint, terms array<int>, counts array<bigint>"
_BEST = "item int, doc bigint, score bigint"


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document (doc, text): ``n`` terms in all, and how often it has each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                words = normalised_words(text.as_py() or "")
                hits = Counter(map(vocabulary.get, words))
                hits.pop(None, None)
                sizes.append(len(words))
                terms.extend(hits.keys())
                counts.extend(hits.values())
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
                ],
                names=["doc", "n", "terms", "counts"],
            )

    return docs.mapInArrow(count, _HITS)


class Block:
    """A block of documents: which known terms they have and what each adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        lists = batch.column("terms")
        self.ids = batch.column("doc").fill_null(_NO_ID).to_numpy()
        self.bounds = lists.offsets.to_numpy().astype(np.int64)
        self.bounds -= self.bounds[0]
        self.terms = lists.flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy()
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        m = 10 + (90 * batch.column("n").to_numpy() * documents) // max(length, 1)
        self.adds = weights[self.terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m[owner]))
        # The same entries by term: which documents have it, and the most it adds in this block.
        order = np.argsort(self.terms, kind="stable")
        self.holders = owner[order]
        self.starts = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(self.most, self.terms, self.adds)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with any of ``terms``, grouped by which of them they have.

        Returns the documents in order of their group, the groups' first positions and the
        groups' highest possible scores, highest first.
        """
        bits = np.zeros((len(self.ids), len(terms) // 64 + 1), dtype=np.uint64)
        bound = np.zeros(len(self.ids), dtype=np.int64)
        for k, term in enumerate(terms.tolist()):
            holders = self.holders[self.starts[term] : self.starts[term + 1]]
            bits[holders, k // 64] |= np.uint64(1 << (k % 64))
            bound[holders] += self.most[term]
        some = np.flatnonzero(bound)
        order = some[np.lexsort((*bits[some].T, -bound[some]))]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (bits[order[1:]] != bits[order[:-1]]).any(axis=1)
        firsts = np.flatnonzero(new)
        return order, firsts, bound[order[firsts]]

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of ``docs``; ``wanted`` says which terms count."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.bounds[docs] - ends + sizes, sizes)
        sums = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[entries]], self.adds[entries], 0))])
        return sums[ends] - sums[ends - sizes]


def best_documents(hits: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """Each task's ``top`` documents for every item, as (item, doc, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]  # (score, -doc) heaps, the worst first
        for batch in batches:
            block = Block(batch, weights, documents, length)
            wanted = np.zeros(len(weights), dtype=bool)
            for terms, heap in zip(items, best, strict=True):
                order, firsts, bounds = block.masks(terms)
                wanted[terms] = True
                group, ends = 0, np.append(firsts[1:], len(order))
                while group < len(firsts) and (len(heap) < top or bounds[group] >= heap[0][0]):
                    start = firsts[group]
                    group = int(np.searchsorted(ends, min(start + PORTION, len(order)))) + 1
                    docs = order[start : ends[group - 1]]
                    scores = block.scores(docs, wanted)
                    if len(heap) == top:
                        keep = scores >= heap[0][0]
                        docs, scores = docs[keep], scores[keep]
                    if len(docs) > top:
                        first = np.lexsort((block.ids[docs], -scores))[:top]
                        docs, scores = docs[first], scores[first]
                    for entry in zip(scores.tolist(), (-block.ids[docs]).tolist(), strict=True):
                        heapq.heappush(heap, entry) if len(heap) < top else heapq.heappushpop(heap, entry)
                wanted[terms] = False
        rows = [(k, -doc, score) for k, heap in enumerate(best) for score, doc in heap if score > 0]
        item, doc, score = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array([None if d == _NO_ID else d for d in doc], pa.int64()), pa.array(score, pa.int64())],
            names=["item", "doc", "score"],
        )

    return hits.mapInArrow(search, _BEST)


def term_weight(documents: int, holders: int) -> int:
    """The weight of a term that ``holders`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def ranked_search(
    docs: DataFrame, items: DataFrame, top: int = 10, doc_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``top`` best documents for every item, as (``item_col``, rank, ``doc_col``, score).

    Terms are runs of letters and digits with A-Z lower-cased; characters beyond ASCII count as
    letters. Rare terms weigh more, repeats count ever less, and long documents are discounted.
    Equal scores rank by id, null ids last. Texts of rows that share an item id form one item.
    Null and empty texts have no terms: such documents are never found and such items find
    nothing. Repeated documents rank each. Empty tables give an empty result, and other columns
    are ignored.

    Documents stay where they are; each task passes on at most ``top`` of them per item. Items
    reach the tasks in blocks of bounded size, with one pass over the documents for each block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    sought = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    size = sought.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = sought.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        by_item: dict[object, set[bytes]] = {}
        for r in rows:
            by_item.setdefault(r["item"], set()).update(normalised_words(r["text"]))
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*by_item.values())))}
        hits = materialize(term_counts(texts, vocabulary).where("n > 0"), "term_counts")
        documents, length = hits.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, holders in hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = term_weight(documents, holders)
        terms = [np.array(sorted(vocabulary[t] for t in words), dtype=np.int64) for words in by_item.values()]
        names = spark.createDataFrame(list(enumerate(by_item)), f"item int, name {sought.schema['item'].dataType.simpleString()}")
        best = best_documents(hits, terms, weights, documents, length, top).join(F.broadcast(names), "item").drop("item")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(F.col("name").alias(item_col), "rank", F.col("doc").alias(doc_col), "score")
    )
