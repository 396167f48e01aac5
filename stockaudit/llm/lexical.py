"""Ranked lexical search of many items at once, by pipelined term partitioning.

Documents are inverted in blocks: for each term of a block, the documents that
hold it, how often, and their lengths. The terms are dealt to owners, rare ones
first. Items travel in bundles through the owners, one stage after the other, and
carry a sparse list of scores per document. Each owner adds what its terms
contribute; after the last one a block's best documents are final.

Scores only grow, so the k-th best score of an item after a stage is a bar for its
result. A document whose score and whose share of all terms still to come stay
below the bar is dropped, which never changes a result.

A task holds one bundle and one block, both of bounded size, however frequent a
term is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockaudit.functions.joins import materialize, stored

K = 10
# Digits, ASCII letters and everything beyond ASCII make up a term.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same for UTF-8 bytes: what separates terms becomes a space.
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Documents and words after which a block is complete, and items in a bundle.
BLOCK_DOCS = 8_192
BLOCK_WORDS = 1_000_000
BUNDLE_ITEMS = 256
# Shares of the documents that hold a term from which on a later owner has it.
OWNERS = (1 / 256, 1 / 16)

# No document gains more than this for one unit of a term's weight.
MOST = 1_000_000
# Bytes of item terms that are sent to all tasks; more of them are shuffled.
BROADCAST_BYTES = 64 << 20

POSTINGS = "block long, term string, docs array<int>, times array<int>, sizes array<int>, ids array<long>"
SCORES = "bundle int, block long, item_id long, docs array<int>, scores array<long>, heads array<long>"


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_BYTES).split()


class Block:
    """Documents to be inverted together, each word kept as a number."""

    def __init__(self, number: int):
        self.number, self.ids, self.codes = number, [], []
        self.words: dict[bytes, int] = {}
        self.n_words = 0

    def add(self, doc_id: int, found: list[bytes]) -> None:
        words = self.words
        self.ids.append(doc_id)
        self.codes.append(np.array([words.setdefault(t, len(words)) for t in found], dtype=np.int32))
        self.n_words += len(found)

    def postings(self) -> pd.DataFrame:
        """A row per term with its documents, numbered by id, its number in them and
        their lengths; and one row for the term ``''`` with all ids and lengths."""
        order = np.argsort(self.ids, kind="stable")
        sizes = np.array([len(self.codes[i]) for i in order], dtype=np.int32)
        places = np.concatenate([self.codes[i] for i in order]).astype(np.int64) * len(order)
        places += np.repeat(np.arange(len(order)), sizes)
        places, times = np.unique(places, return_counts=True)
        code, doc = np.divmod(places, len(order))
        cuts = np.flatnonzero(np.diff(code)) + 1
        columns = {"docs": doc.astype(np.int32), "times": times.astype(np.int32), "sizes": sizes[doc]}
        rows = pd.DataFrame({name: np.split(values, cuts) for name, values in columns.items()})
        rows["term"] = [t.decode() for t in self.words]
        rows["ids"] = None
        whole = pd.DataFrame({"term": [""], "docs": [None], "times": [None], "sizes": [sizes], "ids": [np.array(self.ids)[order]]})
        return pd.concat([whole, rows]).assign(block=self.number)[["block", "term", "docs", "times", "sizes", "ids"]]


def _inverter():
    def inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if found := terms(text):
                    block.add(doc_id, found)
                if len(block.ids) >= BLOCK_DOCS or block.n_words >= BLOCK_WORDS:
                    yield block.postings()
                    block = Block(block.number + 1)
        if block.ids:
            yield block.postings()

    return inverted


def _stage(k: int, last: bool, n_docs: int, n_terms: int):
    """One owner's work on a bundle and a block: add the contributions of its terms
    to the scores that the bundle brings along."""

    def add(held: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        keys = (held if len(held) else postings)[["bundle", "block"]].iloc[0]
        size = 1 + max((int(d.max()) for d in (*held["docs"], *postings["docs"]) if len(d)), default=0)
        scores = {}
        for item, docs, values in zip(held["item_id"], held["docs"], held["scores"], strict=True):
            scores[item] = np.zeros(size, np.int64)
            scores[item][docs] = values
        needed, outside = {}, {}
        for items, least in zip(postings["items"], postings["least"], strict=True):
            needed.update(zip(items, least, strict=True))
        for item, least in needed.items():
            before = scores.setdefault(item, np.zeros(size, np.int64))
            if least > 0:
                outside[item] = before < least
        for docs, times, sizes, items, weights in zip(
            *(postings[c] for c in ("docs", "times", "sizes", "items", "weights")), strict=True
        ):
            length = 100 - 75 + 75 * sizes.astype(np.int64) * n_docs // n_terms
            gains = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * length)
            for item, weight in zip(items, weights, strict=True):
                scores[item][docs] += weight * gains
        rows = []
        for item, values in scores.items():
            if item in outside:
                values[outside[item]] = 0
            docs = np.flatnonzero(values)
            best = docs[np.argsort(-values[docs], kind="stable")[:k]]
            if last:
                docs = best
            if len(docs):
                rows.append((*keys, item, docs.astype(np.int32), values[docs], values[best]))
        return pd.DataFrame(rows, columns=["bundle", "block", "item_id", "docs", "scores", "heads"])

    return add


def _asked(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and ``times`` for every term of the items."""
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    named = items.select("item_id", "text").filter(F.col("item_id").isNotNull()).distinct()
    return named.select("item_id", F.explode(found).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("times"))


def ranked(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id``, ``text``) with the highest scores
    for each of ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1,
    ``doc_id``, ``score``. Equal scores go by ``doc_id``; only scores above 0 count.

    A term's weight falls with the share of documents that hold it. Its
    contribution grows with its number in the document, ever more slowly, and falls
    with the document's length. A term that an item repeats counts each time.

    Texts that are null or without a term take no part, nor do rows without an id.
    Documents that share an id are ranked one by one. Of items that share an id
    equal texts count once, different ones together. Without documents or items the
    result is empty."""
    named = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    asked = materialize(_asked(items))
    size = asked.agg(F.count_distinct("item_id").alias("items"), F.sum(F.octet_length("term") + 100).alias("bytes")).first()
    bundles = max(1, -(-size["items"] // BUNDLE_ITEMS))

    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if (size["bytes"] or 0) <= BROADCAST_BYTES else df

    wanted = asked.select("term").distinct().union(docs.sparkSession.createDataFrame([("",)], "term string"))
    index = stored(named.mapInPandas(_inverter(), POSTINGS).join(sized(wanted), "term", "left_semi"))
    blocks = index.filter("term = ''").select("block", "ids", "sizes")
    words = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    total = blocks.agg(F.sum(F.size("ids")).alias("docs"), F.sum(words).alias("terms")).first()
    n_docs, n_terms = total["docs"] or 0, total["terms"] or 1

    held_by = index.filter("term != ''").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNERS)
    to_come = Window.partitionBy("item_id").orderBy(F.desc("owner"))
    travelling = materialize(
        asked.join(held_by, "term")
        .withColumns({"weight": F.col("times") * weight, "owner": owner})
        .withColumn("rest", F.sum(F.col("weight") * MOST).over(to_come))
        .withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int"))
        .select("bundle", "item_id", "term", "owner", "weight", "rest")
    )

    scores = docs.sparkSession.createDataFrame([], SCORES)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"))
    for stage in range(len(OWNERS) + 1):
        bars = (
            scores.select("item_id", F.explode("heads").alias("score"))
            .withColumn("at", F.row_number().over(by_score)).filter(F.col("at") <= k)
            .filter(F.col("at") == k).select("item_id", F.col("score").alias("bar"))
        )
        request = F.struct("item_id", "weight", F.greatest(F.col("bar") - F.col("rest"), F.lit(0)).alias("least"))
        requests = (
            travelling.filter(F.col("owner") == stage).join(bars, "item_id", "left")
            .groupBy("bundle", "term").agg(F.collect_list(request).alias("asked"))
            .select("bundle", "term", F.col("asked.item_id").alias("items"),
                    F.col("asked.weight").alias("weights"), F.col("asked.least").alias("least"))
        )
        postings = index.drop("ids").join(sized(requests), "term").groupBy("bundle", "block")
        last = stage == len(OWNERS)
        scores = scores.groupBy("bundle", "block").cogroup(postings).applyInPandas(_stage(k, last, n_docs, n_terms), SCORES)
        if not last:
            scores = materialize(scores)

    best = scores.select("item_id", "block", F.explode(F.arrays_zip("docs", "scores")).alias("found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        best.join(blocks, "block")
        .select("item_id", F.get("ids", F.col("found.docs")).alias("doc_id"), F.col("found.scores").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
