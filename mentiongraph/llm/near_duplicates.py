"""Near-duplicate documents by BagMinHash signatures.

A document is a multiset of five-word shingles. Two documents are linked if
their multisets overlap by at least ``SIMILARITY`` (weighted Jaccard). Signatures
find the candidates: each shingle runs Poisson processes over the levels of its
count, and each of ``COMPONENTS`` keeps the earliest point that falls to it, so
two signatures agree in a component with a chance equal to the similarity.
Bands of the signature gather candidates, whose texts are then compared.

Most edited copies are near to one original, which shares more bands than any of
them. So each document is first compared with the most popular one that it
meets. Only where a band still holds several classes are all its documents
compared with those outside its largest class, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentiongraph.llm.texts import WHITE_SPACE, Words, byte_class, mix, slices, text_bytes
from mentiongraph.operators.graph import component_labels
from mentiongraph.operators.skew import join_groups
from mentiongraph.sources.tables import IterationStore

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 7  # a pair at 0.8 meets in some band with a chance of 0.9986, one at 0.5 of 0.2
COMPONENTS = BANDS * ROWS
# Shingles of the texts in one block; a text counts as DOC_WEIGHT more, so a block has at most 2,000.
BLOCK, DOC_WEIGHT = 1_000_000, 500
_IN_WORD = byte_class(WHITE_SPACE)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and count, in order.

    A text of fewer than five words, but not none, is one shingle.
    """
    words = Words(*text_bytes(texts), _IN_WORD)
    hashes, inside = words.windows(SHINGLE)
    sizes = np.diff(words.first)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    for size in range(1, SHINGLE):
        at = words.first[short[sizes[short] == size]]
        whole = np.full(len(at), size, np.uint64)
        for k in range(size):
            whole = mix(whole, words.hash[at + k])
        hashes[at], inside[at] = whole, True
    doc, hashes = doc[inside], hashes[inside]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return doc[at], hashes[at], np.diff(np.append(at, len(doc)))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_docs: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``COMPONENTS`` times for each text.

    Levels [0, 1), [1, 2), [2, 4), [4, 8) ... each have a process whose rate is
    their width. A point has a time, a level and a component, all set by the
    shingle; it counts if its level is below the shingle's count. A process
    ends once its time is past every component of its text.
    """
    best = np.full((n_docs, COMPONENTS), np.inf)
    parts, low = [], 0
    while (own := np.flatnonzero(count > low)).size:
        parts.append((own, np.full(len(own), low)))
        low = low * 2 or 1
    if not parts:
        return best
    own, low = (np.concatenate(x) for x in zip(*parts))
    doc, count, width = doc[own], count[own], np.maximum(low, 1)
    state = mix(shingle[own], low.astype(np.uint64))
    time = np.zeros(len(own))
    while len(doc):
        state = mix(state, np.uint64(1))
        time = time - np.log(_uniform(state)) / (width * COMPONENTS)
        component = (mix(state, np.uint64(2)) >> np.uint64(32)) % np.uint64(COMPONENTS)
        level = low + (_uniform(mix(state, np.uint64(3))) * width).astype(np.int64)
        valid = level < count
        np.minimum.at(best, (doc[valid], component[valid].astype(np.int64)), time[valid])
        go = time < best.max(axis=1)[doc]
        doc, count, width, low, state, time = (x[go] for x in (doc, count, width, low, state, time))
    return best


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 4 << 20):
        doc, shingle, count = shingles(batch.column("text"))
        best = signatures(doc, shingle, count, len(batch)).view(np.uint64).reshape(len(batch), BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), best.shape[:2])
        for row in range(ROWS):
            key = mix(key, best[:, :, row])
        size = np.bincount(doc, count, len(batch)).astype(np.int64)
        some = size > 0
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(some * BANDS)]), pa.int32()), pa.array(key[some].ravel().view(np.int64))
        )
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), pa.array(size), lists], ["doc_id", "content", "size", "bands"])


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets given as sorted hashes and counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = int(np.minimum(a[1][i], b[1][j]).sum())
    either = int(a[1].sum() + b[1].sum()) - both
    return both / either if either else 0.0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are linked."""
    for whole in batches:
        for batch in slices(iter([whole]), "text", 2 << 20):
            # Many pairs share a text, which is then split once.
            sides = []
            for name in ("text", "other_text"):
                texts = batch.column(name).dictionary_encode()
                doc, shingle, count = shingles(texts.dictionary)
                edge = np.searchsorted(doc, np.arange(len(texts.dictionary) + 1))
                bags = [(shingle[a:b], count[a:b]) for a, b in zip(edge[:-1], edge[1:])]
                sides.append([bags[k] for k in texts.indices.to_pylist()])
            linked = pa.array([overlap(a, b) >= SIMILARITY for a, b in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(linked)


def linked_classes(rows: pa.Table) -> pa.Table:
    """``a, b``: classes with linked documents, where one ``asks`` and one ``answers``.

    A shingle that occurs n times counts as n different ones, so what two texts
    share is a product of 0/1 matrices.
    """
    doc, shingle, count = shingles(pa.concat_arrays(rows.column("text").chunks))
    label, asks, answers = (rows.column(c).to_numpy() for c in ("class", "asks", "answers"))
    size = np.bincount(doc, count, len(label))
    copy = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    doc, key = np.repeat(doc, count), mix(np.repeat(shingle, count), copy.astype(np.uint64))
    _, column, held = np.unique(key, return_inverse=True, return_counts=True)
    common = held[column] > 1
    doc, column = doc[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    from_, to = np.flatnonzero(asks), np.flatnonzero(answers)
    both = np.zeros((len(from_), len(to)))
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(label), width), np.float32)
        part[doc[a:b], column[a:b] - low] = 1
        both += part[from_] @ part[to].T
    near = both >= SIMILARITY * np.maximum(size[from_][:, None] + size[to] - both, 1)
    near &= label[from_][:, None] != label[to]
    i, j = np.nonzero(near)
    ends = np.sort(np.stack([label[from_[i]], label[to[j]]], axis=1), axis=1)
    return pa.table(dict(zip("ab", np.unique(ends, axis=0).T)), pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _star_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Each document and the most popular one that it shares a band with, if linked."""
    popular = members.groupBy("node").agg(F.sum("crowd").alias("popular"))
    leaders = members.join(popular, "node").groupBy("band").agg(F.max(F.struct("popular", "node", "size")).alias("leader"))
    # A link needs sizes within SIMILARITY of each other.
    alike = F.least("size", "leader.size") >= SIMILARITY * F.greatest("size", "leader.size")
    best = members.join(leaders, "band").where(alike).groupBy("node").agg(F.max("leader").alias("leader"))
    pairs = best.select(F.col("node").alias("a"), F.col("leader.node").alias("b")).where("a != b")
    for side, text in (("a", "text"), ("b", "other_text")):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(text)), side)
    return pairs.select("a", "b", "text", "other_text").mapInArrow(_compare, "a bigint, b bigint")


def _remaining_links(members: DataFrame, texts: DataFrame, store: IterationStore) -> DataFrame:
    """``a, b``: classes linked in bands that hold several; ``members`` have a ``class``."""
    weight = F.sum(F.col("size") + DOC_WEIGHT)
    of_class = members.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n"), weight.alias("weight"))
    blocks = lambda total: F.ceil(total / BLOCK).cast("int")
    bands = of_class.groupBy("band").agg(
        F.sum("n").alias("n"), F.sum("weight").alias("all"), F.max(F.struct("n", "class", "weight")).alias("main"), F.count(F.lit(1)).alias("classes")
    ).where("classes > 1")
    bands = store.save(bands.select("band", "n", F.col("main.class").alias("main"), blocks(F.col("all")).alias("wide"), blocks(F.col("all") - F.col("main.weight")).alias("high")))
    rows = join_groups(members, bands, "band", "n").withColumn("outside", F.col("class") != F.col("main"))
    # Blocks form a table: documents outside the main class deal its rows, all documents its columns.
    column, row = F.pmod(F.xxhash64("node"), F.col("wide")), F.pmod(F.xxhash64("node", F.lit(1)), F.col("high"))
    yes, no = F.lit(True), F.lit(False)

    def cells(n, cell, asks, answers):
        return F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.struct(cell(k).cast("bigint").alias("cell"), asks.alias("asks"), answers.alias("answers")))

    spread = F.when(F.col("wide") == 1, cells(F.lit(1), lambda k: k, F.col("outside"), yes)).otherwise(
        F.concat(
            cells(F.col("high"), lambda k: k * F.col("wide") + column, no, yes),
            F.when(F.col("outside"), cells(F.col("wide"), lambda k: row * F.col("wide") + k, yes, no)).otherwise(F.array()),
        )
    )
    dealt = rows.select("band", "node", "class", F.inline(spread)).join(texts, "node")
    return dealt.groupBy("band", "cell").applyInArrow(linked_classes, "a bigint, b bigint").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for each row: the least doc_id of its class.

    Classes are the connected components of the links found. Equal texts are
    one class; texts without words and rows without an id are alone (a null id
    has a null class). Rows of equal id with different texts may show in
    several classes. Other columns are ignored.

    Any two documents of a band are compared unless they are already of one
    class or of sizes too different for a link.
    """
    store = IterationStore(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("content", F.unhex(F.md5("text")))
    sketches = store.save(known.mapInArrow(_sketch, "doc_id bigint, content binary, size bigint, bands array<bigint>"))
    some = sketches.where("size > 0")
    # One node for each distinct text.
    first = some.groupBy("content").agg(F.min(F.struct("doc_id", "size", "bands")).alias("least"), F.count(F.lit(1)).alias("copies"))
    first = store.save(first.select(F.monotonically_increasing_id().alias("node"), "content", "copies", F.col("least.doc_id").alias("doc"), "least.size", "least.bands"))
    bands = first.select("node", "size", F.explode("bands").alias("band"))
    crowds = bands.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    members = store.save(bands.join(crowds, "band"))
    asked = first.join(members.select("node").distinct(), "node", "left_semi").select("node", "content", F.col("doc").alias("doc_id"))
    shared = store.save(known.join(asked, ["doc_id", "content"]).select("node", "text"))
    labels = store.save(component_labels(store.save(_star_links(members, shared))).withColumnsRenamed({"id": "node", "component": "class"}))
    members = store.save(members.join(labels, "node", "left").withColumn("class", F.coalesce("class", "node")))
    more = store.save(component_labels(store.save(_remaining_links(members, shared, store))))
    labels = members.select("node", "class").distinct().join(more.withColumnRenamed("id", "class"), "class", "left")
    labels = store.save(labels.select("node", F.coalesce("component", "class").alias("class")).join(first.select("node", "doc"), "node"))
    classes = store.save(labels.groupBy("class").agg(F.min("doc").alias("class_id"), F.count(F.lit(1)).alias("n")))
    named = join_groups(labels, classes, "class", "n").select("node", "class_id")
    named = store.save(first.select("node", "content", "copies", "doc").join(named, "node", "left").select("content", "copies", F.coalesce("class_id", "doc").alias("class_id")))
    found = join_groups(some.select("doc_id", "content"), named, "content", "copies").select("doc_id", "class_id")
    alone = sketches.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"))
    unread = texts.where("doc_id IS NULL OR text IS NULL").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.union(alone).union(unread)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with the least id of their class, with their columns.

    Rows without an id stay; so do all rows of an id that stays.
    """
    gone = near_duplicate_classes(docs).where("class_id < doc_id").select("doc_id").distinct()
    gone = IterationStore(docs.sparkSession, "near_duplicates").save(gone)
    return docs.join(gone, docs["doc_id"] == gone["doc_id"], "left_anti")
