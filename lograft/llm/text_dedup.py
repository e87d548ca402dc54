"""Near-duplicate documents by weighted MinHash of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.words import BASE, U64, in_batches, mix, run_hashes, split_words
from lograft.operators.graph import connected_components
from lograft.session import stored

SHINGLE = 5
BANDS, ROWS = 30, 6
SIZE = BANDS * ROWS
#: Rows after each one in a bucket that it is compared with, where a bucket holds several groups.
NEAR = 4
#: Characters on each side of a comparison of all texts with all, and columns of its tables of shingles.
SIDE, WIDE = 1 << 20, 1 << 12


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, hash, count`` of the distinct word shingles of each text.

    A text of one to four words has one shingle, all its words; a text
    without words has none.
    """
    w = split_words(texts)
    text = w.text_of()
    runs = run_hashes(w.hashes, SHINGLE)
    whole = text[: len(runs)] == text[SHINGLE - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    text, runs = text[: len(runs)][whole], runs[whole]
    for i in np.flatnonzero((np.diff(w.first) > 0) & (np.diff(w.first) < SHINGLE)):
        words = w.hashes[w.first[i] : w.first[i + 1]]
        text, runs = np.append(text, i), np.append(runs, run_hashes(words, len(words)) ^ U64(len(words)))
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])])) if len(text) else np.zeros(0, dtype=int)
    return text[new], runs[new], np.diff(np.append(new, len(text)))


def signatures(n: int, text: np.ndarray, item: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted MinHash: equal entries of two rows are as frequent as the bags are similar.

    Every unit of weight of an item is a Poisson process that throws points at
    random entries; an entry keeps its earliest point.  Units are handled in
    blocks that double in width (1, 2, 3-4, 5-8 ...): a block's process runs
    at the speed of all its units and each point picks one of them, which
    counts only up to the item's weight.  Points are drawn in order of time
    and only until every entry of a text has one, so a long text costs little
    more than one draw per item.
    """
    out = np.zeros((n, SIZE), dtype=U64)
    if not len(text):
        return out
    depth = np.ceil(np.log2(weight)).astype(int) + 1
    row = np.repeat(np.arange(len(text)), depth)
    block = np.arange(len(row)) - np.repeat(np.cumsum(depth) - depth, depth)
    low = np.where(block > 0, 2.0 ** (block - 1), 0.0)  # units below the block
    width = np.maximum(low, 1.0)
    seed = mix(item[row] + block.astype(U64) * U64(0xD6E8FEB86659FD93))
    owner, most = text[row], weight[row]
    total = np.bincount(text, weights=weight, minlength=n)
    limit = SIZE * (np.log(SIZE) + 5.0) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        time = np.full(n * SIZE, np.inf)
        found = np.zeros(n * SIZE, dtype=U64)
        now = np.flatnonzero(todo[owner])
        clock, step = np.zeros(len(now)), 0
        while len(now):
            step += 1
            draw = mix(seed[now] + U64(step * 0x9E3779B97F4A7C15 % 2**64))
            clock -= np.log(((draw >> U64(11)).astype(float) + 1) / 2.0**53) / width[now]
            going = clock <= limit[owner[now]]
            now, clock, draw = now[going], clock[going], draw[going]
            pick = mix(draw)
            unit = low[now] + 1 + np.floor((pick >> U64(32)).astype(float) / 2.0**32 * width[now])
            hit = unit <= most[now]
            entry = owner[now][hit] * SIZE + ((pick[hit] & U64(0xFFFFFFFF)) % U64(SIZE)).astype(int)
            when, what = clock[hit], pick[hit]
            np.minimum.at(time, entry, when)
            first = time[entry] == when
            found[entry[first]] = what[first]
        filled = np.isfinite(time).reshape(n, SIZE).all(axis=1)
        done = todo & filled
        out[done] = found.reshape(n, SIZE)[done]
        todo &= ~filled
        limit *= 2
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=U64), parts.shape[:2])
    for j in range(ROWS):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return keys


def band_orders(signature: np.ndarray) -> np.ndarray:
    """For each band, 32 bits of the entries after it: texts that agree there stand together in the band's bucket."""
    after = np.roll(signature, -ROWS, axis=1).reshape(len(signature), BANDS, ROWS)[:, :, :4]
    return (after & U64(0xFF)).astype(np.uint8).reshape(len(signature), -1).view(">u4").astype(np.uint32).view(np.int32)


def bag_similarity(a: list[str], b: list[str]) -> np.ndarray:
    """The weighted Jaccard similarity of the shingles of each pair of texts."""
    text, item, count = shingles([*a, *b])
    n = len(a)
    pair = text % n
    order = np.lexsort((item, pair))
    pair, item, count = pair[order], item[order], count[order]
    total = np.bincount(pair, weights=count, minlength=n)
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (item[1:] == item[:-1]))
    shared = np.bincount(pair[both], weights=np.minimum(count[both], count[both + 1]), minlength=n)
    return shared / np.maximum(total - shared, 1)


def _sign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        texts = part["text"].to_pylist()
        for some in in_batches(texts):
            batch = texts[some]
            text, item, count = shingles(batch)
            signature = signatures(len(batch), text, item, count)
            keys, orders = band_keys(signature).view(np.int64), band_orders(signature)
            worded = np.bincount(text, minlength=len(batch)) > 0
            ids = part["doc_id"].slice(some.start, len(batch))
            yield pa.record_batch({
                "doc_id": ids,
                "content": pa.array([hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in batch], pa.binary()),
                "keys": pa.array([k if w else None for k, w in zip(keys, worded, strict=True)], pa.list_(pa.int64())),
                "orders": pa.array([o if w else None for o, w in zip(orders, worded, strict=True)], pa.list_(pa.int32())),
            })


def _neighbours(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row of sorted buckets with the one before it."""
    last = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for part in parts:
        key = np.concatenate([last[0], part["key"].to_numpy()])
        doc = np.concatenate([last[1], part["doc"].to_numpy()])
        same = np.flatnonzero(key[1:] == key[:-1])
        yield pa.record_batch({"a": doc[same], "b": doc[same + 1]})
        last = key[-1:], doc[-1:]


def _across(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row of sorted buckets with the few before it that are in other groups."""
    names = ("key", "doc", "group")
    last = {c: np.zeros(0, dtype=np.int64) for c in names}
    for part in parts:
        rows = {c: np.concatenate([last[c], part[c].to_numpy()]) for c in names}
        new = len(last["key"])
        for step in range(1, NEAR + 1):
            at = np.arange(max(step, new), len(rows["key"]))
            at = at[(rows["key"][at] == rows["key"][at - step]) & (rows["group"][at] != rows["group"][at - step])]
            a, b = rows["doc"][at - step], rows["doc"][at]
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        last = {c: rows[c][-NEAR:] for c in names}


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, each with its own group."""
    placed = members.join(groups, "doc", "left").select("key", "order", "doc", F.coalesce("component", "doc").alias("group"))
    several = placed.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    return placed.join(several.select("key"), "key")


def _cells(sized: DataFrame) -> DataFrame:
    """Deal each mixed bucket (``key, doc, group, size``) into cells in which its texts of different groups meet.

    Of two texts in different groups, one at least lies outside the largest
    group.  So those outside are the left side of a bucket and all its texts are
    the right one; both are cut into parts of about ``SIDE`` characters, and each
    left part meets each right part in a cell.  Of buckets with the same
    documents, one is enough.
    """
    parts = sized.groupBy("key", "group").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64("doc", F.lit(i))).alias(f"mark{i}") for i in (0, 1)]
    )
    buckets = parts.groupBy("key").agg(
        F.max(F.struct("size", "group")).alias("main"), F.sum("size").alias("size"), F.sum("n").alias("n"), *[F.bit_xor(f"mark{i}").alias(f"mark{i}") for i in (0, 1)]
    )
    cuts = lambda size: F.floor(size / SIDE).cast("int") + 1
    one = buckets.groupBy("n", "mark0", "mark1").agg(F.min("key").alias("key"), F.first("main").alias("main"), F.first("size").alias("size")).select(
        "key", F.col("main.group").alias("main"), cuts(F.col("size") - F.col("main.size")).alias("lefts"), cuts(F.col("size")).alias("rights")
    )
    rows = sized.join(one, "key")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.hash("doc"), F.col(n))
    left = rows.where("group <> main").select("key", "doc", "group", F.lit(True).alias("is_left"), own("lefts").alias("i"), every("rights").alias("j"))
    right = rows.select("key", "doc", "group", F.lit(False).alias("is_left"), every("lefts").alias("i"), own("rights").alias("j"))
    return left.unionByName(right)


def all_similarities(left: list[str], right: list[str]) -> np.ndarray:
    """The weighted Jaccard similarity of the shingles of each text on the left with each on the right."""
    text, item, count = shingles([*left, *right])
    total = np.bincount(text, weights=count, minlength=len(left) + len(right))
    # The second, third ... occurrence of a shingle in a text count as shingles of their own, so overlaps are products of 0 and 1.
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    text, item = np.repeat(text, count), mix(np.repeat(item, count) + nth.astype(U64) * U64(BASE))
    order = np.argsort(item, kind="stable")
    text, item = text[order], item[order]
    column = np.cumsum(np.concatenate([[False], item[1:] != item[:-1]])) if len(item) else np.zeros(0, dtype=int)
    on_left = text < len(left)
    both = (np.bincount(column, on_left) > 0) & (np.bincount(column, ~on_left) > 0)
    keep = both[column]
    text, column, on_left = text[keep], (np.cumsum(both) - 1)[column[keep]], on_left[keep]
    shared = np.zeros((len(left), len(right)))
    for at in range(0, int(both.sum()), WIDE):
        lo, hi = np.searchsorted(column, [at, at + WIDE])
        t, c, first = text[lo:hi], column[lo:hi] - at, on_left[lo:hi]
        a, b = np.zeros((len(left), c[-1] + 1), dtype=np.float32), np.zeros((len(right), c[-1] + 1), dtype=np.float32)
        a[t[first], c[first]] = 1
        b[t[~first] - len(left), c[~first]] = 1
        shared += a @ b.T
    return shared / np.maximum(total[: len(left), None] + total[None, len(left) :] - shared, 1)


def near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose bags of five-word shingles overlap by ``least`` or more.

    Equal texts are merged first, whatever their number.  The others get a
    weighted MinHash signature, and those that share a band of it share a
    bucket.  In a bucket each document is first compared with the smallest id
    and with the one before it, which joins most groups with two pairs per
    document.  Buckets that still hold several groups are then sorted by further
    signature entries, a different choice for every band, so that the most alike
    stand together, and each document is compared with the few of other groups
    before it.  That repeats until no groups are joined any more.  In buckets that
    hold several groups even then, all texts are compared with all those of other
    groups, so no link between two texts of a bucket is lost.  Every comparison
    is of whole texts, and links are joined into groups.

    Returns ``doc_id, class_id, copy_of, kept``, one row per input row:
    ``class_id`` is the smallest id of the group, ``copy_of`` the smallest id
    with the same text, and ``kept`` marks the row that stands for the group.
    A text without words (NULL, empty or white space) is never a duplicate,
    nor is a row with a NULL id.  Rows that repeat an id and its text have one
    class and are all kept if that id is; an id that repeats with different
    texts is compared by the first of them in code point order.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(rows.mapInArrow(_sign, "doc_id long, content binary, keys array<long>, orders array<int>"))
    texts = stored(
        signed.where(F.col("keys").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("content").agg(F.min("doc_id").alias("doc"), F.any_value("keys").alias("keys"), F.any_value("orders").alias("orders"))
    )
    member = texts.select(F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("orders").alias("order"))), "doc")
    buckets = member.groupBy("key").agg(F.min("doc").alias("a"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = stored(member.join(buckets, "key").select("key", "order", "a", "doc", "n"))
    steps = shared.select("key", "doc").repartitionByRange("key", "doc").sortWithinPartitions("key", "doc")
    pairs = (
        shared.select("a", F.col("doc").alias("b")).where("a < b")
        .unionByName(steps.mapInArrow(_neighbours, "a long, b long").where("a < b"))
        .distinct()
    )
    pairs = stored(pairs)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    # Texts always move in merge joins, so the plan is the same for small and large tables.
    chosen = stored(asked.hint("merge").join(rows.withColumnRenamed("doc_id", "doc"), "doc").groupBy("doc").agg(F.min("text").alias("text")).withColumn("size", F.length("text").cast("long")))

    def verify(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            left, right = part["left"].to_pylist(), part["right"].to_pylist()
            for some in in_batches([x + y for x, y in zip(left, right, strict=True)]):
                near = bag_similarity(left[some], right[some]) >= least
                n = some.stop - some.start
                yield pa.record_batch({c: part[c].slice(some.start, n).filter(pa.array(near)) for c in ("a", "b")})

    left = chosen.select(F.col("doc").alias("a"), F.col("text").alias("left"))
    right = chosen.select(F.col("doc").alias("b"), F.col("text").alias("right"))

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.hint("merge").join(right, "b").join(left.hint("merge"), "a").select("a", "b", "left", "right")
        return stored(both.mapInArrow(verify, "a long, b long"))

    links = linked(pairs)
    groups = stored(connected_components(links, "a", "b").withColumnRenamed("node", "doc"))
    members, tried = shared.where("n > 2").select("key", "order", "doc"), pairs
    while True:
        mixed = stored(_mixed(members, groups))
        members = mixed.select("key", "order", "doc")  # groups only grow, so no other bucket will hold several
        rows = mixed.repartitionByRange("key", "order", "doc").sortWithinPartitions("key", "order", "doc")
        fresh = stored(rows.mapInArrow(_across, "a long, b long").distinct().join(tried, ["a", "b"], "left_anti"))
        more = linked(fresh)
        if more.isEmpty():
            break
        links, tried = links.unionByName(more), tried.unionByName(fresh)
        groups = stored(connected_components(links, "a", "b").withColumnRenamed("node", "doc"))

    def compare(cell: pa.Table) -> pa.Table:
        sides = [cell.filter(pc.equal(cell["is_left"], is_left)) for is_left in (True, False)]
        (a, b), (x, y) = zip(*[(t["doc"].to_numpy(), t["group"].to_numpy()) for t in sides], strict=True)
        near = all_similarities(*[t["text"].to_pylist() for t in sides]) >= least
        i, j = np.nonzero(near & (x[:, None] != y[None, :]))
        return pa.table({"a": a[i], "b": b[j]})

    # Written once: the cells are made of three passes over these rows.
    sized = stored(mixed.select("key", "doc", "group").join(chosen.select("doc", "size"), "doc"))
    rest = stored(
        _cells(sized).hint("merge").join(chosen.select("doc", "text"), "doc").groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")
    )
    if not rest.isEmpty():
        groups = stored(connected_components(links.unionByName(rest), "a", "b").withColumnRenamed("node", "doc"))
    classes = texts.select("content", "doc").join(groups, "doc", "left")
    found = signed.select("doc_id", "content", F.col("keys").isNotNull().alias("worded")).join(classes, "content", "left")
    alone = ~F.col("worded") | F.col("doc_id").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "doc")).alias("class_id"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("doc")).alias("copy_of"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
