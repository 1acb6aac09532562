"""Near duplicates by Order MinHash."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.components import connected
from auditlake.llm.storing import stored
from auditlake.llm.words import mixed, powers, shingles_of, slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 14
SAMPLED = 4
# Bits of a text's parities, and about how many texts of a bucket are compared by them at once.
PARITIES = 1024
BLOCK = 512


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles in text order, and where each text's begin.

    A shingle that a text repeats is labelled with how often it came before,
    so that no hash occurs twice in a text.
    """
    shingles, first = shingles_of(words_of(texts), SHINGLE_WORDS)
    of_text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    key = shingles ^ mixed(of_text)
    order = np.argsort(key, kind="stable")
    again = np.concatenate([[False], key[order][1:] == key[order][:-1]]) if len(key) else np.zeros(0, bool)
    place = np.arange(len(key))
    start = np.maximum.accumulate(np.where(again, 0, place)) if len(key) else place
    times = np.zeros(len(key), np.uint64)
    times[order] = place - start
    return mixed(shingles + times), first


def sketches(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order MinHash of each text: a row of SKETCHES values.

    Each value hashes the SAMPLED labels that are smallest under its own
    order, in the order in which the text has them.  Two texts agree in a
    value if they share these labels and their order.  A text without words
    has a row of zeros.
    """
    size = np.diff(first)
    full = np.flatnonzero(size)
    out = np.zeros((len(first) - 1, SKETCHES), np.uint64)
    if not len(full):
        return out
    size, begins = size[full], first[full]
    of_text = np.repeat(np.arange(len(full)), size)
    # Of a long text only the smallest ranks matter: about 32 pass the limit.
    limit = (np.minimum(32 / size, 1) * float(1 << 63)).astype(np.uint64)[of_text]
    up, _ = powers(19)
    for s in range(SKETCHES):
        rank = (labels * mixed(up[s + 1 : s + 2])) >> np.uint64(1)
        at = np.flatnonzero(rank <= limit)
        here = np.searchsorted(at, np.append(begins, len(labels)))
        if (np.diff(here) < np.minimum(size, SAMPLED)).any():
            at, here = np.arange(len(labels)), np.append(begins, len(labels))
        at = at[np.lexsort((rank[at], of_text[at]))]
        nth = here[:-1, None] + np.arange(SAMPLED)
        picked = np.where(nth < here[1:, None], np.append(at, 0)[np.minimum(nth, len(at))], len(labels))
        picked.sort(axis=1)
        chosen = np.append(labels, np.uint64(0))[picked]
        out[full, s] = mixed((chosen * up[1 : SAMPLED + 1]).sum(axis=1, dtype=np.uint64) + up[s + 9])
    return out


def parities(labels: np.ndarray, first: np.ndarray) -> pa.Array:
    """For each text a row of bits: whether an odd number of its labels fall on each.

    A row has PARITIES bits, doubled until there is one for each label.  Two
    texts differ in at least as many labels as bits.
    """
    size = np.diff(first)
    bits = PARITIES << np.ceil(np.log2(np.maximum(size / PARITIES, 1))).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(bits)])
    bit = np.repeat(begins[:-1], size) + (labels % np.repeat(bits, size).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(bit, minlength=begins[-1]) & 1).astype(np.uint8))
    ends = (begins // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(odd)])


def may_be_near(a: list[bytes], size_a: np.ndarray, b: list[bytes], size_b: np.ndarray) -> np.ndarray:
    """Which texts of ``a`` and ``b`` can be near equal, by their parities and numbers of shingles.

    Long rows of bits are first folded to PARITIES bits, and pairs that these
    leave are compared by twice as many, up to the length that both have.
    """
    allowed = (size_a[:, None] + size_b) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    near = np.abs(size_a[:, None] - size_b) <= allowed
    a, b = ([np.frombuffer(odd, np.uint64) for odd in side] for side in (a, b))
    long_a, long_b = (np.array([len(odd) for odd in side], np.int64) for side in (a, b))
    length = PARITIES // 64
    folded = lambda side, chosen: np.stack([np.bitwise_xor.reduce(side[i].reshape(-1, length)) for i in chosen])
    while True:
        i = np.flatnonzero((long_a >= length) & near.any(axis=1))
        j = np.flatnonzero((long_b >= length) & near.any(axis=0))
        if not len(i) or not len(j):
            return near
        x, y = folded(a, i), folded(b, j)
        step = max(1, 1024 // length)
        for at in range(0, len(i), step):
            these = np.ix_(i[at : at + step], j)
            apart = np.bitwise_count(x[at : at + step, None] ^ y).sum(axis=2, dtype=np.int64)
            near[these] &= apart <= allowed[these]
        length *= 2


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that two texts share in the same order, as a part of all their shingles.

    The shared shingles are aligned within the band of shifts that a share of
    SIMILARITY allows; outside it, the alignment would miss too many.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    band = (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    if (at_b[1:] > at_b[:-1]).all():
        same = len(at_b)
    else:  # the longest rising run of places, skipping what crosses it
        tails: list[int] = []
        for place in at_b.tolist():
            i = bisect_left(tails, place)
            tails[i : i + 1] = [place]
        same = len(tails)
    return same / (len(a) + len(b) - same)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            labels, first = labelled_shingles(texts)
            keys = sketches(labels, first).view(np.int64)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(labels * powers(19)[0][1])])
            # Labels do not tell texts apart that hold the same shingles in another order.
            place = np.arange(len(labels)) - np.repeat(first[:-1], np.diff(first))
            moved = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(labels + place.astype(np.uint64)))])
            digest = np.stack([x[first[1:]] - x[first[:-1]] for x in (sums, moved)], axis=1).view(np.int64)
            ends = pa.array(np.arange(0, keys.size + 1, SKETCHES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(at, len(texts)),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.ListArray.from_arrays(ends, pa.array(keys.ravel())),
                    pa.array(np.diff(first).astype(np.int64)),
                    parities(labels, first),
                ],
                names=["doc_id", "same", "order", "keys", "size", "odd"],
            )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for at, texts in slices(batch.column("text")):
            ours, first = labelled_shingles(texts)
            other = batch.column("lead_text").slice(at, len(texts)).cast(pa.string())
            theirs, start = labelled_shingles(other)
            for i in range(len(texts)):
                a, b = ours[first[i] : first[i + 1]], theirs[start[i] : start[i + 1]]
                keep[at + i] = aligned_share(a, b) >= SIMILARITY
        yield batch.select(["doc_id", "leader"]).filter(pa.array(keep))


def _possible(every: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts of different groups whose sizes and parities allow them to be near equal.

    Each row has the texts of two blocks of a bucket, or of one.  Without
    ``every``, each text is paired only with the one that most others can be
    near, which is enough to join large groups.
    """
    for batch in batches:
        lists = batch.column("texts")
        offsets, texts = lists.offsets.to_numpy(), lists.values
        ids, group, size, right = (
            texts.field(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "group", "size", "right")
        )
        odd = texts.field("odd").to_pylist()
        found = [np.zeros((0, 2), np.int64)]
        for start, end, one in zip(offsets[:-1], offsets[1:], batch.column("one").to_pylist()):
            here = np.arange(start, end)
            a, b = (here, here) if one else (here[~right[start:end]], here[right[start:end]])
            near = may_be_near([odd[i] for i in a], size[a], [odd[i] for i in b], size[b])
            near &= group[a][:, None] != group[b]
            if not near.any():
                continue
            if not every:
                most_a = (near * near.sum(axis=1)[:, None]).argmax(axis=0)
                most_b = (near * near.sum(axis=0)).argmax(axis=1)
                chosen = np.zeros_like(near)
                chosen[np.arange(len(a)), most_b] = chosen[most_a, np.arange(len(b))] = True
                near &= chosen
            i, j = np.nonzero(near)
            found.append(np.sort(np.stack([ids[a[i]], ids[b[j]]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], names=["doc_id", "leader"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or near equal.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are near equal if they
    share SIMILARITY of their shingles of five words, in the same order;
    case, white space and punctuation do not count.  A group holds everything
    that a chain of such pairs connects.

    Texts that agree in an Order MinHash value meet in a bucket.  There, all
    are compared with one leader, the text that meets most others, which joins
    large groups with as many comparisons as they have texts.  Then every two
    texts of a bucket that are not in one group yet are compared, first by
    their sizes and parities, which rule out most pairs that are not near
    equal and no others.  Equal texts are compared once.

    Returns a row per input row: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` of its group) and ``class_size``.  Texts without a word (null
    and empty ones too) are one group.  Rows without ``doc_id`` get no class.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id IS NOT NULL")
    sketched = stored(
        named.mapInArrow(_sketched, "doc_id long, same long, order long, keys array<long>, size long, odd binary"), "sketches"
    )
    texts = stored(sketched.groupBy("same", "order").agg(F.min("doc_id").alias("text_id")), "texts")
    keys = sketched.join(texts.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = stored(keys.select("doc_id", "keys", "size", "odd"), "distinct-sketches")
    links = _links(named, keys)
    groups = connected(links)
    classes = sketched.select("doc_id", "same", "order").join(texts, ["same", "order"])
    classes = classes.join(groups, F.col("text_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("group", "text_id").alias("class_id")
    )
    classes = stored(classes, "classes")
    sizes = stored(classes.groupBy("class_id").agg(F.count("*").alias("class_size")), "class-sizes")
    unnamed = docs.where("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(None).cast("long").alias("class_size")
    )
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size").unionAll(unnamed)


def _links(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of near-equal texts that connect each group."""
    # Long texts have more bits to compare and count as several.
    weight = (F.octet_length("odd") * 8 / PARITIES).cast("long").alias("weight")
    buckets = keys.select("doc_id", weight, F.explode("keys").alias("bucket")).where("bucket != 0")
    met = stored(buckets.groupBy("bucket").count().where("count > 1"), "buckets")
    buckets = stored(buckets.join(met, "bucket"), "met")
    company = stored(buckets.groupBy("doc_id").agg(F.sum("count").alias("company")), "company")
    near_texts = stored(docs.join(company.select("doc_id"), "doc_id", "left_semi"), "near-texts")
    lead_texts = near_texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("lead_text"))

    def alike(pairs: DataFrame) -> DataFrame:
        compared = pairs.distinct().join(near_texts, "doc_id").join(lead_texts, "leader")
        return stored(compared.mapInArrow(_alike, "doc_id long, leader long"), "links")

    # Most company first, then the smallest doc_id.
    foremost = F.max(F.struct("company", (-F.col("doc_id")).alias("minus_id")))
    leaders = buckets.join(company, "doc_id").groupBy("bucket").agg(foremost.alias("foremost"))
    leaders = stored(leaders.select("bucket", (-F.col("foremost.minus_id")).alias("leader")), "leaders")
    links = alike(buckets.join(leaders, "bucket").where("doc_id != leader").select("doc_id", "leader"))
    for every in (False, True):
        blocks = _blocks(buckets.select("bucket", "doc_id", "weight"), leaders, connected(links), keys)
        pairs = stored(blocks.mapInArrow(partial(_possible, every), "doc_id long, leader long"), "possible")
        links = links.unionAll(alike(pairs))
    return links


def _blocks(buckets: DataFrame, leaders: DataFrame, groups: DataFrame, keys: DataFrame) -> DataFrame:
    """Put texts of a bucket that are not in one group side by side, in blocks of about BLOCK texts.

    Texts outside the leader's group meet all texts of the bucket; those in it
    need not meet each other.
    """
    groups = stored(groups, "groups-so-far")
    group_of = lambda node: F.coalesce("group", node)
    home = leaders.join(groups, F.col("leader") == F.col("node"), "left").select("bucket", group_of("leader").alias("home"))
    texts = buckets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", "weight", group_of("doc_id").alias("group")
    )
    texts = stored(texts.join(stored(home, "homes"), "bucket").withColumn("stray", F.expr("group != home")), "grouped")
    parts = texts.groupBy("bucket").agg(
        *[
            F.ceil(F.sum(F.when(chosen, F.col("weight")).otherwise(0)) / BLOCK).alias(name)
            for chosen, name in ((F.col("stray"), "stray_blocks"), (~F.col("stray"), "home_blocks"))
        ]
    )
    texts = texts.join(stored(parts.where("stray_blocks > 0"), "parts"), "bucket").join(keys.drop("keys"), "doc_id")
    number = F.xxhash64("doc_id")
    block = F.when(F.col("stray"), F.pmod(number, "stray_blocks")).otherwise(
        F.col("stray_blocks") + F.pmod(number, "home_blocks")
    )
    last = F.col("stray_blocks") + F.when(F.col("stray"), F.col("home_blocks")).otherwise(0) - 1
    texts = texts.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    right = (F.col("block") > F.col("other")).alias("right")
    return (
        texts.groupBy("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("doc_id", "group", "size", "odd", right)).alias("texts"))
        .select((F.col("low") == F.col("high")).alias("one"), "texts")
    )
