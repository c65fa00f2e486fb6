"""Near-duplicate groups by fast similarity sketches, banding and exact verification.

A text's set of word shingles is sketched into a fixed number of coordinates. In each round every
shingle is hashed to one coordinate with one value; a coordinate keeps the smallest value of the first
round that reached it. A text with many shingles fills all coordinates in a few rounds, and
after as many random rounds as there are coordinates each remaining one gets a round of its own, so all
are filled. Two texts agree in a coordinate with a probability equal to their Jaccard similarity, and
the number of agreements is at least as concentrated as with independent hash functions.

Texts that agree in all coordinates of a band share a bucket. Links are only looked for inside
buckets and are always confirmed on the full shingle sets. Two texts at the threshold miss each other
in all bands with a probability of about five in a million; above it, far less.

Only groups matter in the end, so a bucket need not compare all its pairs. Everything in a bucket is
first compared with its smallest id, then what is still apart with a few others. That leaves the
texts of large families that are like many others, yet just not similar enough. These are held against the
whole family in blocks of bounded size, so that no link is lost and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm import hashing
from plantline.llm.components import components
from plantline.llm.storage import documents, stored

BANDS = 40
BAND_SIZE = 6
PROBES = 8
#: Texts on either side of a comparison in blocks.
BLOCK = 256
_SEEDS = np.random.default_rng(11).integers(0, 2**63, 2 * BANDS * BAND_SIZE, dtype=np.uint64)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``words`` words.

    A text with fewer words has one shingle, all of it; a text without words has none.
    """
    for _, data, bounds in hashing.blocks(texts, 1 << 20):
        hashes, ends = hashing.hash_words(data, bounds, hashing.SPACED)
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(hashing.runs(hashes[start:end], max(1, min(words, int(end - start)))))


def sketch(shingles: np.ndarray, coordinates: int = BANDS * BAND_SIZE) -> np.ndarray:
    """The similarity sketch of a non-empty set of hashes."""
    out = np.full(coordinates, _EMPTY)
    at_once = max(1, 2048 // len(shingles))
    for first in range(0, 2 * coordinates, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * coordinates))
        hashes = hashing.mix(shingles[None, :] ^ _SEEDS[rounds, None])
        place = ((hashes >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
        place = np.where(rounds[:, None] < coordinates, place, rounds[:, None] - coordinates)
        values = (rounds[:, None].astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, place.ravel(), values.ravel())
        if out.max() != _EMPTY:
            break
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each sketch; keys of different bands differ."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_SIZE):
        keys = hashing.mix(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, i])
    return keys.view(np.int64)


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set and ``bands`` (null without words)."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                counts.append(len(shingles))
                if len(shingles):
                    order = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                    digests.append(np.array([shingles.sum(), hashing.mix(shingles ^ order).sum()]).tobytes())
                    bands.append(band_keys(sketch(shingles)[None])[0])
                else:
                    digests.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                "digest": pa.array(digests, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        apply, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets overlap by ``percent`` of their union."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            # Pairs arrive sorted by b, so its set is often that of the row before.
            b_ids = batch.column("b").to_numpy()
            new = np.flatnonzero(np.append(True, b_ids[1:] != b_ids[:-1])) if len(batch) else np.zeros(0, int)
            b_sets = shingle_sets(batch.column("text_b").take(pa.array(new)), words)
            place = np.zeros(len(batch), bool)
            place[new] = True
            for i, one in enumerate(shingle_sets(batch.column("text_a"), words)):
                if place[i]:
                    other = next(b_sets)
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked[i] = 100 * both >= percent * (len(one) + len(other) - both)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(apply, "a long, b long")


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups, with their ``group``, the bucket's ``size`` and ``largest`` group."""
    now = members.join(groups, members["id"] == groups["node"], "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("group"))
    parts = now.groupBy("key", "group").agg(F.count("*").alias("part"))
    buckets = parts.groupBy("key").agg(
        F.sum("part").alias("size"), F.count("*").alias("groups"), F.max(F.struct("part", "group"))["group"].alias("largest"))
    return now.join(buckets.filter("groups > 1").drop("groups"), "key")


def _next_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups: everything outside a bucket's largest group against about ``PROBES`` members."""
    share = F.pmod(F.xxhash64("id", "key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    probes = members.filter(share * F.col("size") < PROBES).select(
        "key", F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("group").alias("other_group"))
    return members.filter("group <> largest").join(probes, "key").filter("group <> other_group").filter(
        100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")).select(
        F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every set on the left with every set on the right."""
    common = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    out = np.zeros((len(left), len(right)), np.float32)

    def table(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        has = np.zeros((len(sets), len(part)), np.float32)
        for row, one in zip(has, sets, strict=True):
            near = one[np.searchsorted(one, part[0]):np.searchsorted(one, part[-1], "right")]
            at = np.searchsorted(part, near)
            row[at[part[at] == near]] = 1
        return has

    for start in range(0, len(common), 4096):
        part = common[start:start + 4096]
        out += table(left, part) @ table(right, part).T
    return out


def _links_in_families(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare what is outside each family's largest group with all of the family, in blocks.

    A family is what open buckets connect. Returns links from ids (``a``) to groups (``b``).
    """
    def compare(table: pa.Table) -> pa.Table:
        outside = np.array(table["outside"].to_pylist(), bool)
        sets = list(shingle_sets(table["text"].combine_chunks(), words))
        ids, groups = table["id"].to_numpy(), table["group"].to_numpy()
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        links = set()
        if len(left) and len(right):
            both = _overlaps([sets[i] for i in left], [sets[i] for i in right])
            size = np.array([len(one) for one in sets], np.float32)
            near = 100 * both >= percent * (size[left][:, None] + size[right] - both)
            near &= groups[left][:, None] != groups[right]
            a, b = np.nonzero(near)
            links = set(zip(ids[left[a]].tolist(), groups[right[b]].tolist(), strict=True))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    least = members.groupBy("key").agg(F.min("id").alias("b"))
    families = components(members.join(least, "key").select(F.col("id").alias("a"), "b"))
    one = members.select("id", "group").distinct()
    one = stored(one.join(families, one["id"] == families["node"], "left").select(
        "id", "group", F.coalesce("component", "id").alias("family")), "families")
    parts = one.groupBy("family", "group").agg(F.count("*").alias("part"))
    sizes = parts.groupBy("family").agg(
        F.sum("part").alias("size"), F.max(F.struct("part", "group")).alias("top")).select(
        "family", F.col("top.group").alias("largest"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("size") - F.col("top.part")) / BLOCK).cast("int").alias("outside_blocks"))
    rows = one.join(sizes, "family").join(texts, one["id"] == texts["doc_id"])
    deal = F.xxhash64("id", F.lit(3))
    inner = rows.select(
        "family", "id", "group", "text", F.lit(False).alias("outside"), F.pmod(deal, "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("outside_blocks") - 1)).alias("outside_block"))
    outer = rows.filter("group <> largest").select(
        "family", "id", "group", "text", F.lit(True).alias("outside"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(deal, "outside_blocks").cast("int").alias("outside_block"))
    return inner.unionByName(outer).groupBy("family", "block", "outside_block").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose texts are similar, directly or through others.

    Two documents are linked if the sets of their distinct shingles of ``words`` words (between white
    space, A-Z lower-cased) overlap by at least ``percent`` of their union. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable) and ``kept``
    (the row has that id).

    Null and empty texts, and texts of white space, are linked with nothing. Rows without ``doc_id`` are
    kept and linked with nothing. Repeated rows are kept or dropped together, so remove exact duplicates
    first. Other columns are ignored. An empty table gives an empty result.
    """
    rows = stored(_sketched(docs, words), "sketches")
    # Equal sets are one node, named after the smallest id, however many copies there are.
    sets = rows.filter("doc_id is not null and digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n"))
    sets = stored(sets, "sets")
    places = sets.select(F.explode("bands").alias("key"), "id", "n")
    shared = places.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first")).filter("size > 1")
    members = stored(places.join(shared, "key"), "buckets")
    texts = stored(docs.select("doc_id", "text").join(
        members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "texts")

    # First, everything in a bucket against its smallest id; mostly the same one in all buckets.
    first = members.select(F.col("id").alias("first"), F.col("n").alias("first_n")).distinct()
    pairs = members.filter("id <> first").select("id", "n", "first").distinct().join(first, "first").filter(
        100 * F.least("n", "first_n") >= percent * F.greatest("n", "first_n")).select(
        F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    members = members.select("key", "id", "n")
    tested = stored(pairs, "pairs")
    links = stored(_confirmed(tested, texts, words, percent), "confirmed")
    groups = components(links)

    # Then what is still apart against a few others, which settles small buckets.
    members = stored(_open_buckets(members, groups), "buckets")
    pairs = stored(_next_pairs(members, percent).join(tested, ["a", "b"], "left_anti"), "pairs")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = components(links.unionByName(_confirmed(pairs, texts, words, percent)))

    # Last, what large buckets still hold apart against all of its family.
    members = stored(_open_buckets(members.filter(F.col("size") > PROBES).select("key", "id", "n"), groups), "buckets")
    if not members.isEmpty():
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = components(links.unionByName(_links_in_families(members, texts, words, percent)))

    named = sets.join(groups, sets["id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("_component"))
    return rows.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with all its columns."""
    gone = near_duplicates(docs, words, percent).filter("not kept").select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti").select(*docs.columns)


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``, on shingles of two words."""
    return near_duplicates(documents(spark, folder), words=2, percent=80)
