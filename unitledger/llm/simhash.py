"""Near duplicates by SimHash, linked with a generalised pigeonhole search.

Every document gets a 64-bit fingerprint of its word shingles; fingerprints that
differ in at most ``distance`` bits are linked, and linked documents form groups.

The search splits the 64 bits into parts and gives part i a threshold t_i. If the
(t_i + 1) add up to distance + 1, two linked fingerprints differ in at most t_i bits
of some part i, so probing each part within its threshold misses nothing. Bits that
rise and fall together go into one part, and dynamic programming picks the
thresholds with the least estimated work. The statistics behind both cover all
fingerprints.

Only distinct fingerprints are compared, so exact copies cost one row. Inside a
bucket, dense groups are linked by a spanning tree instead of all pairs.

Null and empty texts have fingerprint 0 and link like any other. A null id takes
part but never names a group unless the whole group has none. Repeated rows share a
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitledger.llm import textbytes as tb
from unitledger.llm.corpus import Scratch, carries_any_columns, read
from unitledger.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _shingle_spans(s: tb.Slice, k: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased text with single spaces, the span of every shingle in it, and each text's first shingle."""
    starts, ends, bounds = tb.word_spans(s)
    data = _LOWER[s.data]
    keep = ~tb.IS_SPACE[data]
    after = ends[ends < len(data)]
    after = after[~keep[after]]
    data[after] = 0x20
    keep[after] = True
    at = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=at[1:])
    n = np.diff(bounds)
    per_text = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    word = np.arange(first[-1]) + np.repeat(bounds[:-1] - first[:-1], per_text)
    last = np.minimum(word + k, np.repeat(bounds[1:], per_text)) - 1
    return data[keep].tobytes(), at[starts[word]], at[ends[last]], first


def _fingerprints(s: tb.Slice, k: int) -> np.ndarray:
    text, starts, ends, first = _shingle_spans(s, k)
    out = np.zeros(len(s), dtype=np.uint64)
    if not len(starts):
        return out
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], dtype="<u8")
    has = np.flatnonzero(np.diff(first))
    for part in np.array_split(has, 1 + len(hashes) // 200_000):  # bounds the unpacked bits
        if not len(part):
            continue
        a, b = first[part[0]], first[part[-1] + 1]
        bits = np.unpackbits(hashes[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, first[part] - a, axis=0, dtype=np.int64)
        high = 2 * ones > np.diff(first)[part][:, None]
        out[part] = np.packbits(high, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The text's SimHash as a signed long; a bit is 1 if it is 1 in over half the shingle hashes (XXH64, seed 42)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0, np.uint64), *(_fingerprints(s, shingle_words) for s in tb.slices(texts))]
        return pa.array(np.concatenate(found).view(np.int64))

    return simhash(text)


def _longs(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64)


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(fps).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bits_set_together(fps: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, for all pairs of bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for b in batches:
            x = _bits(_longs(b, "fp")).astype(np.float32)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    out = np.zeros(BITS * BITS)
    for r in fps.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[r["pair"]] = r["n"]
    return out.reshape(BITS, BITS)


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of near equal width, correlated bits side by side."""
    p = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for i in range(parts):
        width = BITS // parts + (i < BITS % parts)
        group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < width:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def chance_within(together: np.ndarray, n: int, group: list[int], most: int) -> np.ndarray:
    """Estimated chance that two fingerprints differ in at most t bits of a group, for t up to ``most``."""
    p = together.diagonal()[group] / max(n, 1)
    exactly = np.zeros(most + 1)
    exactly[0] = 1.0
    for differ in 2 * p * (1 - p):
        exactly[1:] = exactly[1:] * (1 - differ) + exactly[:-1] * differ
        exactly[0] *= 1 - differ
    return np.cumsum(exactly)


def allocate(work: list[list[float]], distance: int) -> list[int]:
    """Thresholds t_i >= -1 with the least total ``work[i][t_i + 1]`` whose (t_i + 1) add up to distance + 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for costs in work:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for units in range(min(distance + 1 - used, len(costs) - 1) + 1):
                option = (total + costs[units], [*chosen, units - 1])
                if used + units not in step or option < step[used + units]:
                    step[used + units] = option
        best = step
    return best[distance + 1][1]


def cheapest_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint with their thresholds, for the least estimated rows and comparisons.

    Few wide parts cost many probes, many narrow ones let more fingerprints meet by chance. How many parts are
    best depends on the number of fingerprints, so every number is tried.
    """
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(1, distance + 2):
        groups = group_bits(together, n, parts)
        work = []
        for g in groups:
            chance = chance_within(together, n, g, distance)
            probes = np.cumsum([comb(len(g), t) for t in range(distance + 1)])
            work.append([0.0, *(n * probes + n * n * chance / 2)])
        thresholds = allocate(work, distance)
        total = sum(w[t + 1] for w, t in zip(work, thresholds))
        if best is None or total < best[0]:
            best = total, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def plan_search(fps: DataFrame, n: int, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest parts for ``n`` fingerprints like these."""
    return cheapest_parts(bits_set_together(fps), n, distance)


def _variants(width: int, threshold: int) -> np.ndarray:
    """Masks that flip up to ``threshold`` of ``width`` bits; the first flips none."""
    masks = {0: None}
    for _ in range(threshold):
        masks |= {m ^ (1 << b): None for m in list(masks) for b in range(width)}
    return np.array(list(masks), dtype=np.uint64)


def _popcount(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x)


def _tree(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same groups as all pairs within ``distance`` would, one per joined fingerprint."""
    links, left = [], np.unique(fps)
    frontier: list[int] = []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        x = frontier.pop()
        near = _popcount(left ^ x) <= distance
        if near.any():
            reached = left[near]
            links.append((np.full(len(reached), x), reached))
            frontier.extend(reached)
            left = left[~near]
    return links


def _bucket_links(keys: np.ndarray, fps: np.ndarray, probe: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links inside whole buckets. Rows come by bucket, those that the bucket stores before those that probe it."""
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    end = np.repeat(edges[1:], np.diff(edges))
    stored = np.add.reduceat(~probe, edges[:-1], dtype=np.int64)
    dense = stored > 64
    for i in np.flatnonzero(dense):
        pairs += _tree(fps[edges[i] : edges[i + 1]], distance)
    a = np.flatnonzero(~probe & ~np.repeat(dense, np.diff(edges)))
    step = 1
    while len(a := a[a + step < end[a]]):
        near = _popcount(fps[a] ^ fps[a + step]) <= distance
        pairs.append((fps[a[near]], fps[a[near] + step]))
        step += 1
    a, b = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (zip(*pairs) if pairs else ((), ())))
    return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})


def links(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp`` that join all pairs within ``distance`` bits."""
    search = plan_search(fps, fps.count(), distance)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = _longs(b, "fp")
            for i, (group, threshold) in enumerate(search):
                value = np.zeros(len(fp), dtype=np.uint64)
                for to, bit in enumerate(group):
                    value |= ((fp >> np.uint64(bit)) & np.uint64(1)) << np.uint64(to)
                for j, mask in enumerate(_variants(len(group), threshold)):
                    key = (value ^ mask) | np.uint64(i << 60)  # a part of over 60 bits is the only one
                    yield pa.RecordBatch.from_pydict(
                        {"bucket": key.view(np.int64), "probe": np.full(len(fp), j > 0), "fp": fp.view(np.int64)}
                    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool))
        for b in batches:
            new = (_longs(b, "bucket"), _longs(b, "fp"), b.column("probe").to_numpy(zero_copy_only=False))
            rows = tuple(map(np.concatenate, zip(held, new)))
            if not len(rows[0]):
                continue
            cut = int(np.flatnonzero(np.concatenate([[True], rows[0][1:] != rows[0][:-1]]))[-1])
            if cut:
                yield _bucket_links(*(x[:cut] for x in rows), distance)
            held = tuple(x[cut:] for x in rows)
        if len(held[0]):
            yield _bucket_links(*held, distance)

    return (
        fps.mapInArrow(buckets, "bucket long, probe boolean, fp long")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "probe")
        .mapInArrow(verify, "a long, b long")
    )


def fingerprint_groups(prints: DataFrame, scratch: Scratch, distance: int = MAX_DISTANCE) -> DataFrame:
    """(fp, component_id) for the distinct fingerprints of ``prints`` (doc_id, fp).

    ``component_id`` is the smallest document id that links reach.
    """
    fps = scratch.keep(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    parts = connected_components(links(fps.select("fp"), distance), f"{scratch.folder}/components")
    parts = scratch.keep(parts.select(F.col("node").alias("fp"), "component"), "groups")
    linked = fps.join(parts, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return linked.join(smallest, "component").select("fp", "component_id", "component")


def near_duplicate_groups(
    docs: DataFrame, scratch: Scratch, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id."""
    prints = scratch.keep(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "documents")
    groups = fingerprint_groups(prints, scratch, distance)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


@carries_any_columns
def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The document of the smallest id of every group, with all its columns."""
    row = F.xxhash64("doc_id", "text")
    prints = scratch.keep(
        docs.select("doc_id", row.alias("row"), fingerprint(F.col("text"), shingle_words).alias("fp")), "documents"
    )
    groups = fingerprint_groups(prints, scratch, distance).select("fp", "component")
    # Ids and hashes settle which rows stay, so texts move once and are not hashed again.
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("row"))
    first = prints.join(groups, "fp").groupBy("component").agg(F.min(order).alias("first")).select("first.id", "first.row")
    kept = docs.withColumn("row", row).join(first, "row").where(F.col("doc_id").eqNullSafe(F.col("id")))
    repeats = Window.partitionBy("row", "doc_id").orderBy("text")
    return kept.withColumn("rank", F.row_number().over(repeats)).where(F.col("rank") == 1).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles within three bits."""
    return near_duplicate_groups(read(spark, folder, "documents"), Scratch(spark, "near_duplicates"))
