"""Near-duplicate documents by MinHash over word shingles.

1. One pass over the texts makes each document's shingle set, its size, a 128-bit digest of the set and a
   signature by one-permutation hashing: the hash space has 128 bins and each keeps its smallest hash. Empty
   bins borrow from others in an order drawn per bin (optimal densification). Four bins make a band.
2. Documents with equal sets become one class, so copies cost nothing further.
3. Classes that agree in a band share a bucket. The sets of those that share one are written once. A bucket links
   its members to one centre instead of each other, so links grow with the members. Every candidate link is
   confirmed on both full sets.
4. A bucket that still holds several components is finished in one task: its members are looked up by their rarest
   shingles, so many of them that similar sets have one in common.
5. Buckets too large for one task are split by the same rule in Spark. Members are grouped by their rarest shingles,
   and a group that holds several components gets its smallest set as centre. Two similar members are then either
   both similar to it or share a shingle that it lacks: if all they share lay in the centre, which is no larger than
   either, it would be at least as similar to both. So members are grouped again by shingles that their centre
   lacks. Centres grow from one round to the next, so this ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.corpus import corpus_table
from carepulse.llm.shingles import mix, shingle_sets
from carepulse.operators.components import component_of_edges
from carepulse.runtime import shared_dir

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
TEXTS_AT_ONCE = 256
SHINGLES_AT_ONCE = 2_000_000
SAMPLE, MOST_COMMON = 1000, 1 << 16

_LOWEST = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
_DONORS = np.random.default_rng(11).integers(0, BINS, (4096, BINS))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """(sets, BINS) smallest hash per bin of non-empty sorted sets, empty bins filled by densification."""
    out, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, _LOWEST)
        filled[i] = np.diff(at, append=len(s)) > 0
        out[i] = s[np.minimum(at, len(s) - 1)]
    rows, bins = np.nonzero(~filled)
    for donors in _DONORS:
        if not len(rows):
            return out
        found = filled[rows, donors[bins]]
        out[rows[found], bins[found]] = out[rows[found], donors[bins[found]]]
        rows, bins = rows[~found], bins[~found]
    out[rows, bins] = out[rows, filled.argmax(axis=1)[rows]]
    return out


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    rows = signatures(sets).reshape(len(sets), BANDS, ROWS)
    out = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(ROWS):
        out = mix(out + rows[:, :, k])
    return out.view(np.int64)


def _texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _profile(width: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets(_texts(part.column(1)), width)
                full = [s for s in sets if len(s)]
                bands = iter(_bands(full).tolist() if full else ())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                             pa.binary()),
                    pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    names=["_id", "_n", "_set", "_bands"])
    return profile


def _write_sets(width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets(_texts(part.column(1)), width)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=["m", "set"])
    return write


def _sets(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in column.to_pylist()]


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    """Number of shingles that two sorted sets have in common."""
    if len(x) > len(y):
        x, y = y, x
    return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch.column(2)), _sets(batch.column(3))):
                common = _shared(x, y)
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return confirm


def links_between(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all components which any similar pair of ``sets`` connects.

    Sets are searched by their rarest shingles: similar ones share one of the first n - ceil(percent * n / 100) + 1.
    A component that was reached is searched no more.
    """
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.argsort(np.argsort(counts, kind="stable"))
    first = sizes + (-percent * sizes // 100) + 1
    rare = [np.sort(rank[tokens[a:b]])[:n] for a, b, n in zip(bounds, bounds[1:], first)]
    owner, key = np.repeat(np.arange(len(sets)), first), np.concatenate(rare)
    order = np.argsort(key, kind="stable")
    owner, starts = owner[order], np.searchsorted(key[order], np.arange(len(counts) + 1))
    _, component = np.unique(components, return_inverse=True)
    fellows = np.split(np.argsort(component, kind="stable"), np.cumsum(np.bincount(component))[:-1])
    waiting, held, links = np.ones(len(sets), bool), np.zeros(len(counts), bool), []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        reached = fellows[component[seed]].tolist()
        waiting[reached] = False
        while reached:
            x = reached.pop()
            near = [owner[starts[k]:starts[k + 1]] for k in rare[x]]
            near = np.unique(np.concatenate(near))
            near = near[waiting[near] & (100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x]))]
            if not len(near):
                continue
            held[tokens[bounds[x]:bounds[x + 1]]] = True
            common = np.array([held[tokens[bounds[y]:bounds[y + 1]]].sum() for y in near])
            held[tokens[bounds[x]:bounds[x + 1]]] = False
            for y in near[100 * common >= percent * (sizes[x] + sizes[near] - common)]:
                if waiting[y]:
                    links.append((x, int(y)))
                    more = fellows[component[y]]
                    waiting[more] = False
                    reached += more.tolist()
    return links


def _finish(percent: int):
    def finish(group: pa.Table) -> pa.Table:
        ids = group.column("m").to_numpy()
        links = links_between(_sets(group.column("set")), group.column("component").to_numpy(), percent)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})
    return finish


def lacking(member: np.ndarray, centre: np.ndarray, percent: int, common: np.ndarray) -> tuple[bool, np.ndarray]:
    """Whether two sorted sets are similar, and shingles of ``member`` that ``centre`` lacks.

    Of the shingles it lacks, only so many are returned that any two similar members, neither smaller than the
    centre nor both similar to it, have one in common. Those in ``common``, sorted from rare to frequent, come last.
    """
    outside = np.setdiff1d(member, centre, assume_unique=True)
    inside, n = len(member) - len(outside), len(member)
    both = n + max(len(centre), -(-percent * n // 100))
    shared = max(1, -(-percent * both // (100 + percent)) - inside)
    _, at, rank = np.intersect1d(outside, common, assume_unique=True, return_indices=True)
    late = np.zeros(len(outside), np.int64)
    late[at] = rank + 1
    keys = outside[np.argsort(late, kind="stable")][:max(0, len(outside) - shared + 1)]
    return 100 * inside >= percent * (n + len(centre) - inside), keys


def _split(percent: int, common: np.ndarray):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, centres = _sets(batch.column(2)), _sets(batch.column(3))
            found = [lacking(m, c, percent, common) for m, c in zip(members, centres)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(m) for m in members], pa.int64()),
                pa.array([near for near, _ in found], pa.bool_()),
                pa.array([keys.view(np.int64) for _, keys in found], pa.list_(pa.int64()))],
                names=["a", "b", "n", "near", "keys"])
    return split


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that several of a sample of the sets hold, from rare to frequent."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in _sets(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], names=["_s"])

    sample = sets.orderBy(F.xxhash64("m")).limit(SAMPLE).select("set")
    rows = (sample.mapInArrow(shingles, "_s long").groupBy("_s").count().where("count > 1")
            .orderBy(F.desc("count"), "_s").limit(MOST_COMMON).select("_s").collect())
    return np.array([r[0] for r in reversed(rows)], np.int64).view(np.uint64)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return pairs.join(sets.toDF("a", "_sa"), "a").join(sets.toDF("b", "_sb"), "b").select("a", "b", "_sa", "_sb")


def _connected(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` (m, component) with the components that new ``links`` connect made one; only those are compared."""
    ends = links.join(found.toDF("a", "_a"), "a").join(found.toDF("b", "_b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    moved = component_of_edges(ends).toDF("component", "_to")
    return found.join(moved, "component", "left").select("m", F.coalesce("_to", "component").alias("component")).checkpoint()


def _several(groups: DataFrame, found: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Groups of (m, *keys) that hold several components, with the columns ``more``."""
    return (groups.join(found, "m").groupBy(*keys).agg(F.min("component").alias("_low"), F.max("component").alias("_high"), *more)
            .where("_low < _high").drop("_low", "_high"))


def _split_large(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``found`` with all similar pairs among ``members`` (m), which may be too many for one task, connected."""
    own = sets.join(members, "m", "left_semi")
    common = _common_shingles(own)
    made = "a long, b long, n long, near boolean, keys array<long>"
    alone = own.select(F.col("m").alias("a"), F.lit(None).cast("long").alias("b"), "set", F.lit(b"").alias("_none"))
    tried = alone.mapInArrow(_split(percent, common), made).checkpoint()
    while not tried.isEmpty():
        found = _connected(found, tried.where("near").select("a", "b"))
        groups = (tried.select(F.col("a").alias("m"), "b", "n", F.explode("keys").alias("_key"))
                  .select("m", "n", F.xxhash64("b", "_key").alias("_group")))
        centres = _several(groups, found, ["_group"], F.min(F.struct("n", "m")).alias("_c")).select("_group", F.col("_c.m").alias("b"))
        pairs = groups.join(centres, "_group").where("m <> b").select(F.col("m").alias("a"), "b").distinct()
        tried = _with_sets(pairs, sets).mapInArrow(_split(percent, common), made).checkpoint()
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75, shingles_at_once: int = SHINGLES_AT_ONCE) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles share at least ``percent`` percent of
    their union; component_id is the smallest id reachable over links, and that document is kept. Ids are unique
    and not null. A text with fewer than ``width`` words has its whole word sequence as one shingle. Null, empty
    and blank texts have no shingles and stay alone. An empty table gives an empty result. Other columns of
    ``docs`` play no part. A bucket is finished in one task if its sets hold at most ``shingles_at_once`` shingles;
    larger ones are split first, with the same result.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    profiles = texts.mapInArrow(_profile(width), "_id long, _n long, _set binary, _bands array<long>").checkpoint()

    classes = profiles.where("_set is not null").groupBy("_set").agg(F.min("_id").alias("_class"))
    placed = (profiles.join(classes.select(F.col("_class").alias("_id")), "_id")
              .select(F.col("_id").alias("m"), F.col("_n").alias("n"), F.posexplode("_bands").alias("band", "hash")))
    centres = placed.groupBy("band", "hash").agg(F.min("m").alias("b"), F.max("m").alias("_last")).where("b < _last").drop("_last")
    buckets = placed.join(centres, ["band", "hash"]).checkpoint()
    sets = (texts.join(buckets.select(F.col("m").alias("_id")).distinct(), "_id")
            .mapInArrow(_write_sets(width), "m long, set binary").checkpoint())

    sizes = buckets.select(F.col("m").alias("b"), F.col("n").alias("_nb")).distinct()
    fits = F.least("n", "_nb") * 100 >= F.greatest("n", "_nb") * percent
    stars = buckets.where("m <> b").select("m", "n", "b").distinct().join(sizes, "b").where(fits).select(F.col("m").alias("a"), "b")
    links = _with_sets(stars, sets).mapInArrow(_confirm(percent), "a long, b long").checkpoint()
    found = _connected(sets.select("m", F.col("m").alias("component")), links)

    # Buckets with the same members count once.
    open_buckets = (_several(buckets, found, ["band", "hash"], F.sum("n").alias("_size"),
                             F.sum(F.xxhash64("m").cast("decimal(20,0)")).alias("_members"))
                    .groupBy("_members", "_size").agg(F.min(F.struct("band", "hash")).alias("_g"))
                    .select("_g.band", "_g.hash", "_size"))
    rows = buckets.join(open_buckets, ["band", "hash"]).select("m", "band", "hash", "_size").checkpoint()
    small = rows.where(F.col("_size") <= shingles_at_once).join(found, "m").join(sets, "m")
    finished = small.groupBy("band", "hash").applyInArrow(_finish(percent), "a long, b long").checkpoint()
    found = _connected(found, finished)
    large = rows.where(F.col("_size") > shingles_at_once).select("m").distinct()
    if not large.isEmpty():
        found = _split_large(large, found, sets, percent)

    groups = classes.join(found.toDF("_class", "_component"), "_class", "left").select(
        "_set", F.coalesce("_component", "_class").alias("_component"))
    component = F.coalesce("_component", "_id")
    return profiles.join(groups, "_set", "left").select(
        F.col("_id").alias(id_col), F.col("_n").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document of the corpus, and whether it is the one to keep."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
