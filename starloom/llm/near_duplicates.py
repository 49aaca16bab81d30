"""Groups of near-duplicate documents: MinHash bands, odd sketches and a check on the full shingle sets.

1. Documents with equal shingle sets form one class, so copies cost nothing further.
2. MinHash samples of each class are banded; classes that share a band are candidates.  All samples are
   also folded into an odd sketch, a bitmap of parities.  The bits in which two sketches differ estimate
   high similarities closely, which keeps apart classes that merely share a passage.
3. Candidates form loose groups, a little wider than the threshold asks for.  Within a group the full
   shingle sets decide on every link; a large group is dealt out to tasks by pairs of blocks.
4. Components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import checkpoint_root

SHINGLE_WORDS = 4
PERCENT = 80
BANDS, ROWS = 24, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 256
#: A class joins a leader that is this similar or else becomes one, and is tied to every leader that is
#: similar enough to stand between two linked classes (distances add up).
LEADER, TIED = 0.75, 0.5
BLOCK = 512
CACHED_WORDS = 400_000
COLUMNS = 8192

_random = np.random.Generator(np.random.PCG64(3))
FACTORS = _random.integers(1, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
PLACES = _random.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = max(1, len(ids) - size + 1)
    total = np.full(count, min(len(ids), size), np.uint64)
    for place in range(min(len(ids), size)):
        total = mixed(total + ids[place:place + count] * PLACES[place % len(PLACES)])
    return np.unique(total)


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples: the least value of each hash function over the set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048, None] * FACTORS + SHIFTS).min(0), out=least)
    return least


def sketch(least: np.ndarray) -> bytes:
    """Odd sketch: each sample flips the bit that it hashes to."""
    bits = mixed(least.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity that the number of differing sketch bits stands for."""
    share = np.minimum(2 * differing_bits / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - share)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest of the set, bands, sketch)."""

    def signed(batches: Iterator) -> Iterator:
        import pyarrow as pa
        hashes = WordHashes()
        for batch in batches:
            counts, digests, bands, sketches = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), hashes, size)
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = samples(shingles)
                rows = least.reshape(BANDS, ROWS).astype(np.uint64)
                band = np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    band = mixed(band + rows[:, row] * PLACES[row])
                bands.append(band.view(np.int64))
                sketches.append(sketch(least))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return docs.mapInArrow(signed, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def loose_ties(batches: Iterator) -> Iterator:
    """Ties (a, b) between classes of one band, from rows sorted by band.

    Only the leaders of the current band are held, so a band may have any number of rows.
    """
    import pyarrow as pa
    current, leaders, names, roots = None, np.zeros((64, SKETCH_BITS // 64), np.uint64), [], []
    for batch in batches:
        left, right = [], []
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(batch.num_rows, -1)
        for band, name, own in zip(batch["band"].to_pylist(), batch["name"].to_pylist(), sketches):
            if band != current:
                current, names, roots = band, [], []
            alike = similarity(np.bitwise_count(leaders[:len(names)] ^ own).sum(1))
            tied = sorted({roots[i] for i in np.flatnonzero(alike >= TIED).tolist()})
            for other in tied[1:]:
                left.append(names[tied[0]])
                right.append(names[other])
                roots = [tied[0] if r == other else r for r in roots]
            if tied:
                left.append(names[tied[0]])
                right.append(name)
            if not len(alike) or alike.max() < LEADER:
                if len(names) == len(leaders):
                    leaders = np.concatenate([leaders, np.zeros_like(leaders)])
                leaders[len(names)] = own
                roots.append(tied[0] if tied else len(names))
                names.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[code]
    owner, column = owner[shared[code]], column[shared[code]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        own = (column >= at) & (column < at + COLUMNS)
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[own], column[own] - at] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    return linked


def confirmed(percent: int):
    """Ties of each class to the first class it can reach over confirmed links, for the groups in a cell."""

    def check(table):
        import pyarrow as pa
        left, right = [], []
        group, name = table["root"].to_numpy(), table["name"].to_numpy()
        order = np.argsort(group, kind="stable")
        sets = table["shingles"]
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            linked = links([np.frombuffer(sets[int(i)].as_py(), np.uint64) for i in rows], percent)
            first, before = np.arange(len(rows)), None
            while before is None or (first != before).any():
                before, first = first, np.where(linked, first, len(rows)).min(1)
            own = np.flatnonzero(first != np.arange(len(rows)))
            left += name[rows[first[own]]].tolist()
            right += name[rows[own]].tolist()
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return check


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of word shingles share at least ``percent`` of their union;
    component_id is the smallest id reachable over links, and the document with that id is kept.  White
    space separates words and A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle.  A null text or one without words is linked with nothing, and so is a row without an id.
    Rows with equal ids count as one document with several texts.  At the threshold itself, the bands
    miss a link between two otherwise unconnected documents with a chance of about 3 in a million.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = signatures(texts, shingle_words).checkpoint()
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("name"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    banded = classes.select("name", "sketch", F.explode("bands").alias("band"))
    several = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    ties = (banded.join(several, "band").repartition("band").sortWithinPartitions("band", "name")
            .mapInArrow(loose_ties, "a long, b long"))
    groups = connected_components(ties)
    members = groups.union(groups.select("root", "root").distinct()).toDF("name", "root")

    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cells = members.count() // (2 * BLOCK) + 1
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    dealt = (members.join(sizes, "root").withColumn("own", own).withColumn("other", F.explode(others))
             .select("name", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(cells)))
                     .otherwise(F.col("root")).alias("cell"), (F.col("blocks") == 1).alias("small")))

    def shingled(batches: Iterator) -> Iterator:
        import pyarrow as pa
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), hashes, shingle_words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["name", "shingles"])

    sets = (texts.join(members.select(F.col("name").alias("doc_id")), "doc_id", "left_semi")
            .mapInArrow(shingled, "name long, shingles binary").where(F.length("shingles") > 0))
    found = (dealt.join(sets, "name").groupBy("small", "cell", "low", "high")
             .applyInArrow(confirmed(percent), "a long, b long"))
    components = connected_components(found).withColumnRenamed("node", "name")
    named = classes.select("digest", "name").join(components, "name", "left").select(
        "digest", F.coalesce("root", "name").alias("root"))
    component = F.coalesce("root", "doc_id")
    return (signed.select("doc_id", "n_shingles", "digest")
            .join(named.withColumnRenamed("digest", "of"), (F.col("digest") == F.col("of")) & F.col("doc_id").isNotNull(), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
