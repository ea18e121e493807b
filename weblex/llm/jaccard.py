"""Near-duplicate documents: an exact join of shingle sets at a Jaccard similarity.

Two similar sets differ in few elements. So if the universe of hashes is cut into more segments
than that, some segment holds the same elements of both. Sets are keyed by what each of their
segments holds, in the partition made for their size band and in that of the next smaller band.
Where it takes fewer keys, a band uses half as many segments with one-deletion neighbourhoods,
which also match when one element differs. Sets that share a key are candidates; a bound on
their difference from small bit maps drops most wrong ones, and the sets themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblex.llm.components import component_labels
from weblex.llm.words import mix, shingle_set
from weblex.session import new_run_dir, store_table

# Sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75
LEAST_PARITY_BITS = 64
# Keys that one task compares at a time; the number of groups grows with the input.
GROUP_KEYS = 2_000_000
LEAST_GROUPS = 64
# All pairs of sets with an equal key are compared, unless they are more than this and one.
# Then each is first compared with the set that has most crowded keys: of edited copies, that is
# the text they were made from. Sets of a crowded key that these links leave in different groups
# are all compared afterwards.
NEIGHBOURS = 16
# Sets of a crowded key in one block; two blocks are compared at a time.
BLOCK_SETS = 1024

# Texts whose keys are sorted into parts at a time, which bounds what a task holds.
TEXTS_AT_ONCE = 2500

KEY_SCHEMA = "part int, keys binary, owners binary, sets binary, sizes binary"


def _bands(largest: int = 1 << 31) -> tuple[np.ndarray, list[tuple[int, int, bool]]]:
    """Upper size of each band, and its (allowed difference, segments, with deletions)."""
    tops, plans, low = [], [], 1
    while low <= largest:
        top = low * 100 // PERCENT
        allowed = top * (100 - PERCENT) // PERCENT
        exact = 1 if not allowed else -(-top * 42 // 100) + 2
        halved = allowed // 2 + 1
        # A neighbourhood has a key for each element and one for the whole segment.
        deletions = top + halved < exact
        plans.append((allowed, halved if deletions else exact, deletions))
        tops.append(top)
        low = top + 1
    return np.array(tops), plans


BAND_TOPS, BAND_PLANS = _bands()


def segment_keys(elements: np.ndarray) -> np.ndarray:
    """Keys of a set given as sorted distinct hashes.

    Segments that hold nothing have no key. If too few are left to guarantee a match, the set
    also takes part in a further round with other segments. Two sets without the guarantee in
    one round both reach the next, so no similar pair is missed.
    """
    size = len(elements)
    if not size:
        return np.empty(0, np.uint64)
    band = int(np.searchsorted(BAND_TOPS, size))
    smaller = band and -(-size * PERCENT // 100) <= BAND_TOPS[band - 1]
    keys = []
    for number in (band, band - 1) if smaller else (band,):
        allowed, segments, deletions = BAND_PLANS[number]
        ordered, scheme, strength = elements, number << 8, 0
        while True:
            # Segments are ranges of the hash, so each is a run of the sorted elements.
            places = (ordered >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(places, prepend=places[:1] + np.uint64(1)))
            scrambled = mix(ordered + np.uint64(scheme))
            sums = np.add.reduceat(scrambled, starts)
            salt = places * np.uint64(0x9E3779B97F4A7C15) + np.uint64(scheme)
            keys.append(mix(sums + salt[starts]))
            strength = len(starts)
            if deletions:
                counts = np.diff(np.append(starts, size))
                several = np.repeat(counts > 1, counts)
                keys.append(mix(np.repeat(sums, counts) - scrambled + salt)[several])
                strength += int((counts > 1).sum())
            if strength > allowed:
                break
            scheme += 1
            ordered = np.sort(mix(elements + np.uint64(scheme)))
    return np.concatenate(keys)


def set_id(elements: np.ndarray) -> int:
    """A 64-bit name of a set; two different sets share one with negligible probability."""
    return xxhash.xxh3_64_intdigest(elements.tobytes())


def parity_bits(elements: np.ndarray) -> bytes:
    """For each bucket of hashes, whether it holds an odd number of elements.

    There are at least as many buckets as elements, and always a power of two.
    """
    bits = max(LEAST_PARITY_BITS, 1 << max(0, len(elements) - 1).bit_length())
    places = (elements & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Elements in which two sets differ at least: each changes one bit of the parity."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _members(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        elements = shingle_set(text)
        name = int(np.uint64(set_id(elements)).astype(np.int64)) if len(elements) else None
        rows.append((name, len(elements), parity_bits(elements)))
    names, sizes, parities = zip(*rows) if rows else ((), (), ())
    return pd.DataFrame(
        # A plain column of integers and nulls would turn into floats and lose digits.
        {
            "set_id": pd.array(names, "Int64"),
            "n_shingles": pd.array(sizes, "int64"),
            "parity": pd.Series(parities, dtype=object),
        }
    )


def _sets_and_keys(frames: Iterator[pd.DataFrame]) -> Iterator[dict[int, tuple[int, np.ndarray]]]:
    """Size and keys of each set, for some texts at a time; a set comes once in each frame."""
    for frame in frames:
        seen = set()
        for start in range(0, len(frame), TEXTS_AT_ONCE):
            found = {}
            for text in frame["text"].iloc[start : start + TEXTS_AT_ONCE]:
                elements = shingle_set(text)
                if len(elements) and (name := set_id(elements)) not in seen:
                    seen.add(name)
                    found[name] = (len(elements), segment_keys(elements))
            yield found


def _key_blocks(groups: int):
    def emit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in _sets_and_keys(frames):
            if not found:
                continue
            names = np.array(list(found), np.uint64)
            sizes = np.array([size for size, _ in found.values()], np.uint32)
            keys = np.concatenate([keys for _, keys in found.values()])
            owners = np.repeat(np.arange(len(names)), [len(keys) for _, keys in found.values()])
            parts = (keys % np.uint64(groups)).astype(np.int64)
            order = np.argsort(parts, kind="stable")
            cuts = np.flatnonzero(np.diff(parts[order])) + 1
            rows = []
            for block in np.split(order, cuts):
                used, places = np.unique(owners[block], return_inverse=True)
                short = (keys[block] >> np.uint64(32)).astype("<u4")
                rows.append(
                    (
                        int(parts[block[0]]),
                        short.tobytes(),
                        places.astype("<u2" if len(used) <= 65536 else "<u4").tobytes(),
                        names[used].tobytes(),
                        sizes[used].tobytes(),
                    )
                )
            yield pd.DataFrame(rows, columns=["part", "keys", "owners", "sets", "sizes"])

    return emit


def candidate_pairs(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pairs of sets (``a`` < ``b``) that share a key and whose sizes allow a link.

    Where more sets share a key than are all compared, a row with this ``crowded`` key names
    each of them as ``a``.
    """
    names, sizes, keys, owners, base = [], [], [], [], 0
    for row in blocks.itertuples():
        own, key = np.frombuffer(row.sets, np.uint64), np.frombuffer(row.keys, "<u4")
        width = len(row.owners) // len(key)
        owners.append(np.frombuffer(row.owners, f"<u{width}").astype(np.int64) + base)
        names.append(own)
        sizes.append(np.frombuffer(row.sizes, np.uint32))
        keys.append(key)
        base += len(own)
    names, first, nodes = np.unique(
        np.concatenate(names).view(np.int64), return_index=True, return_inverse=True
    )
    sizes = np.concatenate(sizes)[first].astype(np.int64)
    codes = np.unique(
        np.concatenate(keys).astype(np.uint64) << np.uint64(32)
        | nodes[np.concatenate(owners)].astype(np.uint64)
    )
    keys, nodes = codes >> np.uint64(32), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = np.minimum(sizes[nodes[left]], sizes[nodes[right]])
        high = np.maximum(sizes[nodes[left]], sizes[nodes[right]])
        fit = low * 100 >= high * PERCENT
        return nodes[left[fit]] << 32 | nodes[right[fit]]

    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    lengths = np.diff(np.append(starts, len(keys)))
    in_crowd = np.repeat(lengths > NEIGHBOURS + 1, lengths)
    crowded = np.flatnonzero(in_crowd)
    found = []
    for step in range(1, NEIGHBOURS + 1):
        left = np.flatnonzero((keys[step:] == keys[:-step]) & ~in_crowd[:-step])
        found.append(pairs(left, left + step))
    members = pd.DataFrame(
        {
            "a": names[nodes[crowded]],
            "b": pd.array([None] * len(crowded), "Int64"),
            "crowded": keys[crowded].astype(np.int64) | int(blocks["part"].iloc[0]) << 32,
        }
    )
    pair = np.unique(np.concatenate(found))
    pairs_found = pd.DataFrame(
        {
            "a": names[pair >> 32],
            "b": pd.array(names[pair & 0xFFFFFFFF], "Int64"),
            "crowded": pd.array([None] * len(pair), "Int64"),
        }
    )
    return pd.concat([pairs_found, members.astype({"crowded": "Int64"})], ignore_index=True)


def _fold(bits: bytes, width: int) -> np.ndarray:
    """Parity bits for fewer buckets, as so many 64-bit words."""
    words = np.frombuffer(bits, np.uint64)
    return np.bitwise_xor.reduce(words.reshape(-1, width), axis=0)


def pairs_across_groups(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of sets (``a`` < ``b``) that may link but have different labels.

    If the sets come from two blocks (``own``), only pairs of one from each count.
    """
    block = block.sort_values("n_shingles", ignore_index=True)
    names, sizes, labels, own = (block[c].to_numpy() for c in ("set_id", "n_shingles", "label", "own"))
    several = own.min() != own.max()
    ends = np.searchsorted(sizes * PERCENT, sizes * 100, side="right")
    widths = block["parity"].map(len).to_numpy() // 8
    found = []
    for width in np.unique(widths):
        # No later set has fewer bits than these.
        first, last = np.searchsorted(widths, [width, width + 1])
        end = ends[last - 1]
        bits = np.stack([_fold(parity, width) for parity in block["parity"][first:end]])
        for i in range(first, last):
            after = slice(i + 1, ends[i])
            fit = labels[after] != labels[i]
            if several:
                fit &= own[after] != own[i]
            differ = np.bitwise_count(bits[i + 1 - first : ends[i] - first] ^ bits[i - first])
            differ = differ.sum(axis=1, dtype=np.int64)
            fit &= (100 + PERCENT) * differ <= (100 - PERCENT) * (sizes[after] + sizes[i])
            others = names[after][fit]
            found.append(np.stack([np.minimum(others, names[i]), np.maximum(others, names[i])]))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": a, "b": b})


def _pairs_of_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``pairs_across_groups`` of each two blocks, whose sets come one after the other.

    Most blocks are small, and one call for many of them saves most of the time. No more than the
    sets of two blocks are kept from one frame to the next.
    """
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        places = frame[["bundle", "low", "high"]].to_numpy()
        starts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
        bounds = [0, *starts.tolist()]
        found = [pairs_across_groups(frame.iloc[a:b]) for a, b in zip(bounds, bounds[1:])]
        if found:
            yield pd.concat(found, ignore_index=True)
        rest = frame.iloc[bounds[-1] :]
    if rest is not None and len(rest):
        yield pairs_across_groups(rest)


def _may_link(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    """Whether sets with these parities and this sum of sizes can be similar enough."""
    differ = np.fromiter(map(least_difference, a, b), np.int64, len(a))
    return pd.Series((100 + PERCENT) * differ <= (100 - PERCENT) * sizes.to_numpy())


def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def link(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= PERCENT * (len(x) + len(y) - both)

    return pd.Series([link(x, y) for x, y in zip(a, b)], dtype=bool)


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents with similar shingle sets and name the group of each.

    ``documents`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``text_hash``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach. A document
    without words links with nothing. Repeated rows give a row each and share their group; a
    null ``doc_id`` never names one. Other columns are left out.
    """
    return _named_members(documents).select("doc_id", "text_hash", "n_shingles", "component_id")


def _named_members(documents: DataFrame) -> DataFrame:
    """Documents with their group, and whether theirs is the row to keep of it (``kept``).

    That is the smallest ``doc_id``, one without an id only if the whole group has none, and
    then the smallest hash of the text. Repeated rows agree; without words, ``kept`` is null.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    documents = documents.select("doc_id", "text")
    describe = F.pandas_udf(_members, "struct<set_id: bigint, n_shingles: bigint, parity: binary>")
    members = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), describe("text").alias("found")
    ).select("doc_id", "text_hash", "found.*")
    members = store_table(members, f"{folder}/members")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    groups = max(LEAST_GROUPS, int(total // GROUP_KEYS))
    candidates = (
        documents.select("text")
        .mapInPandas(_key_blocks(groups), KEY_SCHEMA)
        .groupBy("part")
        .applyInPandas(candidate_pairs, "a bigint, b bigint, crowded bigint")
    )
    candidates = store_table(candidates, f"{folder}/candidates")
    crowded = candidates.where("crowded is not null").select("crowded", F.col("a").alias("set_id"))
    candidates = candidates.where("crowded is null").select("a", "b")
    candidates = candidates.union(_pairs_with_centres(crowded)).distinct()
    rows = members.where("set_id is not null").groupBy("doc_id", "text_hash").count()
    repeated = not rows.where("count > 1").isEmpty()
    sets = members.where("set_id is not null").groupBy("set_id")
    sets = sets.agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "parity")).alias("one"))
    may_link = F.pandas_udf(_may_link, "boolean")
    small = sets.select("set_id", "one.n_shingles", "one.parity")
    pairs = (
        candidates.join(small.toDF("a", "size_a", "bits_a"), "a")
        .join(small.toDF("b", "size_b", "bits_b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * PERCENT)
        .where(may_link("bits_a", "bits_b", F.col("size_a") + F.col("size_b")))
        .select("a", "b")
    )
    pairs = store_table(pairs, f"{folder}/pairs")
    links = store_table(_verified(pairs, sets, documents, repeated), f"{folder}/links")
    labels = component_labels(links)
    rest = store_table(_rest_of_crowded(crowded, labels, small), f"{folder}/rest")
    if not rest.isEmpty():
        more = store_table(_verified(rest, sets, documents, repeated), f"{folder}/more-links")
        labels = component_labels(links.union(more))
    named = members.join(labels.toDF("set_id", "label"), "set_id", "left")
    named = named.withColumn("label", F.coalesce("label", "set_id"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    names = named.where("label is not null").groupBy("label").agg(F.min(rank).alias("least"))
    return named.join(names, "label", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.when(
            F.col("label").isNotNull(),
            F.col("doc_id").eqNullSafe(F.col("least.doc_id"))
            & (F.col("text_hash") == F.col("least.text_hash")),
        ).alias("kept"),
    )


def _pairs_with_centres(crowded: DataFrame) -> DataFrame:
    """Each set of a crowded key with that of them which has most crowded keys.

    Keys of the same copies mostly agree on that set, so a copy has few pairs however many keys
    it shares.
    """
    counted = crowded.join(crowded.groupBy("set_id").agg(F.count("*").alias("n")), "set_id")
    centres = counted.groupBy("crowded").agg(F.max(F.struct("n", "set_id")).alias("most"))
    return (
        crowded.join(centres.select("crowded", F.col("most.set_id").alias("centre")), "crowded")
        .where("set_id != centre")
        .select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b"))
        .distinct()
    )


def _rest_of_crowded(crowded: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that may link among sets with a crowded key which links left in different groups.

    Copies of one text share many keys, each held by most of them. Keys are bundled by the set
    with the smallest hash that holds them, so that such copies meet in a few bundles instead of
    once for each key. The sets of a bundle are dealt into blocks of bounded size, and each two
    blocks meet in a task of their own. Sets of one group aren't compared again.
    """
    named = crowded.join(labels.toDF("set_id", "label"), "set_id", "left")
    named = named.withColumn("label", F.coalesce("label", "set_id"))
    mixed = (
        named.groupBy("crowded")
        .agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.min(F.xxhash64("set_id")).alias("bundle"),
        )
        .where("low != high")
        .select("crowded", "bundle")
    )
    bundled = named.join(mixed, "crowded").select("bundle", "set_id", "label").distinct()
    blocks = bundled.groupBy("bundle").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    held = (
        bundled.join(blocks, "bundle")
        .join(sets, "set_id")
        .withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    )
    return (
        held.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("bundle", "low", "high", "own", "set_id", "label", "n_shingles", "parity")
        .repartition("bundle", "low", "high")
        .sortWithinPartitions("bundle", "low", "high")
        .mapInPandas(_pairs_of_blocks, "a bigint, b bigint")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, documents: DataFrame, repeated: bool
) -> DataFrame:
    """Pairs whose whole sets are similar enough, read again from one document of each.

    If rows are ``repeated``, that document comes several times, of which one is compared.
    """
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    wanted = wanted.join(sets, "set_id").select(
        "set_id", F.col("one.doc_id").alias("of_doc"), F.col("one.text_hash").alias("of_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("text") == F.col("of_hash"))

    @F.pandas_udf("binary")
    def elements(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text).tobytes())

    texts = documents.join(wanted, same).select("set_id", "text")
    texts = texts.dropDuplicates(["set_id"]) if repeated else texts
    texts = texts.select("set_id", elements("text").alias("elements"))
    linked = F.pandas_udf(_linked, "boolean")
    return (
        pairs.join(texts.toDF("a", "x"), "a")
        .join(texts.toDF("b", "y"), "b")
        .where(linked("x", "y"))
        .select("a", "b")
    )


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row of each group, that with the smallest ``doc_id``.

    A row without an id is kept only if its whole group has none. Of repeated rows, any one
    stays. Documents without words all stay, as they are linked with nothing. All columns stay.
    """
    folder = new_run_dir(documents.sparkSession, "near-duplicate-rows")
    rows = (
        _named_members(documents)
        .where("kept is not null")
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_hash"))
        .agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    )
    extra = store_table(rows.where("n > 1 or not kept"), f"{folder}/extra")
    # Columns are taken from their tables, as the documents may have others of the same names.
    same = documents["doc_id"].eqNullSafe(extra["of_doc"]) & (
        F.xxhash64(documents["text"]) == extra["of_hash"]
    )
    single = documents.join(extra.select("of_doc", "of_hash"), same, "left_anti")
    repeated = extra.where("kept").select("of_doc", "of_hash")
    if repeated.isEmpty():
        return single
    return single.union(
        documents.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    groups = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id")
