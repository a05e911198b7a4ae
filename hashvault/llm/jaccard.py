"""Near-duplicate documents: a Jaccard similarity join over word shingles.

The join is exact. Documents with the same shingle set form one class. For two classes
to be similar enough, they must share a shingle among the rarest quarter of each set
(rare by one fixed order for the whole corpus), so only those rare shingles are
compared. The work then goes by groups:

1. Every class is compared with the most central class for each rare shingle it shares,
   and joins the family of the most central one that it resembles.
2. Members of a family that are not similar to its centre are compared with those they
   share differences from the centre with. Edited copies of one text have most shingles in
   common but few differences, so this leaves few pairs however large the family.
3. Families are cut to groups of a bounded number of members, and a token-group matrix
   holds which rare shingles occur in which group. A class is a query against every group
   of another family that shares one of its rare shingles.
4. A group is opened only if the query's shingles in the group's union of shingles
   could still reach the threshold. In an opened group each member is compared.

Unions and sets are first compared as bit tables, which hold every shingle at a hashed
place in a fraction of its size. They bound an overlap from above, so no link is lost, and
full shingle sets are only read for the pairs that are left.

Very frequent shingles are found with a count sketch of fixed size. They come last in
the order of rarity, and rows that still carry them are aggregated before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashvault.llm.graph import components
from hashvault.llm.rows import saved
from hashvault.llm.words import Words, list_array, mix, signed, slices, span_hashes, split_words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SKETCH_BITS = 16
FILTER_BITS = 27
GROUP_MEMBERS = 64
FAMILY_PERCENT = 50


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and where each text's runs begin. A text with
    fewer words has its whole word sequence as its only run."""
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], runs)
    starts = np.repeat(words.first[:-1], runs) + within
    return span_hashes(words.hashes, starts, starts + np.repeat(np.minimum(counts, size), runs)), first


def distinct_shingles(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes, A-Z taken as a-z."""
    hashes, first = shingles(split_words(column, lower=True), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _set_id(found: np.ndarray) -> int:
    """Identifies a shingle set: equal for equal sets."""
    return int(signed(mix(np.array([np.sum(mix(found), dtype=np.uint64) + np.uint64(len(found))])))[0])


def _band(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Size classes: similar sets are of the same class or of neighbouring ones."""
    return np.floor(np.log(np.maximum(sizes, 1)) / max(np.log(100 / percent), 1e-3)).astype(np.int32)


def _bit_table(found: np.ndarray, level: int, percent: int) -> np.ndarray:
    """The set as a bit table with about two bits for each shingle of a set of class `level`."""
    longs = int(2 * (100 / percent) ** (level + 1) // 64) + 1
    place = ((found & np.uint64(0xFFFFFFFF)) * np.uint64(64 * longs)) >> np.uint64(32)
    bits = np.zeros(longs, dtype=np.uint64)
    np.bitwise_or.at(bits, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return signed(bits)


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_id (equal for equal shingle sets) of every
    document, with its size class and bit tables for this class and the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = distinct_shingles(part.column("text"), size)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            bands = _band(sizes, percent)
            tables = [pa.array([_bit_table(s, b + next_, percent) for s, b in zip(sets, bands.tolist())], pa.list_(pa.int64())) for next_ in (0, 1)]
            ids = pa.array([_set_id(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(sizes), ids, pa.array(bands), *tables],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "band", "bits", "next_bits"],
            )

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return source.mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_id long, band int, bits array<long>, next_bits array<long>"
    )


def _bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """How many (document, shingle) pairs fall into each of 2**SKETCH_BITS hash buckets:
    an upper bound of each shingle's document count, of fixed size for any corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for part in slices(batches):
            sets = distinct_shingles(part.column("text"), size)
            counts += np.bincount(_bucket_of(np.concatenate(sets)), minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], names=["bucket", "n"])

    rows = documents.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def rare_shingles(documents: DataFrame, frequencies: np.ndarray, size: int, percent: int) -> DataFrame:
    """One row (token, set_id, hot) per document and rare shingle. Two sets that reach
    `percent` share at least one; `hot` marks shingles that may be in very many documents."""
    # Ranks by frequency; shingles of one rank follow by hash.
    ranks = np.empty(len(frequencies), dtype=np.uint64)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies), dtype=np.uint64)
    hot = frequencies > 2 * frequencies.mean() + 1000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, ids = [], []
            for found in distinct_shingles(part.column("text"), size):
                if len(found):
                    keep = len(found) - -(-percent * len(found) // 100) + 1
                    order = (ranks[_bucket_of(found)] << np.uint64(64 - SKETCH_BITS)) | (found & np.uint64((1 << (64 - SKETCH_BITS)) - 1))
                    tokens.append(found[np.argpartition(order, keep - 1)[:keep]])
                    ids.append(np.full(keep, _set_id(found), dtype=np.int64))
            if tokens:
                flat = np.concatenate(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(flat)), pa.array(np.concatenate(ids)), pa.array(hot[_bucket_of(flat)])], names=["token", "set_id", "hot"]
                )

    return documents.select("text").mapInArrow(run, "token long, set_id long, hot boolean")


def _shared(rare: DataFrame) -> DataFrame:
    """The rows (token, set_id) of shingles that several sets have."""
    per_token = Window.partitionBy("token")
    cold = (
        rare.where("NOT hot")
        .select("token", "set_id", F.min("set_id").over(per_token).alias("low"), F.max("set_id").over(per_token).alias("high"))
        .where("low < high")
        .select("token", "set_id")
    )
    frequent = saved(rare.where("hot").select("token", "set_id").distinct())
    lows = frequent.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    return cold.union(frequent.join(lows, "token").select("token", "set_id")).distinct()


def _likely(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose doc_id may be among the wanted ones, so that few others are shuffled.
    A table of 2**FILTER_BITS bits, 16 MB at most, is broadcast; it misses none of them."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    table = wanted.select(bucket.alias("bucket"), bit.alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = documents.withColumn("bucket", bucket).join(F.broadcast(table), "bucket")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("bucket", "bits")


def _sets_of(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """set_id and its shingles for every row (doc_id, set_id) of `wanted`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = distinct_shingles(part.column("text"), size)
            ids = np.array([_set_id(s) for s in sets], dtype=np.int64)
            first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            tokens = list_array(signed(np.concatenate(sets)), first)
            batch = pa.RecordBatch.from_arrays([pa.array(ids), tokens], names=["set_id", "tokens"])
            # Other texts may carry the same doc_id.
            yield batch.filter(pa.array(ids == part.column("set_id").to_numpy()))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = _likely(texts, wanted).join(wanted.withColumnRenamed("doc_id", "wanted_id"), F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    return texts.mapInArrow(run, "set_id long, tokens array<long>").dropDuplicates(["set_id"])


def _count_bits(bits: Column) -> Column:
    return F.aggregate(F.transform(bits, F.bit_count), F.lit(0), lambda total, n: total + n)


def _most_common(bits: Column, size: Column, other: Column) -> Column:
    """No more than so many of a set's `size` shingles can be in the other bit table."""
    both = F.zip_with(bits, other, lambda x, y: x.bitwiseAND(y))
    return _count_bits(both) + size - _count_bits(bits)


def _bounded(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b, ...) of sets of the same or neighbouring size classes, with both sizes,
    a doc_id of each, and `most`, which the number of shingles in common can't exceed."""
    names = ["doc_id", "n_shingles", "band", "bits", "next_bits"]
    side = lambda key: classes.select(F.col("set_id").alias(key), *(F.col(n).alias(f"{n}_{key}") for n in names))
    table = lambda own, other: F.when(F.col(f"band_{own}") < F.col(f"band_{other}"), F.col(f"next_bits_{own}")).otherwise(F.col(f"bits_{own}"))
    most = _most_common(table("a", "b"), F.col("n_shingles_a"), table("b", "a")).alias("most")
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(F.abs(F.col("band_a") - F.col("band_b")) <= 1)
    return both.select(*pairs.columns, "doc_id_a", "doc_id_b", "n_shingles_a", "n_shingles_b", most)


def _reaches(common: str, percent: int) -> Column:
    """Whether so many shingles in common make two sets similar."""
    return (100 + percent) * F.col(common) >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def _both_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    a = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("tokens_a"))
    b = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tokens_b"))
    return pairs.join(a, "a").join(b, "b")


def _sets_of_pairs(pairs: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    wanted = pairs.select(F.col("a").alias("set_id"), F.col("doc_id_a").alias("doc_id")).union(pairs.select("b", "doc_id_b")).distinct()
    return saved(_sets_of(documents, wanted, size))


def _similar(pairs: DataFrame, classes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose shingle sets reach the threshold."""
    left = saved(_bounded(pairs, classes).where(_reaches("most", percent)))
    sets = _sets_of_pairs(left, documents, size)
    common = F.size(F.array_intersect("tokens_a", "tokens_b")).alias("common")
    return saved(_both_sets(left, sets).select("a", "b", "n_shingles_a", "n_shingles_b", common).where(_reaches("common", percent)).select("a", "b"))


def _pairs_with_centres(shared: DataFrame) -> DataFrame:
    """Every set (a) with the most central set (b) of each rare shingle that it shares, and
    b's weight. Central is what has many widely shared shingles among its rarest, such as the
    original of many edited copies, which are less like one another than like the original."""
    spread = shared.groupBy("token").agg(F.count("*").alias("sets"))
    weights = shared.join(spread, "token").groupBy("set_id").agg(F.sum("sets").alias("weight"))
    weighted = shared.join(weights, "set_id")
    centres = weighted.groupBy("token").agg(F.max(F.struct("weight", "set_id")).alias("centre"))
    pairs = shared.join(centres, "token").select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b"), "centre.weight")
    return pairs.where("a <> b").distinct()


def _differences(members: DataFrame, percent: int) -> DataFrame:
    """One row per member of a family and shingle that only the member or only the centre has.

    Let d be the number of these differences, n the member's size and q = d - r * n, where r
    is the share of both sizes in which similar sets may differ. Members a and b are similar
    only if they share (q_a + q_b) / 2 differences. So when all list their differences in one
    order (here: the member's own shingles first, which other copies seldom have), they share
    one that stands far enough to the front in both lists. `reach` is the greatest q of a
    partner for which this shingle does, `far` marks members that are not similar to the
    centre. All numbers are multiplied by 100 + percent to stay whole.
    """
    whole, part = 100 + percent, 100 - percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, centre = (batch.column(c)[row].values.to_numpy() for c in ("tokens_a", "tokens_b"))
                listed = np.concatenate([np.setdiff1d(own, centre, True), np.setdiff1d(centre, own, True)])
                q = whole * len(listed) - part * len(own)
                reach = 2 * whole * np.arange(len(listed), 0, -1) - q
                far = q > part * len(centre)
                # A pair has a far member, so its partner's reach goes beyond this.
                near_front = reach > part * len(centre)
                keep = np.full(len(listed), far) | near_front
                count = int(keep.sum())
                if count:
                    same = lambda value, kind: pa.array(np.full(count, value), kind)
                    yield pa.RecordBatch.from_arrays(
                        [
                            same(batch.column("b")[row].as_py(), pa.int64()),
                            same(batch.column("a")[row].as_py(), pa.int64()),
                            pa.array(listed[keep]),
                            same(q, pa.int64()),
                            pa.array(reach[keep]),
                            same(far, pa.bool_()),
                            pa.array(near_front[keep]),
                        ],
                        names=["family", "set_id", "token", "q", "reach", "far", "near_front"],
                    )

    schema = "family long, set_id long, token long, q long, reach long, far boolean, near_front boolean"
    return members.select("a", "b", "tokens_a", "tokens_b").mapInArrow(run, schema)


def _pairs_in_families(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one family that can be similar, though one is not similar to the
    centre."""
    rows = saved(_differences(members, percent))
    side = lambda kept, name: rows.where(kept).select("family", "token", *(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "q", "reach", "far")))
    far, partner = side("far", "a"), side("near_front", "b")
    once = "set_id_a <> set_id_b AND (NOT far_b OR set_id_a < set_id_b)"
    # Of two far members either may stand for a; both are near the front then.
    joined = far.join(partner, ["family", "token"]).where(f"q_a <= reach_b AND q_b <= reach_a AND {once}")
    return joined.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def _links_by_centre(shared: DataFrame, classes: DataFrame, documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of sets with central sets and within the families around these, and the families
    (set_id, family). A set belongs to the most central set that it resembles."""
    bounded = _bounded(_pairs_with_centres(shared), classes).where(_reaches("most", min(percent, FAMILY_PERCENT)))
    central = saved(bounded)
    homes = central.groupBy("a").agg(F.max(F.struct("weight", "b"))["b"].alias("family"))
    pairs = central.join(homes, "a").withColumn("at_home", F.col("b") == F.col("family"))
    pairs = saved(pairs.where(F.col("at_home") | _reaches("most", percent)).drop("weight", "family"))
    sets = _sets_of_pairs(pairs, documents, size)
    common = F.size(F.array_intersect("tokens_a", "tokens_b")).alias("common")
    compared = saved(_both_sets(pairs, sets).select("a", "b", "at_home", "n_shingles_a", "n_shingles_b", common))
    links = compared.where(_reaches("common", percent)).select("a", "b")
    # If all members are similar to the centre, they are linked already.
    scattered = compared.where(F.col("at_home") & ~_reaches("common", percent)).select("b").distinct()
    members = compared.where("at_home").select("a", "b").join(scattered, "b", "left_semi")
    inside = _similar(_pairs_in_families(_both_sets(members, sets), percent), classes, documents, size, percent)
    families = compared.where("at_home").select(F.col("a").alias("set_id"), F.col("b").alias("family"))
    centres = families.select(F.col("family").alias("set_id")).distinct().join(families, "set_id", "left_anti")
    return links.union(inside), families.union(centres.select("set_id", F.col("set_id").alias("family")))


def _pairs_between_groups(
    shared: DataFrame, joined: DataFrame, families: DataFrame, classes: DataFrame, percent: int, members: int
) -> DataFrame:
    """Pairs of sets of different families that the token-group matrix leaves open."""
    # A set without a family goes with its component; the hash keeps these names apart.
    alone = F.xxhash64(F.coalesce("component", "set_id"), F.lit("component"))
    placed = (
        shared.select("token", "set_id")
        .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(families, "set_id", "left")
        .select("token", "set_id", F.coalesce("family", alone).alias("family"), F.coalesce("component", "set_id").alias("component"))
        .join(classes.select("set_id", "band"), "set_id")
    )
    placed = saved(placed)
    differ = (F.min("family") < F.max("family")) & (F.min("component") < F.max("component"))
    open_tokens = placed.groupBy("token").agg(differ.alias("open")).where("open").select("token")
    # The members of a family are dealt into groups of a bounded number.
    sizes = placed.select("family", "set_id").distinct().groupBy("family").count()
    cuts = F.ceil(F.col("count") / members).cast("long")
    rows = saved(
        placed.join(open_tokens, "token", "left_semi")
        .join(sizes, "family")
        .select("token", "set_id", "component", "family", "band", F.pmod(F.xxhash64("set_id"), cuts).alias("cut"))
    )
    group = ["group", "band", "cut"]
    matrix = rows.select("token", F.col("family").alias("group"), "band", "cut").distinct()
    near_bands = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
    queries = (
        rows.select("token", "set_id", "family", near_bands)
        .join(matrix, ["token", "band"])
        .where("family < group")
        .select("set_id", *group)
        .distinct()
    )
    group_members = saved(rows.select(F.col("family").alias("group"), "band", "cut", F.col("set_id").alias("member"), F.col("component").alias("of")).distinct())
    union = lambda name: F.reduce(F.collect_list(name), F.first(name), lambda all_, one: F.zip_with(all_, one, lambda x, y: x.bitwiseOR(y)))
    unions = (
        group_members.join(classes.select(F.col("set_id").alias("member"), "bits", "next_bits"), "member")
        .groupBy(*group)
        .agg(union("bits").alias("group_bits"), union("next_bits").alias("group_next_bits"))
    )
    asking = classes.select("set_id", "n_shingles", F.col("band").alias("own_band"), "bits", "next_bits")
    own = F.when(F.col("own_band") < F.col("band"), F.col("next_bits")).otherwise(F.col("bits"))
    other = F.when(F.col("band") < F.col("own_band"), F.col("group_next_bits")).otherwise(F.col("group_bits"))
    opened = (
        queries.join(asking, "set_id")
        .join(unions, group)
        .where(100 * _most_common(own, F.col("n_shingles"), other) >= percent * F.col("n_shingles"))
        .select("set_id", *group)
        .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    )
    pairs = opened.join(group_members, group).where(F.coalesce("component", "set_id") != F.col("of"))
    return pairs.select(F.col("set_id").alias("a"), F.col("member").alias("b")).distinct()


def _with_components(documents: DataFrame, size: int, percent: int, members: int = GROUP_MEMBERS) -> DataFrame:
    ids = saved(shingle_sets(documents, size, percent))
    frequencies = shingle_frequencies(documents, size)
    shared = saved(_shared(rare_shingles(documents, frequencies, size, percent)))
    # One row per distinct shingle set.
    first = saved(ids.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    same = ["n_shingles", "band", "bits", "next_bits"]
    alike = ids.select("set_id", "doc_id", *same).join(shared.select("set_id").distinct(), "set_id", "left_semi")
    classes = saved(alike.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in same)))
    links, families = _links_by_centre(shared, classes, documents, size, percent)
    between = _pairs_between_groups(shared, components(links), families, classes, percent, members)
    links = links.union(_similar(between, classes, documents, size, percent))
    joined = components(links).withColumnRenamed("node", "set_id")
    labelled = first.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labelled.join(lowest, "component").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return ids.join(named, "set_id", "left").select("doc_id", "text_hash", "n_shingles", component.alias("component_id"))


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `documents` (doc_id, text).

    Two documents are linked when their distinct `size`-word shingles overlap by at least
    `percent` of their union; component_id is the smallest doc_id reachable by links.
    Null, empty and blank texts have no shingles and stand alone. Repeated rows and
    repeated ids each keep their row. A null doc_id is carried but never names a
    component unless nothing else can. Other columns are not used.
    """
    return _with_components(documents, size, percent).drop("text_hash")


def one_of_each_group(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents, with all their columns, without near duplicates: of each group the one
    with the smallest doc_id stays. Rows that repeat its doc_id with another text of the
    group stay too; rows that repeat doc_id and text are reduced to one. Texts without
    words stay."""
    found = saved(_with_components(documents, size, percent))
    gone = found.where("NOT doc_id <=> component_id").select(F.struct("doc_id", "text_hash").alias("gone")).distinct()
    id_, text_hash = documents["doc_id"].cast("long"), F.xxhash64(documents["text"])
    same = lambda side: id_.eqNullSafe(side["doc_id"]) & text_hash.eqNullSafe(side["text_hash"])
    kept = documents.join(gone, same(gone["gone"]), "left_anti")
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").select(F.struct("doc_id", "text_hash").alias("again"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same(repeated["again"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same(repeated["again"]), "left_anti").union(once)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document in the folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
