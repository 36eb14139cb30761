"""Near-duplicate documents by MinHash signatures and an inverted join on their coordinates.

A text is the set of its distinct five-word shingles. Its signature has ``COORDINATES``
minima of hashed shingles; two texts agree in a coordinate as often as their sets overlap.
Texts are posted under their coordinate-value pairs, and those that agree in at least
``MATCHES`` coordinates are compared on their full sets.

* Prefix: texts with that many agreements agree within the first ``COORDINATES - MATCHES
  + 1`` coordinates, so only those are posted; the others are skipped and counted for
  candidates alone.
* Equal sets are one class from the start, represented by its smallest id.
* A posting list is compared with one hub, its best-connected text, and not pair by pair:
  the work grows with the list and not with its square. Two similar texts that are not both
  similar to their hub differ from it in a common shingle, one that both have beyond it or
  both lack: were there none, the hub would lie between them and be closer to each than
  they are to each other. So texts are posted again under what sets them apart from their
  hub, with a new hub, until a pass links nothing new.
* Runs of ``RUN`` coordinates are posted too. Their lists hold only close texts, which find
  each other there when a large group of less similar ones fills the lists of single values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm import words
from ironledger.llm.components import connected_components
from ironledger.llm.storage import dropped, stored

COORDINATES, MATCHES = 64, 40
POSTED = COORDINATES - MATCHES + 1
RUN = 4
_MULTIPLIERS = words.constants(COORDINATES, 21)
_IN_RUN = words.constants(COORDINATES, 22)
_SIZES = np.arange(POSTED) / POSTED
_BEYOND = -1 << 63  # marks a shingle that a text has beyond another; without it, the text lacks the shingle


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature, postings`` of each text."""
    def sign(batches):
        for batch in batches:
            for part in words.split(batch.column("text")):
                sets = [words.shingle_set(part.hashes[a:b]) for a, b in zip(part.bounds, part.bounds[1:], strict=False)]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                lows = np.zeros((len(sets), COORDINATES), np.uint64)
                keys = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    flat = np.concatenate(sets)
                    cuts = (np.cumsum(sizes) - sizes)[full]
                    for c, by in enumerate(_MULTIPLIERS):
                        lows[full, c] = np.minimum.reduceat(flat * by, cuts)
                    keys[0, full] = np.add.reduceat(flat, cuts)
                    keys[1, full] = np.add.reduceat(words.mix(flat), cuts)
                # Texts of very different size cannot be similar: size bands, shifted from one
                # coordinate to the next so that no pair is always apart, keep their lists short.
                band = np.floor(np.log(np.maximum(sizes, 1))[:, None] / 0.65 + _SIZES).astype(np.uint64)
                posted = words.mix(lows[:, :POSTED] ^ words.mix(band * np.uint64(64) + np.arange(POSTED, dtype=np.uint64)))
                runs = words.mix((lows * _IN_RUN).reshape(len(sets), -1, RUN).sum(2, dtype=np.uint64))
                posted = np.concatenate([posted, runs], 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part.first_row:part.first_row + len(part)], pa.array(sizes),
                    pa.array([k.tobytes() if n else None for k, n in zip(keys.T.copy(), sizes, strict=True)], pa.binary()),
                    _lists((lows >> np.uint64(32)).astype(np.uint32).view(np.int32)), _lists(posted.view(np.int64))],
                    ["doc_id", "n_shingles", "set_key", "signature", "postings"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, signature array<int>, "
                              "postings array<long>"))


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _hub_pairs(postings: DataFrame, weight: str, component: str = "id") -> DataFrame:
    """``id, hub, via`` for each text under a ``key`` of several components; the hub has the largest ``weight``.

    ``via`` is a text from which both are known to differ, where the postings name one.
    """
    hubs = (postings.groupBy("key").agg(F.max(F.struct(weight, -F.col("id"))).alias("top"),
                                        F.min(component).alias("low"), F.max(component).alias("high"))
            .where("low != high").select("key", (-F.col("top")["col2"]).alias("hub")))
    return (postings.select("key", "id", "via").join(hubs, "key").where("id != hub")
            .groupBy("id", "hub").agg(F.min("via").alias("via")))


def _alike(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs whose signatures agree in enough coordinates."""
    hubs = signatures.select(F.col("id").alias("hub"), F.col("signature").alias("hub_signature"))
    equal = F.aggregate(F.zip_with("signature", "hub_signature", lambda a, b: (a == b).cast("int")),
                        F.lit(0), lambda s, x: s + x)
    return pairs.join(signatures, "id").join(hubs, "hub").where(equal >= MATCHES).select("id", "hub", "via")


def _text_differences(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, hub, size, hub_size, apart`` for each pair: both set sizes, and the shingles that only one has.

    Those that the text has come first, marked as ``_BEYOND``, then those that it lacks.
    """
    def compare(batches):
        for batch in words.pieces(batches):
            hubs = {}
            for part in words.split(batch.column("hub_text")):
                hubs.update({part.first_row + i: words.shingle_set(part.hashes[a:b])
                             for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:], strict=False))})
            sizes, hub_sizes, apart = [], [], []
            for part in words.split(batch.column("text")):
                for i, (a, b) in enumerate(zip(part.bounds, part.bounds[1:], strict=False)):
                    own, hub = words.shingle_set(part.hashes[a:b]), hubs[part.first_row + i]
                    sizes.append(len(own))
                    hub_sizes.append(len(hub))
                    beyond, lacking = (np.setdiff1d(x, y, True) >> np.uint64(1) for x, y in ((own, hub), (hub, own)))
                    apart.append(np.concatenate([beyond.view(np.int64) | _BEYOND, lacking.view(np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hub"), pa.array(sizes, pa.int64()), pa.array(hub_sizes, pa.int64()),
                 pa.array(apart, pa.list_(pa.int64()))], ["id", "hub", "size", "hub_size", "apart"])

    involved = pairs.select("id").unionByName(pairs.select(F.col("hub").alias("id"))).distinct()
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string"))
             .join(involved, "id").dropDuplicates(["id"]))
    return (pairs.join(texts, "id")
            .join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
            .select("id", "hub", "text", "hub_text")
            .mapInArrow(compare, "id long, hub long, size long, hub_size long, apart array<long>"))


def _differences(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """As ``_text_differences``, without the texts: from how both of a pair differ from their text ``via``.

    A shingle sets two texts apart if it sets exactly one of them apart from a third. What the hub
    has beyond the third is what the text lacks, and the other way round.
    """
    own = known.select("id", F.col("hub").alias("via"), "size", F.col("apart").alias("own"))
    other = known.select(F.col("id").alias("hub"), F.col("hub").alias("via"), F.col("size").alias("hub_size"),
                         F.col("apart").alias("other"))
    return pairs.join(own, ["id", "via"]).join(other, ["hub", "via"]).select(
        "id", "hub", "size", "hub_size",
        F.array_sort(F.concat(F.array_except("own", "other"), F.transform(
            F.array_except("other", "own"), lambda s: s.bitwiseXOR(F.lit(_BEYOND))))).alias("apart"))


def _similar(size, hub_size, apart, percent: int):
    """Whether two sets that ``apart`` shingles tell apart have at least ``percent`` of their union in common."""
    return 100 * (size + hub_size - apart) >= percent * (size + hub_size + apart)


def _linked(differences: DataFrame, percent: int) -> DataFrame:
    """The similar pairs, as ``a, b``."""
    return differences.where(_similar(F.col("size"), F.col("hub_size"), F.size("apart"), percent)).select(
        F.col("id").alias("a"), F.col("hub").alias("b"))


def _possible(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar: two texts differ at least by as much as their numbers of shingles do, and
    their numbers of differences from ``via``."""
    numbers = known.select("id", F.col("hub").alias("via"), F.struct("size", F.size("apart").alias("apart")).alias("own"))
    hubs = numbers.select(F.col("id").alias("hub"), "via", F.col("own").alias("other"))
    least = F.greatest(*[F.abs(F.col(f"own.{n}") - F.col(f"other.{n}")) for n in ("size", "apart")])
    return (pairs.join(numbers, ["id", "via"]).join(hubs, ["hub", "via"])
            .where(_similar(F.col("own.size"), F.col("other.size"), least, percent)).select("id", "hub", "via"))


def _with_component(table: DataFrame, groups: DataFrame, node: str) -> DataFrame:
    """``table`` with ``of_<node>``, the component of its column ``node``; a text without links is its own."""
    found = groups.select(F.col("node").alias(node), F.col("component").alias(f"of_{node}"))
    return table.join(found, node, "left").withColumn(f"of_{node}", F.coalesce(f"of_{node}", node))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs (doc_id, text)``.

    Two texts are linked if their shingle sets have at least ``percent`` of their union in
    common; components join what is linked over others, ``component_id`` is the smallest id
    in it, and the document with that id is ``kept``. Texts without words are linked with
    nothing. MinHash misses a pair at the very threshold with a probability of about 1 in
    10^5, less above it.
    """
    signed = stored(_signatures(docs))
    classes = stored(signed.where("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
                          F.first("postings").alias("postings")))
    sets = stored(signed.select("doc_id", "n_shingles", "set_key"))
    dropped(signed)
    postings = classes.select(F.explode("postings").alias("key"), "id")
    shared = stored(postings.join(postings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key"))
    weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    signatures = stored(classes.select("id", "signature").join(weights, "id", "left_semi"))
    dropped(classes)
    pairs = stored(_alike(_hub_pairs(shared.join(weights, "id").withColumn("via", F.lit(None).cast("bigint")), "weight"),
                          signatures))
    dropped(shared)
    known = stored(_text_differences(pairs, docs))
    seen, links = pairs, stored(_linked(known, percent))
    # A text similar to another differs from it in at most this many shingles. If both differ from
    # their hub in a common one, then in one of that many first ones and the next.
    first = F.floor((100 - percent) * F.col("size") / percent).cast("int") + 1
    while True:
        groups = stored(connected_components(links))
        # Texts of several components around one hub may still be similar to each other.
        around = _with_component(known.select("id", "hub"), groups, "id")
        mixed = around.groupBy("hub").agg(F.min("of_id").alias("low"), F.max("of_id").alias("high")).where("low != high")
        rest = (_with_component(known.join(mixed, "hub", "left_semi"), groups, "id")
                .select("id", F.col("hub").alias("via"), "of_id", (-F.size("apart")).alias("weight"),
                        F.explode(F.slice("apart", F.lit(1), first)).alias("shingle"))
                .select("id", "via", "of_id", "weight", F.xxhash64("via", "shingle").alias("key")))
        pairs = stored(_alike(_hub_pairs(rest, "weight", "of_id").join(seen, ["id", "hub"], "left_anti"), signatures))
        between = _with_component(_with_component(pairs, groups, "id"), groups, "hub").where("of_id != of_hub")
        found = stored(_linked(_differences(_possible(between, known, percent), known), percent))
        if found.isEmpty():
            break
        seen, links = seen.unionByName(pairs), links.unionByName(found)
        before, known = known, stored(_differences(pairs, known))
        dropped(before)
    dropped(known)
    member = (sets.join(sets.groupBy("set_key").agg(F.min("doc_id").alias("id")), "set_key", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left"))
    return member.select("doc_id", "n_shingles",
                         F.coalesce("component", "id", "doc_id").alias("component_id")
                         ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
