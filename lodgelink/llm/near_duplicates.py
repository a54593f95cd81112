"""Near duplicates by an inverted join of MinHash signatures.

Each coordinate of a document's signature and its value make a token; the share of
tokens that two documents have in common estimates the similarity of their shingle
sets. Documents are posted under their rarest tokens only: two documents with
``MATCHES`` common tokens must meet under one of the first
``COORDINATES - MATCHES + 1`` of each. Documents that meet often enough are compared
on their full sets. Pairs that known links already connect are skipped, so a large
group of near copies costs about one comparison for each member. Near copies that are
still apart after that meet as blocks: rows of the join are pairs of blocks, and the
members of two blocks are compared side by side, so no table lists the pairs of a group.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.llm.windows import WORDS, rolling
from lodgelink.operators.graph import connected_components
from lodgelink.workspace import stage

#: Signature length, and the common coordinates that make a pair worth comparing. A pair of
#: similarity 0.75 has fewer with a probability of about 1 in 10,000, one of 0.8 of 1 in a million.
COORDINATES, MATCHES = 64, 35

#: Common coordinates that put two sets into the same neighbourhood, whose members share blocks.
NEIGHBOURS = 16

#: Pairs whose texts are held together to compare them, on average.
CELL_PAIRS = 4_000

#: Links of which one task finds what they connect, on average.
MERGED_LINKS = 100_000

#: n sets that nearness connects form sqrt(n) / BLOCK_FACTOR blocks, so the pairs of their blocks grow with n, not its square.
BLOCK_FACTOR = 4

#: Words of a shingle, and the least similarity of a link as a percentage.
SHINGLE, PERCENT = 5, 75

_UPPER_TO_LOWER = bytes(range(256)).lower()
_FACTORS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text by hash; a text with fewer words has one."""
    words = WORDS.read((text or "").encode().translate(_UPPER_TO_LOWER))
    return np.unique(rolling(words.hashes[words.codes], min(SHINGLE, len(words.codes)) or 1))


def signature(found: np.ndarray) -> np.ndarray:
    return np.array([(found * f).min() for f in _FACTORS], np.uint64).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, tokens = [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py())
            sizes.append(len(found))
            mixed = [(found * f ^ (found >> np.uint64(31)) * f).sum(dtype=np.uint64) for f in _FACTORS[:2]]
            sets.append(np.array(mixed, np.uint64).tobytes() if len(found) else None)
            tokens.append(signature(found) if len(found) else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))]
        names = ["id", "copy", "n_shingles", "set", "signature"]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["copy"], *columns], names=names)


class _Block(NamedTuple):
    """Members of a block; ``joined`` has their sets one after the other."""

    components: np.ndarray
    sets: list[np.ndarray]
    joined: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, members: list[tuple[int, str]]) -> _Block:
        components, texts = zip(*members)
        sets = [shingles(t) for t in texts]
        return cls(np.array(components), sets, np.concatenate(sets), np.array([len(s) for s in sets]))

    def similar(self, found: np.ndarray) -> np.ndarray:
        """Which members are similar enough to a set."""
        place = np.searchsorted(found, self.joined)
        hits = found[np.minimum(place, len(found) - 1)] == self.joined
        common = np.add.reduceat(hits, np.cumsum(self.sizes) - self.sizes, dtype=np.int64)
        return 100 * common >= PERCENT * (self.sizes + len(found) - common)


def _root(parents: dict[int, int], node: int) -> int:
    while (above := parents.get(node, node)) != node:
        parents[node] = node = parents.get(above, above)
    return node


def _connected(links: Iterable[tuple[int, int]]) -> pa.Table:
    """Each node with the smallest one that links lead to, so fewer rows than there are nodes."""
    parents = {}
    for a, b in links:
        one, other = _root(parents, a), _root(parents, b)
        if one != other:
            parents[max(one, other)] = min(one, other)
    return pa.table({"a": pa.array(parents, pa.int64()), "b": pa.array([_root(parents, node) for node in parents], pa.int64())})


def _compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
    """Which components the block pairs of one cell connect, found on full sets."""
    members = defaultdict(list)
    for block, *member in zip(*(texts[c].to_pylist() for c in ("block", "component", "text"))):
        members[block].append(member)
    blocks = {name: _Block.of(of) for name, of in members.items()}

    def links() -> Iterator[tuple[int, int]]:
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            others = blocks[b]
            for component, found in zip(blocks[a].components.tolist(), blocks[a].sets):
                apart = others.components != component
                if apart.any():
                    for other in others.components[apart & others.similar(found)].tolist():
                        yield component, other

    return _connected(links())


def _merge(links: pa.Table) -> pa.Table:
    return _connected(zip(links["a"].to_pylist(), links["b"].to_pylist()))


def _links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Links between the components of members (``block, component, text``) of the paired blocks ``a, b``; ``n`` counts a pair's comparisons.

    Pairs are dealt to a square of cells, so a text with many pairs travels once a row or column.
    Cells find many ways between the same components, so what they connect is merged once more.
    """
    pairs = stage(pairs, "pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 0
    side = max(16, math.isqrt(total // CELL_PAIRS))
    row, column = (F.pmod(F.xxhash64(c), F.lit(side)) for c in "ab")
    dealt = pairs.withColumn("cell", row * side + column)
    needed = dealt.select("cell", F.explode(F.array("a", "b")).alias("block")).distinct()
    held = needed.join(members, "block").select(F.col("cell").alias("at"), "block", "component", "text")
    compared = stage(dealt.groupBy("cell").cogroup(held.groupBy("at")).applyInArrow(_compare, "a long, b long"), "links")
    part = F.pmod(F.xxhash64("a", "b"), F.lit(1 + compared.count() // MERGED_LINKS))
    return stage(compared.groupBy(part).applyInArrow(_merge, "a long, b long"), "links")


def _common(left: Column, right: Column) -> Column:
    """Coordinates in which two signatures agree."""
    return F.aggregate(F.zip_with(left, right, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def _postings(sets: DataFrame) -> DataFrame:
    """``token, id, home``: each set under its rarest tokens that others have too, in its own class of sizes (home) and the next."""
    tokens = sets.select("id", F.posexplode("signature").alias("at", "value")).select("id", F.xxhash64("at", "value").alias("token"))
    shared = stage(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "tokens")
    own = tokens.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("own"))
    prefix = F.slice("own", 1, F.size("own") - MATCHES + 1)
    posted = own.where(F.size("own") >= MATCHES).select("id", F.explode(prefix["token"]).alias("token"))
    # Similar sets have similar sizes: they fall into the same class of sizes or the next, so one of them is at home where they meet.
    size = F.floor(F.log("n_shingles") / -math.log(PERCENT / 100) + 1e-6)
    sizes = sets.select("id", F.explode(F.create_map(size, F.lit(True), size + 1, F.lit(False))).alias("size", "home"))
    return posted.join(sizes, "id").select("id", F.xxhash64("token", "size").alias("token"), "home")


def _blocks(ids: DataFrame, near: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component, block``: sets that nearness leads to share blocks, those linked with the smallest apart from the others."""
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    around = connected_components(near, "a", "id").select(F.col("node").alias("id"), F.col("component").alias("around"))
    centred = ids.join(around, "id", "left").join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("around", "id").alias("around")
    ).withColumn("linked", F.col("component") == F.col("around"))
    centred = stage(centred, "centred")
    parts = centred.groupBy("around", "linked").agg(F.ceil(F.sqrt(F.count(F.lit(1))) / BLOCK_FACTOR).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    block = F.xxhash64("around", "linked", part).alias("block")
    return stage(centred.join(parts, ["around", "linked"]).select("id", "component", block), "members")


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_shingles, component, kept`` for every row.

    The key is an integer. Texts are lower-cased (A-Z), words are what stands between
    ASCII white space. Rows whose shingle sets have a Jaccard similarity of 0.75 or
    more are linked; ``component`` is the smallest key that links lead to, and that
    row is kept. Null and empty texts have no shingles and are linked with nothing.
    Rows that repeat a key are one document; if their texts differ, the one with the
    smallest hash is compared. Rows with a null key are kept and have no component.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    schema = "id long, copy long, n_shingles long, set binary, signature array<long>"
    sketches = stage(rows.mapInArrow(_sketch, schema), "sketches")
    single = sketches.where("id is not null").groupBy("id").agg(
        F.min(F.struct("copy", "set", "n_shingles", "signature")).alias("row")
    ).select("id", "row.*").where("set is not null")
    # Equal sets are one set from here on, named by its smallest key.
    named = single.groupBy("set").agg(F.min(F.struct("id", "copy", "n_shingles", "signature")).alias("row")).select("set", "row.*")
    sets = stage(named, "sets")
    postings = stage(_postings(sets), "postings")
    compared = sets.join(postings.select("id").distinct(), "id", "left_semi")
    texts = rows.join(compared, ["id", "copy"], "left_semi").dropDuplicates(["id"]).select("id", "text")

    # First each set with the one it meets most often among the smallest keys of its postings.
    centres = stage(postings.groupBy("token").agg(F.min("id").alias("a")), "centres")
    meetings = postings.join(centres, "token").where("a < id").groupBy("id", "a").agg(F.count(F.lit(1)).alias("n"))
    likely = meetings.groupBy("id").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    left, right = (sets.select(F.col("id").alias(c), F.col("signature").alias(f"of_{c}")) for c in ("a", "id"))
    common = _common(F.col("of_a"), F.col("of_id"))
    around = stage(likely.join(left, "a").join(right, "id").select("a", "id", common.alias("common")).where(F.col("common") >= NEIGHBOURS), "near")
    near = around.where(F.col("common") >= MATCHES)
    alone = texts.select(F.col("id").alias("block"), F.col("id").alias("component"), "text")
    links = _links(near.select("a", F.col("id").alias("b"), F.lit(1).alias("n")), alone)

    # Then all other sets that meet and are not yet connected, in blocks of those that nearness connects.
    members = _blocks(postings.select("id").distinct(), around, links)
    placed = postings.join(members, "id").groupBy("token", "block").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("home").alias("home")
    )
    placed = stage(placed, "placed")
    other = placed.select("token", *(F.col(c).alias(to) for c, to in (("block", "b"), ("low", "low_b"), ("high", "high_b"), ("home", "home_b"))))
    met = placed.withColumnRenamed("block", "a").join(other, "token").where(
        (F.col("a") <= F.col("b")) & (F.col("home") | F.col("home_b")) & (F.least("low", "low_b") < F.greatest("high", "high_b"))
    ).select("a", "b").distinct()
    signed = stage(
        members.join(sets, "id").groupBy("block").agg(F.collect_list(F.struct("component", "signature")).alias("of")), "blocks"
    )
    left, right = (signed.select(F.col("block").alias(c), F.col("of").alias(f"of_{c}")) for c in "ab")
    close = F.exists("of_a", lambda x: F.exists("of_b", lambda y: (
        (x["component"] != y["component"]) & (_common(x["signature"], y["signature"]) >= MATCHES)
    )))
    paired = met.join(left, "a").join(right, "b").where(close)
    paired = paired.select("a", "b", (F.size("of_a") * F.size("of_b")).alias("n"))
    links = links.unionByName(_links(paired, members.join(texts, "id")))

    found = connected_components(links, "a", "b").withColumnRenamed("node", "first")
    named = sets.select("set", F.col("id").alias("first")).join(found, "first", "left")
    named = named.select("set", F.coalesce("component", "first").alias("component"))
    smallest = single.join(named, "set").select("id", "component")
    component = F.coalesce("component", "id")
    return sketches.select("id", "n_shingles").join(smallest, "id", "left").select(
        "id", "n_shingles", component.alias("component"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
