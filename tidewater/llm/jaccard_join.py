"""Near-duplicate documents: an exact Jaccard join on word shingles with a token-group matrix.

Texts with equal shingle sets form one class and are compared once. Two sets whose Jaccard
similarity reaches the threshold have several of their leading tokens in common, in any
order of tokens; at first it is that of the hashes. Most classes have too few leading tokens
that others have as well and are done. Of the others, those stay that share enough of all
their tokens with any others.

They are partitioned into groups of similar classes, which are compared within each group.
Then the rarest tokens of each class are looked up in the matrix of tokens against groups. It
bounds which groups can hold a similar class that is not connected yet; only those are
opened. There the union of the group's tokens bounds the overlap once more before members are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import smallest_reachable
from tidewater.llm.shingles import set_signature, shingle_sets
from tidewater.llm.tables import bit_of, bitmap, is_set, send_small_batches, written

#: Classes in a group at most, and their tokens, near enough; bounds the memory of a task.
GROUP_SIZE = 2048
GROUP_TOKENS = 2_000_000

#: Leading bits of a token's hash that are compared at first; all later steps compare whole hashes.
TOKEN_BITS = 48

#: One in so many of a set's tokens is the number of leading tokens that a similar set shares at least.
COMMON_PART = 8


def _facts(width: int):
    """Rows of doc_id, size of the shingle set and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = [(len(members), set_signature(members)) for members in shingle_sets(batch.column(1), width)]
            sizes, signatures = (pa.array([fact[i] for fact in facts], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, signatures], ["doc_id", "size", "signature"])

    return run


def _signed(width: int, likely: Broadcast):
    """Rows of doc_id, signature and text, for those whose ``bit`` is set in ``likely``.

    As a filter of its own, that test would take a second Python worker for each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_set(likely.value, batch.column(2).to_numpy())))
            if not len(batch):
                continue
            signatures = pa.array([set_signature(members) for members in shingle_sets(batch.column(1), width)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), signatures, batch.column(1)], ["doc_id", "signature", "text"])

    return run


def _tokens(width: int, percent: int, bits: int):
    """Each set's lowest tokens: all that may be missing in a similar set, and those that have to be common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, owners = [], []
            for members in shingle_sets(batch.column(0), width):
                signature = set_signature(members)
                if len(members) and signature not in seen:
                    seen.add(signature)
                    lead = len(members) - (percent * len(members) + 99) // 100 + max(1, len(members) // COMMON_PART)
                    tokens.append(members[:lead] >> np.uint64(64 - bits))
                    owners.append(np.full(len(tokens[-1]), signature, np.int64))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(owners))],
                    ["token", "signature"],
                )

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by token and signature, the distinct ones whose token has several signatures."""
    token = signature = np.zeros(0, np.int64)
    goes = False  # whether the row carried over already shares its token with one before it
    for batch in batches:
        token = np.concatenate([token, batch.column(0).to_numpy()])
        signature = np.concatenate([signature, batch.column(1).to_numpy()])
        fresh = np.ones(len(token), bool)
        fresh[1:] = (token[1:] != token[:-1]) | (signature[1:] != signature[:-1])
        token, signature = token[fresh], signature[fresh]
        if not len(token):
            continue
        same = token[1:] == token[:-1]
        shares = np.zeros(len(token), bool)
        shares[0] = goes
        shares[1:] |= same
        goes = bool(shares[-1])
        shares[:-1] |= same
        out = shares[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(token[:-1][out]), pa.array(signature[:-1][out])], ["token", "signature"]
        )
        token, signature = token[-1:], signature[-1:]
    if goes:
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(signature)], ["token", "signature"])


class _Group:
    """The sets of one group's members, their token union, and which members are linked already."""

    def __init__(self) -> None:
        self.nodes: list[int] = []
        self.sets: list[np.ndarray] = []
        self.union: np.ndarray | None = None

    def add(self, node: int, members: np.ndarray) -> None:
        self.nodes.append(node)
        self.sets.append(members)

    def closed(self, percent: int) -> list[tuple[int, int]]:
        """Build the union once all members are in; links that connect those who are similar.

        A link is seen from either of its ends. So the comparison is over once all members
        that haven't been compared are connected already.
        """
        if self.union is not None:
            return []
        tokens = np.concatenate(self.sets)
        order = np.argsort(tokens, kind="stable")
        self.sizes = np.array([len(s) for s in self.sets])
        self.owners = np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        self.union, counts = np.unique(tokens[order], return_counts=True)
        self.edges = np.concatenate([[0], np.cumsum(counts)])
        self.root = np.arange(len(self.sets))
        waiting, at, links = np.ones(len(self.sets), bool), 0, []
        while True:
            links += self.visited(self.nodes[at], self.sets[at], percent)
            waiting[at] = False
            largest = np.bincount(self.root[waiting], minlength=1).argmax()
            apart = waiting & (self.root != largest)
            if not apart.any():
                return links
            at = int(apart.argmax())

    def visited(self, node: int, members: np.ndarray, percent: int) -> list[tuple[int, int]]:
        """Links from a set to the similar members, one for each part that is linked already."""
        at = np.minimum(np.searchsorted(self.union, members), len(self.union) - 1)
        at = at[self.union[at] == members]
        if 100 * len(at) < percent * len(members):
            return []
        counts = self.edges[at + 1] - self.edges[at]
        first = np.repeat(self.edges[at] - np.cumsum(counts) + counts, counts)
        both = np.bincount(self.owners[first + np.arange(len(first))], minlength=len(self.sizes))
        similar = 100 * both >= percent * (self.sizes + len(members) - both)
        parts = np.unique(self.root[similar])
        if len(parts) > 1:
            self.root[np.isin(self.root, parts)] = parts[0]
        return [(node, self.nodes[part]) for part in parts]


def _links(width: int, percent: int):
    """Links in each group from rows sorted by group, its members first and then its visitors."""

    def rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, group = None, None
        for batch in batches:
            links: list[tuple[int, int]] = []
            keys = zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)
            for (key, visits, node, signature), members in zip(keys, shingle_sets(batch.column(4), width), strict=True):
                if set_signature(members) != signature:
                    continue
                if key != name:
                    links += group.closed(percent) if group else []
                    name, group = key, _Group()
                if visits:
                    links += group.closed(percent) + group.visited(node, members, percent)
                else:
                    group.add(node, members)
            yield rows(links)
        yield rows(group.closed(percent) if group else [])

    return run


def _shared_tokens(texts: DataFrame, width: int, percent: int, bits: int) -> DataFrame:
    """``token`` and ``signature`` for those of :func:`_tokens` that several classes have."""
    tokens = texts.select("text").mapInArrow(_tokens(width, percent, bits), "token long, signature long")
    dealt = tokens.repartition("token").sortWithinPartitions("token", "signature")
    return written(dealt.mapInArrow(_shared, "token long, signature long"))


def _grouped(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The group of each class, by its lowest shared token, and who sits in each group.

    Each class also sits in a group by its highest shared token, which connects most similar
    classes at once. A crowd with one such token is split into several groups. The class of
    it with the fewest tokens of its own, likely the one that the others were made from, sits
    in all of them.
    """
    homes = classes.select(
        "signature",
        "size",
        (F.col("shared") / F.col("size")).alias("central"),
        F.posexplode(F.array("lowest", "highest")).alias("side", "home"),
    )
    parts = F.greatest(F.ceil(F.count("*") / GROUP_SIZE), F.ceil(F.sum("size") / GROUP_TOKENS)).cast("int")
    link = F.max_by("signature", F.struct("central", "size", "signature"))
    crowds = homes.groupBy("side", "home").agg(parts.alias("parts"), link.alias("link"))
    group = lambda part: F.xxhash64("side", "home", part).alias("group")
    own = group(F.expr("cast(pmod(signature, parts) as int)"))
    seats = written(homes.join(crowds, ["side", "home"]).select("signature", own, "side"))
    linking = crowds.where("parts > 1").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    linking = linking.select(F.col("link").alias("signature"), group(F.col("part")))
    return seats.where("side = 0").drop("side"), seats.drop("side").union(linking).distinct()


def _rarest_shared(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """For each class the rarest tokens, of which a similar class has one at least among its own rarest.

    Tokens that no other class has are the rarest of all; ``spare`` is how many more may be missing, plus 1.
    """
    frequency = tokens.groupBy("token").agg(F.count("*").alias("owners"))
    order = Window.partitionBy("signature").orderBy("owners", "token")
    return (
        tokens.join(frequency, "token")
        .withColumn("place", F.row_number().over(order))
        .join(classes.select("signature", "spare"), "signature")
        .where("place <= spare")
        .select("token", "signature")
    )


def _visits(rarest: DataFrame, placed: DataFrame) -> DataFrame:
    """The groups that each class has to visit, to find similar classes that it isn't connected with.

    ``placed`` has the group and component of each class. Of two components, the one with
    fewer classes visits the other; a class's own group is compared already.
    """
    weights = placed.groupBy("component").agg(F.count("*").alias("classes"))
    rank = F.struct("classes", "component").alias("rank")
    located = placed.join(weights, "component").select("signature", "group", rank)
    known = rarest.join(located, "signature")
    mixed = known.groupBy("token").agg((F.min("rank") < F.max("rank")).alias("mixed")).where("mixed").select("token")
    known = written(known.join(mixed, "token"))
    matrix = known.groupBy("token", F.col("group").alias("other")).agg(F.max("rank").alias("other_rank"))
    visits = known.join(matrix, "token").where("group != other and rank < other_rank")
    return visits.select("signature", F.col("other").alias("group")).distinct()


def _compared(texts: DataFrame, seats: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the members of each group, and from its visitors to them."""
    return (
        texts.join(seats, ["doc_id", "signature"])
        .select("group", "visits", "doc_id", "signature", "text")
        .repartition("group")
        .sortWithinPartitions("group", "visits", "doc_id")
        .mapInArrow(_links(width, percent), "a long, b long")
    )


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Component of each document when those with similar shingle sets are linked.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Two documents link
    when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct ``width``-word
    shingles. Returns a row per row of the input: ``doc_id``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest doc_id that links reach, its own included. Null
    texts and texts without words have no shingles and stay alone. Where a doc_id repeats,
    each row follows its own text. A text that occurs under null ids only links with nothing,
    and has a null component.
    """
    send_small_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = written(texts.mapInArrow(_facts(width), "doc_id long, size long, signature long"))
    classes = sets.where("size > 0").groupBy("signature").agg(F.min("doc_id").alias("node"), F.first("size").alias("size"))

    common = F.expr(f"(size * {percent} + 99) div 100")  # tokens that a similar set has as well
    likely = written(
        _shared_tokens(texts, width, percent, TOKEN_BITS)
        .groupBy("signature")
        .agg(F.count("*").alias("shared"))
        .join(classes, "signature")
        .where(F.col("shared") >= F.greatest(F.lit(1), F.floor(common / COMMON_PART)))
        .select(F.col("node").alias("doc_id"), "signature", "size")
    )
    marked = texts.withColumn("bit", bit_of(F.col("doc_id")))
    wanted = written(marked.mapInArrow(_signed(width, bitmap(likely.select("doc_id"))), "doc_id long, signature long, text string"))

    tokens = _shared_tokens(wanted, width, 0, 64)
    candidates = written(
        tokens.groupBy("signature")
        .agg(F.count("*").alias("shared"), F.min("token").alias("lowest"), F.max("token").alias("highest"))
        .join(likely, "signature")
        .withColumn("spare", F.col("shared") - common + 1)
        .where("spare > 0")
    )
    members, seats = _grouped(candidates)
    nodes = candidates.select("signature", "doc_id")
    links = _compared(wanted, seats.withColumn("visits", F.lit(False)).join(nodes, "signature"), width, percent)
    first = written(smallest_reachable(links))

    placed = (
        members.join(nodes.withColumnRenamed("doc_id", "node"), "signature")
        .join(first, "node", "left")
        .select("signature", "group", F.coalesce("component", "node").alias("component"))
    )
    visits = written(_visits(_rarest_shared(tokens, candidates), placed))
    visited = members.join(visits.select("group").distinct(), "group").select("signature", "group", F.lit(False).alias("visits"))
    seats = visited.union(visits.withColumn("visits", F.lit(True)))
    links = _compared(wanted, seats.join(nodes, "signature"), width, percent)

    reached = smallest_reachable(first.union(links)).withColumnRenamed("component", "reached")
    named = classes.join(reached, "node", "left").select("signature", F.coalesce("reached", "node").alias("component_id"))
    return sets.join(named, "signature", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``: 5-word shingles, similarity 0.75 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
