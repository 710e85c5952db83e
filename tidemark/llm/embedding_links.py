"""Vectors of nearly the same direction, found through product quantisation.

Unit vectors are dealt into inverted lists by their nearest coarse centre; what is left of each is coded in short codes
per subspace. A vector is compared with every list that can hold a partner: partners lie within a known distance, so
lists behind a farther dividing plane are left out without loss. Inside a list, distances come from lookup tables; a
candidate stays if its table distance, less the error of its code, allows a link, and its exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import materialize

COSINE = 0.98
# Bounds of the sample that centres and codes are fitted on.
SAMPLE_ROWS = 20_000
SAMPLE_VALUES = 8_000_000
LIST_ROWS = 4000
MOST_LISTS = 1024
SUBSPACES = 8
CODES = 64
BLOCK_ROWS = 2048


def means(points: np.ndarray, k: int, steps: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of ``k`` clusters, or fewer if there are fewer different points."""
    centres = np.unique(points[np.random.default_rng(seed).permutation(len(points))[:k]], axis=0)
    for _ in range(steps):
        near = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(1, counts), centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre."""
    half = (centres ** 2).sum(1) / 2
    return np.concatenate([np.zeros(0, np.int64), *((half - points[i:i + 4096] @ centres.T).argmin(1) for i in range(0, len(points), 4096))])


@dataclass
class Quantiser:
    """Coarse centres, the columns of each subspace and the centres of its codes."""

    coarse: np.ndarray
    columns: list[np.ndarray]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> Quantiser:
        """Fit on a sample of unit vectors."""
        coarse = means(units, lists)
        rest = units - coarse[nearest(units, coarse)]
        columns = [c for c in np.array_split(np.arange(units.shape[1]), SUBSPACES) if len(c)]
        return cls(coarse, columns, [means(rest[:, c], CODES) for c in columns])

    def encode(self, units: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors' rests and the distances between rests and codes."""
        rest = units - self.coarse[home]
        codes = np.stack([nearest(rest[:, c], b) for c, b in zip(self.columns, self.books, strict=True)], 1)
        error = sum(((rest[:, c] - b[codes[:, i]]) ** 2).sum(1) for i, (c, b) in enumerate(zip(self.columns, self.books, strict=True)))
        return codes.astype(np.uint8), np.sqrt(error)

    def visits(self, units: np.ndarray, home: np.ndarray, reach: float) -> np.ndarray:
        """(vectors x lists) Which lists can hold a vector within ``reach``: those whose dividing plane is as near."""
        far = ((units ** 2).sum(1)[:, None] - 2 * units @ self.coarse.T + (self.coarse ** 2).sum(1)[None, :])
        apart = np.sqrt(np.maximum(0, ((self.coarse[home][:, None, :] - self.coarse[None]) ** 2).sum(2)))
        return far - far[np.arange(len(units)), home][:, None] <= 2 * reach * apart + 1e-9


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of one length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat ** 2).sum(1, keepdims=True))


def _one_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batch's rows by the length of their vectors."""
    lengths = batch.column("length").to_numpy()
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(pa.array(lengths == length))


def _deal(quantisers: dict[int, Quantiser], reach: float):
    """Each vector once at home in its list, and as a visitor in all lists that can hold partners."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in (part for b in batches for i in range(0, b.num_rows, 1000) for part in _one_length(b.slice(i, 1000))):
            quantiser, units = quantisers[length], unit_vectors(batch.column("vector"))
            home = nearest(units, quantiser.coarse)
            who, where = np.nonzero(quantiser.visits(units, home, reach))
            who, where = np.append(np.arange(len(units)), who), np.append(home, where)
            visitor = np.arange(len(who)) >= len(units)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(who)) for c in ("id", "label", "length", "copies", "vector")), pa.array(where, pa.int32()), pa.array(visitor)],
                                             ["id", "label", "length", "copies", "vector", "list", "visitor"])
    return deal


def _compare(quantisers: dict[int, Quantiser], cosine: float, reach: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links between the visitors and the members of one block of a list."""
        table = table.combine_chunks()
        quantiser = quantisers[table.column("length")[0].as_py()]
        units, visitor = unit_vectors(table.column("vector").chunk(0)), table.column("visitor").to_numpy(zero_copy_only=False)
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        members, guests = np.flatnonzero(~visitor), np.flatnonzero(visitor)
        number = table.column("list")[0].as_py()
        codes, error = quantiser.encode(units[members], np.full(len(members), number))
        allowed = (reach + error + 1e-6) ** 2
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for low in range(0, len(guests) if len(members) else 0, 256):
            part = guests[low:low + 256]
            rest = units[part] - quantiser.coarse[number]
            distance = np.zeros((len(part), len(members)))
            for i, (columns, book) in enumerate(zip(quantiser.columns, quantiser.books, strict=True)):
                lookup = ((rest[:, columns][:, None, :] - book[None]) ** 2).sum(2)
                distance += lookup[:, codes[:, i]]
            for guest, near in zip(part, distance <= allowed, strict=True):
                near = members[near]
                near = near[(units[near] @ units[guest] >= cosine) & (ids[near] != ids[guest])]
                if len(near):
                    links[guest] = copies[near].sum()
                    joined = np.unique(np.append(root[near], root[guest]))
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
        some = (links > 0) | (root != ids)
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})
    return compare


def embedding_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors``: (id_col, n_links, component_id, kept).

    Vectors with equal labels and a cosine of ``cosine`` or more are linked. ``n_links`` counts the vectors linked
    directly, ``component_id`` is the smallest id reachable over links (its own without any), ``kept`` marks the rows
    with that id. Null labels, null or zero vectors and null or non-finite components link with nothing, and vectors
    only with others of their length. Equal vectors are compared once. Centres are fitted for each length, on at most
    ``SAMPLE_ROWS`` vectors; every vector is in a list, and no partner is missed whatever the fit.
    """
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    usable = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        "id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    keyed = usable.withColumns({"length": F.size("vector"), "h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    lengths = keyed.groupBy("length").count().orderBy("length").collect()  # one row for each model that made vectors
    none = "id bigint, links bigint, root bigint"
    if not lengths:
        found = vectors.sparkSession.createDataFrame([], "id bigint, component bigint, n_links bigint")
    else:
        classes = materialize(keyed.groupBy("label", "length", "h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector")))
        quantisers = {}
        for length, count in lengths:
            most = max(1, min(SAMPLE_ROWS, SAMPLE_VALUES // length))
            sample = classes.where(F.col("length") == length).select("id", "vector").orderBy(F.xxhash64("id")).limit(most).toArrow()
            lists = int(np.clip(count // LIST_ROWS, 1, min(MOST_LISTS, sample.num_rows)))
            quantisers[length] = Quantiser.fit(unit_vectors(sample.column("vector").combine_chunks()), lists)
        dealt = materialize(classes.select("id", "label", "length", "copies", "vector").mapInArrow(
            _deal(quantisers, reach), "id bigint, label string, length int, copies bigint, vector array<double>, list int, visitor boolean"))
        sizes = dealt.groupBy("label", "length", "list").agg(*(F.greatest(F.ceil(F.sum(F.when(F.col("visitor") == side, 1).otherwise(0)) / BLOCK_ROWS), F.lit(1)).cast("int").alias(name)
                                                     for name, side in (("member_blocks", False), ("visitor_blocks", True))))
        own = F.pmod(F.xxhash64("id"), F.when(F.col("visitor"), F.col("visitor_blocks")).otherwise(F.col("member_blocks"))).cast("int")
        others = F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("member_blocks")).otherwise(F.col("visitor_blocks")) - 1)
        blocks = dealt.join(sizes, ["label", "length", "list"]).withColumn("own", own).withColumn("other", F.explode(others)).select(
            "id", "label", "length", "copies", "vector", "list", "visitor", F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")).alias("m"),
            F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other")).alias("v"))
        links = materialize(blocks.groupBy("label", "length", "list", "m", "v").applyInArrow(_compare(quantisers, cosine, reach), none))
        counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        classes = classes.select("label", "length", "h1", "h2", "copies", F.col("id").alias("first")).join(counts, F.col("first") == counts["id"], "left").drop("id")
        classes = classes.join(components, F.col("first") == components["id"], "left").drop("id")
        found = keyed.select("id", "label", "length", "h1", "h2").join(classes, ["label", "length", "h1", "h2"]).select(
            "id", F.coalesce("component", "first").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own_rows = vectors.select(F.col(id_col).alias("given"), F.col(id_col).cast("bigint").alias("id"))
    return own_rows.join(found, "id", "left").select(
        F.col("given").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links among all embeddings of equal labels."""
    return embedding_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
