"""Hard negatives: for a vector and one of its own label, those of other labels that are nearly as close.

The rows are packed into the tiles of an R-tree (sort-tile-recursive): cut into slabs of equally many rows by the coordinate
that varies most, each slab by the next one. Tiles are spread over the tasks, and each packs its rows into leaves the same way.
A box around the rows of a tile or leaf bounds every inner product with them, coordinate by coordinate. A search visits boxes
by their upper bound, best first, and leaves out those outside its score windows or below the last hit it would return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from stellate.session import materialize

#: Rows of a tile, which one task holds at once. More rows than ``MOST_TILES`` tiles hold make the tiles larger.
TILE_ROWS, MOST_TILES = 8192, 4096
LEAF_ROWS = 128
#: Coordinates by which tiles are cut.
TILE_COORDINATES = 3
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative's score lies between this part (in hundredths) of the positive's score and the whole of it.
LEAST_PERCENT = 80
LOWEST, HIGHEST = -(1 << 62), 1 << 62

SEARCH = "id long, label int, vector array<double>, low array<long>, high array<long>"
HIT = "id long, window int, hit long, score long"


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """id, label and vector (components times ``scale``, rounded down) of the rows that have all three whole.

    Of rows with the same id the greatest counts. Shorter vectors count as if they went on with zeros.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # false for NaN too
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(F.struct(F.col("label").cast("int").alias("label"), vector.alias("vector"))).alias("row")).select("id", "row.*")


def _coordinates(rows: DataFrame) -> tuple[list[int], int]:
    """The coordinates that vary most, and the number of all."""
    spread = (rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.var_pop("x").alias("spread"))
              .orderBy(F.desc("spread"), "at").collect())
    return [r["at"] for r in spread[:TILE_COORDINATES]], len(spread)


def pack_tiles(rows: DataFrame, coordinates: list[int], tile_rows: int = TILE_ROWS) -> DataFrame:
    """``rows`` with a ``tile``, of about ``tile_rows`` rows each; equal vectors are dealt out by id where they are too many."""
    total = rows.count()
    wanted = -(-total // max(tile_rows, -(-total // MOST_TILES)))
    slabs = int(np.ceil(wanted ** (1 / max(1, len(coordinates))))) if wanted > 1 else 1
    tiled = rows.withColumn("tile", F.lit(0))
    for at in coordinates if slabs > 1 else []:
        x = F.coalesce(F.get("vector", F.lit(at)), F.lit(0.0))
        shares = F.array(*(F.lit(i / slabs) for i in range(1, slabs)))
        cuts = tiled.groupBy("tile").agg(F.percentile_approx(x, shares).alias("cuts"))
        tiled = materialize(tiled.join(F.broadcast(cuts), "tile").withColumn(
            "tile", F.col("tile") * slabs + F.size(F.filter("cuts", lambda cut: cut < x))).drop("cuts"), "tiles")
    parts = tiled.groupBy("tile").agg(F.ceil(F.count("*") / (2 * max(tile_rows, total // MOST_TILES))).alias("parts"))
    numbered = parts.withColumn("first", F.sum("parts").over(Window.orderBy("tile")) - F.col("parts"))
    return tiled.join(F.broadcast(numbered), "tile").select(
        *rows.columns, (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("tile"))


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each vector with any point of each box."""
    above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return above @ low.T + below @ high.T, above @ high.T + below @ low.T


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Leaves:
    """The rows of a tile, packed into leaves with a box each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        spread = np.argsort(-vectors.var(axis=0), kind="stable")
        groups = [np.arange(len(ids))]
        for at in spread:
            if len(groups[0]) <= leaf_rows:
                break
            groups = [part for g in groups for part in np.array_split(g[np.argsort(vectors[g, at], kind="stable")], 2)]
        self.leaves = [(ids[g], labels[g], vectors[g]) for g in groups]
        self.low = np.array([vectors[g].min(axis=0) for g in groups])
        self.high = np.array([vectors[g].max(axis=0) for g in groups])

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: list, hits: int,
               same: bool) -> Iterator[tuple[int, int, int, int]]:
        """(id, window, hit, score) of the best ``hits`` rows in each score window of each search."""
        lowest, highest = bounds(vectors, self.low, self.high)
        for i, queue in enumerate(np.argsort(-highest, axis=1, kind="stable")):
            low, high = windows[i]
            floor = low.copy()  # what a row must reach to be among the hits
            found: list[list] = [[] for _ in low]
            for leaf in queue:
                open_ = highest[i, leaf] >= floor
                if not open_.any():
                    break  # no later leaf reaches higher
                if not (open_ & (lowest[i, leaf] <= high)).any():
                    continue
                own, label, rows = self.leaves[leaf]
                scores = (rows @ vectors[i]).astype(np.int64)
                fits = ((label == labels[i]) == same) & (own != ids[i])
                for w in np.flatnonzero(open_):
                    at = np.flatnonzero(fits & (scores >= floor[w]) & (scores <= high[w]))
                    if len(at):
                        found[w] = sorted([*found[w], *zip((-scores[at]).tolist(), own[at].tolist())])[:hits]
                        if len(found[w]) == hits:
                            floor[w] = -found[w][-1][0]
            for w, best in enumerate(found):
                for score, hit in best:
                    yield int(ids[i]), w, hit, -score


def find_nearest(tiled: DataFrame, size: int, searches: DataFrame, hits: int, same: bool) -> DataFrame:
    """The best ``hits`` rows of ``tiled`` for each window of each search, of the same label or of others.

    ``searches`` has id, label, vector and the windows' bounds ``low`` and ``high``. Returned are id, window, hit, score and
    rank, from 1. Each search first goes to the tile whose box promises most, then to those that can still add something.
    """
    spark = tiled.sparkSession
    edges = (tiled.select("tile", F.posexplode("vector").alias("at", "x")).groupBy("tile", "at")
             .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
             .join(tiled.groupBy("tile").agg(F.count("*").alias("rows")), "tile")  # shorter vectors go on with zeros
             .select("tile", "at", *(F.when(F.col("n") < F.col("rows"), f(c, F.lit(0.0))).otherwise(F.col(c)).alias(c)
                                     for c, f in (("low", F.least), ("high", F.greatest)))).toPandas())
    tiles = int(edges["tile"].max()) + 1 if len(edges) else 1
    low, high = np.zeros((tiles, size)), np.zeros((tiles, size))
    low[edges["tile"], edges["at"]], high[edges["tile"], edges["at"]] = edges["low"], edges["high"]

    def choose(first: bool):
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lowest, highest = bounds(_matrix(batch["vector"], size), low, high)
                least = np.array([min(x) for x in batch["low"].to_pylist()])
                most = np.array([max(x) for x in batch["high"].to_pylist()])
                best = np.arange(tiles) == highest.argmax(axis=1)[:, None]
                wanted = best if first else ~best & (highest >= least[:, None]) & (lowest <= most[:, None])
                search, tile = np.nonzero(wanted)
                for start in range(0, len(search), 10_000):
                    part = batch.take(pa.array(search[start:start + 10_000]))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tile[start:start + 10_000].astype(np.int32))],
                                                     [*part.schema.names, "tile"])
        return ask

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a tile come before the searches that visit it."""
        tile, parts, tree = None, [], None
        for batch in batches:
            tiles_here = batch["tile"].to_numpy()
            kinds = batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(tiles_here) != 0) | (np.diff(kinds.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tiles_here)]):
                if start == end:
                    continue
                piece = batch.slice(start, end - start)
                if tiles_here[start] != tile:
                    tile, parts, tree = tiles_here[start], [], None
                columns = piece["id"].to_numpy(), piece["label"].to_numpy(), _matrix(piece["vector"], size)
                if not kinds[start]:
                    parts.append(columns)
                    continue
                if not parts and tree is None:
                    continue
                if tree is None:
                    tree, parts = Leaves(*(np.concatenate(c) for c in zip(*parts))), []
                windows = [(np.array(a, np.int64), np.array(b, np.int64))
                           for a, b in zip(piece["low"].to_pylist(), piece["high"].to_pylist())]
                found = list(tree.search(*columns, windows, hits, same))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["id", "window", "hit", "score"])

    none = F.lit(None).cast("array<long>")
    stored = tiled.select("id", "label", "vector", none.alias("low"), none.alias("high"), "tile", F.lit(False).alias("asks"))

    def visit(asked: DataFrame, first: bool) -> DataFrame:
        asked = asked.mapInArrow(choose(first), SEARCH + ", tile int").withColumn("asks", F.lit(True))
        return (stored.union(asked).repartition("tile").sortWithinPartitions("tile", "asks").mapInArrow(answer, HIT))

    searches = searches.select("id", "label", "vector", "low", "high")
    near = materialize(visit(searches, True), "nearest")
    # with enough hits from the first tile, the last of them is what rows of other tiles must reach
    reached = (near.groupBy("id", "window").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= hits)
               .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("reached")))
    raised = F.transform("low", lambda x, w: F.greatest(x, F.try_element_at("reached", w)))
    rest = searches.join(reached, "id", "left").withColumn("low", F.when(F.col("reached").isNull(), F.col("low")).otherwise(raised))
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "hit")
    return (near.union(visit(rest.select(*searches.columns), False)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= hits))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, tile_rows: int = TILE_ROWS) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` rows of the same label, the nearest ``negatives`` of other labels.

    ``embeddings`` has vec_id, embedding and label; ``is_anchor`` is a condition on them. A score is the inner product of whole
    numbers (see ``whole_vectors``, also for the rows that take no part); equal scores are ordered by id. A negative scores
    at most as high as the positive and at least ``least_percent`` hundredths of it. An anchor without positives, and a
    positive without negatives, give no row.
    """
    rows = materialize(whole_vectors(embeddings), "vectors")
    coordinates, size = _coordinates(rows)
    tiled = materialize(pack_tiles(rows, coordinates, tile_rows), "tiles")
    chosen = embeddings.where(is_anchor).select(F.col("vec_id").cast("long").alias("id")).distinct()
    anchors = materialize(rows.join(chosen, "id", "left_semi"), "anchors")
    everything = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(HIGHEST))})
    found = find_nearest(tiled, size, everything, positives, same=True)
    # scores below 0 leave an empty window, since the least part is then above the whole
    least = F.expr(f"({least_percent} * score + 99) div 100")
    near = materialize(found.withColumn("least", least), "positives")
    windows = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "least", "score"))).alias("windows"))
    searches = anchors.join(windows, "id").select(
        "id", "label", "vector", F.col("windows.least").alias("low"), F.col("windows.score").alias("high"))
    hits = find_nearest(tiled, size, searches, negatives, same=False).select(
        "id", (F.col("window") + 1).alias("positive rank"), F.col("hit").alias("negative_id"), F.col("score").alias("negative_score"),
        F.col("rank").alias("negative rank"))
    return (near.withColumnRenamed("rank", "positive rank").join(hits, ["id", "positive rank"]).select(
        F.col("id").alias("anchor_id"), F.col("hit").alias("positive_id"), F.col("negative rank").alias("rank"), "negative_id",
        F.col("score").alias("positive_score"), "negative_score"))
