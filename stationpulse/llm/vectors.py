"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut in halves, and each half has its own codebook.  The pairs of
codes form a grid of cells, and each vector is stored in the cell of its two
nearest codes.  A search visits all cells in which a close vector can lie, and
compares the vector with all that are stored there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stationpulse.llm.components import components
from stationpulse.llm.storage import saved

#: Codes of each half.
CODES = 16
#: Vectors that the codebooks are fitted to, at most.
SAMPLE = 20_000
#: Vectors that are compared with one another at once.
BLOCK = 2048


def codebook(halves: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of the halves by k-means, from a start spread over them."""
    random = np.random.default_rng(5)
    centres = halves[random.choice(len(halves), min(codes, len(halves)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(halves, centres).argmin(1)
        for code in np.unique(nearest):
            centres[code] = halves[nearest == code].mean(0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of points to centres."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def visits(points: np.ndarray, books: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector and a table of the cells to visit.

    A cell is out of reach if the boundaries between its codes and the nearest
    ones, taken together, are further away than a vector of cosine ``least``.
    """
    reach = np.sqrt(2 - 2 * least) + 1e-6  # more than rounding adds
    homes, away, at = [], [], 0
    for book in books:
        half = points[:, at:at + book.shape[1]]
        at += book.shape[1]
        distances = _distances(half, book)
        home = distances.argmin(1)
        apart = np.sqrt(np.maximum(_distances(book, book), 1e-12))[home]
        beyond = (distances - distances.min(1)[:, None]) / (2 * apart)
        beyond[np.arange(len(home)), home] = 0
        homes.append(home)
        away.append(beyond ** 2)
    cells = (away[0][:, :, None] + away[1][:, None, :] <= reach ** 2).reshape(len(points), -1)
    return homes[0] * len(books[1]) + homes[1], cells


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, at length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def links_among(points: np.ndarray, stored: np.ndarray, copies: np.ndarray, part: np.ndarray | None,
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each point to others, and the first point of its group.

    Points that aren't ``stored`` here are visitors and aren't compared with
    one another, nor are those of the same ``part``, if given.  A link to a
    point counts once for each of its copies.
    """
    close = np.zeros((len(points), len(points)), bool)
    for at in range(0, len(points), 256):
        close[at:at + 256] = points[at:at + 256] @ points.T >= least
    close &= stored[:, None] | stored
    if part is not None:
        close &= part[:, None] != part
    np.fill_diagonal(close, False)
    links = close @ copies
    first = np.arange(len(points))
    linked = np.flatnonzero(close.any(1))
    while len(linked):
        least_near = np.array([first[close[n]].min() for n in linked])
        new = first.copy()
        new[linked] = np.minimum(first[linked], least_near)
        new = new[new]
        if (new == first).all():
            break
        first = new
    return links, first


def near_duplicate_vectors(table: DataFrame, least: float) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``table`` has vec_id, embedding and label; other columns are ignored.
    Returns vec_id, n_links (other vectors linked directly) and component_id
    (the smallest vec_id reachable by links), one row for each row of
    ``table``.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do those without a label; vectors of
    different lengths don't link either.
    """
    rows = table.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150)) & F.exists("embedding", lambda x: F.abs(x) > 1e-150)
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    # Exact copies are compared once.
    rows = rows.withColumn("content", F.when(usable, F.concat_ws(
        " ", *(F.xxhash64(F.lit(n), "label", "embedding") for n in (1, 2)))))
    kinds = saved(rows.filter("content IS NOT NULL").groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")))
    sizes = [r["size"] for r in kinds.select("size").distinct().collect()]  # lengths of vectors
    found = [_links(kinds.filter(F.col("size") == size), size, least) for size in sizes]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = saved(links)
    groups = components(links.select("id", "first"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    of_kind = (kinds.select("content", "id", "copies").join(counts, "id", "left")
               .join(groups, F.col("id") == F.col("node"), "left")
               .select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.select("vec_id", "content").join(of_kind, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links(kinds: DataFrame, size: int, least: float) -> DataFrame:
    """Links of vectors of one length, in parts: id, links, and first, the
    smallest id of its group in that part."""
    spark = kinds.sparkSession
    sample = _unit(kinds.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow().column(0).combine_chunks())
    half = (size + 1) // 2
    shared = spark.sparkContext.broadcast([codebook(part, CODES) for part in (sample[:, :half], sample[:, half:])])

    def visit(batches):
        for batch in batches:
            if not len(batch):
                continue
            homes, cells = visits(_unit(batch.column("embedding")), shared.value, least)
            # Two vectors meet where the one with the higher cell is stored.
            cells &= np.arange(cells.shape[1]) >= homes[:, None]
            who, cell = np.nonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(who)) for c in ("id", "copies", "label", "embedding")),
                 pa.array(cell, pa.int32()), pa.array(cell == homes[who])],
                names=["id", "copies", "label", "embedding", "cell", "stored"])

    members = saved(kinds.select("id", "copies", "label", "embedding").mapInArrow(
        visit, f"id long, copies long, label {kinds.schema['label'].dataType.simpleString()}, embedding array<double>, cell int, stored boolean"))
    # Full cells are cut in parts, and each two parts meet in a task.
    parts = members.groupBy("label", "cell").agg(F.count("*").alias("n"), F.count_if("stored").alias("n_stored")).filter(
        "n > 1 AND n_stored > 0").select("label", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(3)), F.col("parts")).cast("int")
    dealt = (members.join(parts, ["label", "cell"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("a", F.least("part", "other")).withColumn("b", F.greatest("part", "other"))
             .select("label", "cell", "a", "b", "id", "copies", "embedding", "stored", "part"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id").combine_chunks()
        ids, copies, stored, part = (group.column(c).to_numpy() for c in ("id", "copies", "stored", "part"))
        points = _unit(group.column("embedding").combine_chunks())
        apart = group.column("a")[0] != group.column("b")[0]
        links, first = links_among(points, stored, copies, part if apart else None, least)
        near = links > 0
        return pa.table({"id": ids[near], "links": links[near], "first": ids[first[near]]})

    return dealt.groupBy("label", "cell", "a", "b").applyInArrow(compare, "id long, links long, first long")
