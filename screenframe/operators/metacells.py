"""Phase 8: metacells (clusters of about ten similar cells within one label and split).

* ``assign_kmeans`` clusters each (split, label) group by its embedding with
  ``k = max(1, n div 10)``, region by region, so that no task holds a large label (the
  control label often has a large share of all cells).
* ``aggregate`` averages values per metacell: cell rows move to their metacell once and are
  summed there, one metacell after the other, with absent values counted as zeros.
* ``centroids`` gives the control centroid and the perturbed centroid of train metacells.
* ``aggregate_resumable`` commits results per label bucket and, on a restart, computes
  only buckets without a commit marker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenframe import CONTROL_LABEL
from screenframe.functions.lookup import constant_array
from screenframe.operators.blocks import embedding_length, matrix, pack_cells, with_model
from screenframe.operators.ranking import broadcast_if_small, rank_within_groups
from screenframe.operators.values import FittedValues, Values, blocks
from screenframe.session import cut_lineage, work_root
from screenframe.sources.store import path_exists

GROUP = ["split", "perturbation"]
REGION_SCHEMA = "split string, perturbation string, region int, cell_id long, embedding array<double>"


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Number of the nearest centre of each row, in slices of bounded memory."""
    offset, step = (centers ** 2).sum(1), max(1, 4_000_000 // len(centers))
    return np.concatenate([np.argmin(offset - 2 * x[i:i + step] @ centers.T, axis=1)
                           for i in range(0, len(x), step)])


def kmeans(x: np.ndarray, k: int, seed: int, n_iter: int = 50) -> np.ndarray:
    """Seeded k-means++ initialisation and Lloyd iterations; returns labels."""
    n = len(x)
    if k >= n:
        return np.arange(n)
    if k <= 1:
        return np.zeros(n, dtype=int)
    rng = np.random.default_rng(seed)
    centers = np.empty((k, x.shape[1]))
    nearest = np.full(n, np.inf)
    for i in range(k):
        total = nearest.sum()
        pick = rng.choice(n, p=nearest / total) if 0 < total < np.inf else rng.integers(n)
        centers[i] = x[pick]
        nearest = np.minimum(nearest, ((x - x[pick]) ** 2).sum(axis=1))
    labels = _nearest(x, centers)
    for _ in range(n_iter):
        sizes = np.bincount(labels, minlength=k)
        sums = np.stack([np.bincount(labels, column, k) for column in x.T], axis=1)
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
        before, labels = labels, _nearest(x, centers)
        if np.array_equal(before, labels):
            break
    return labels


def _region_seeds(cells: DataFrame, sizes: DataFrame, seed: int) -> DataFrame:
    """Per group, the embeddings of ``_regions`` cells drawn evenly: ``*GROUP, seeds``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("cell_id")), F.lit(1 << 40))
    # Far more than enough cells pass, so that the window sorts few rows of a large group.
    enough = (2 * F.col("_regions") + 40) / F.col("_n") * F.lit(float(1 << 40))
    drawn = cells.join(sizes, GROUP).withColumn("_draw", draw).where(F.col("_draw") <= enough)
    first = Window.partitionBy(*GROUP).orderBy("_draw", "cell_id")
    drawn = drawn.withColumn("_place", F.row_number().over(first)).where("_place <= _regions")
    listed = F.sort_array(F.collect_list(F.struct("_place", "embedding")))
    return drawn.groupBy(*GROUP).agg(F.transform(listed, lambda e: e["embedding"]).alias("seeds"))


def _place_in_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each cell with the region of its nearest seed; equal seeds share their cells evenly."""
    for pdf in batches:
        for split, label, cells, seeds in zip(pdf["split"], pdf["perturbation"], pdf["cells"], pdf["seeds"]):
            region = np.zeros(len(cells), int)
            if seeds is not None and len(seeds) > 1:
                distinct, same = np.unique(matrix(seeds), axis=0, return_inverse=True)
                copies = np.bincount(same.ravel())
                nearest = _nearest(matrix([c["embedding"] for c in cells]), distinct)
                region = (np.cumsum(copies) - copies)[nearest] + np.arange(len(cells)) % copies[nearest]
            yield pd.DataFrame({
                "split": split, "perturbation": label, "region": region, "cell_id": [c["cell_id"] for c in cells],
                "embedding": [c["embedding"] for c in cells]})


def _cluster_region(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cell_id")
        labels = kmeans(matrix(pdf["embedding"]), int(pdf["_k"].iloc[0]), seed)
        return pdf[[*GROUP, "cell_id"]].assign(metacell=pdf["_first"] + labels)

    return run


def assign_kmeans(embedded: DataFrame, cells_per_metacell: int = 10, seed: int = 42) -> DataFrame:
    """``split, perturbation, cell_id, metacell`` for every embedded cell.

    ``embedded`` has ``split, perturbation, cell_id, embedding``. A group of n cells gets at most
    ``k = max(1, n div cells_per_metacell)`` metacells, numbered from 0; numbers may have gaps. The
    group is first cut into about the square root of k regions around drawn cells, and k is shared
    out over the regions by size. Groups of every size follow this rule, and a task clusters one region.
    """
    cells = embedded.select(*GROUP, "cell_id", "embedding")
    sizes = cells.groupBy(*GROUP).agg(F.count("*").alias("_n"))
    sizes = sizes.withColumn("_total_k", F.greatest(F.lit(1), F.floor(F.col("_n") / cells_per_metacell)))
    sizes = broadcast_if_small(sizes.withColumn("_regions", F.floor(F.sqrt("_total_k"))))
    seeds = sizes.agg(F.sum("_regions")).first()[0] or 0
    packed = with_model(pack_cells(cells, GROUP), _region_seeds(cells, sizes, seed), GROUP,
                        8 * seeds * embedding_length(cells))
    placed = cut_lineage(packed.mapInPandas(_place_in_regions, REGION_SCHEMA))

    so_far = Window.partitionBy(*GROUP).orderBy("region")
    regions = placed.groupBy(*GROUP, "region").agg(F.count("*").alias("_cells")).join(sizes, GROUP)
    regions = regions.withColumn("_before", F.row_number().over(so_far) - 1)
    regions = regions.withColumn("_end", F.sum("_cells").over(so_far))
    regions = regions.withColumn("_spare", F.col("_total_k") - F.count("*").over(Window.partitionBy(*GROUP)))
    # One metacell for each region, and the spare ones in proportion to cells.
    regions = regions.withColumn("_first", F.expr("_before + _spare * (_end - _cells) div _n"))
    regions = regions.withColumn("_k", F.expr("_before + 1 + _spare * _end div _n - _first"))
    planned = placed.join(broadcast_if_small(regions.select(*GROUP, "region", "_first", "_k")), [*GROUP, "region"])
    return planned.groupBy(*GROUP, "region").applyInPandas(
        _cluster_region(seed), "split string, perturbation string, cell_id long, metacell int")


def assign_by_rank(cells: DataFrame, cells_per_metacell: int = 10) -> DataFrame:
    """Deterministic metacells: rank of ``cell_id`` within (split, label) modulo ``max(1, n div size)``."""
    keyed = cells.select("split", "perturbation", "cell_id")
    ranked = rank_within_groups(keyed, ["split", "perturbation"], ["cell_id"], "_r")
    sizes = keyed.groupBy("split", "perturbation").agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.floor(F.col("_n") / F.lit(cells_per_metacell)))
    return ranked.join(broadcast_if_small(sizes), ["split", "perturbation"]).select(
        "split", "perturbation", "cell_id", F.pmod(F.col("_r"), k).cast("int").alias("metacell")
    )


def aggregate(cells: DataFrame, assignment: DataFrame, gene_ids: list[int] | None = None) -> DataFrame:
    """Mean value per (split, label, metacell, gene) and the metacell size; zero means omitted.

    ``gene_ids`` are the genes that ``cells`` may hold; without them the cells are read once more to find out.
    """
    if gene_ids is None:
        last = cells.agg(F.max(F.array_max("counts.gene_id"))).first()[0]
        gene_ids = list(range(0 if last is None else last + 1))
    return aggregate_values(FittedValues(cells, sorted(gene_ids)), assignment)


def aggregate_values(values: Values, assignment: DataFrame, gene_ids: list[int] | None = None) -> DataFrame:
    """``aggregate`` for values that may be dense, of ``gene_ids`` if given.

    Rows travel as they are kept and are expanded where their metacell is, so the dense matrix is not shuffled. A task holds
    the sums of one metacell at a time.
    """
    kept = set(values.gene_ids if gene_ids is None else gene_ids)
    wanted = [i for i, g in enumerate(values.gene_ids) if g in kept]
    keys, expand, n_genes = [*GROUP, "metacell"], values.expand(), len(values.gene_ids)
    placed = values.rows(values.cells.join(assignment, ["split", "cell_id", "perturbation"]))
    placed = placed.repartition(*keys).sortWithinPartitions(*keys)

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, n, total = None, 0, None
        for _, cells, x in blocks(batches, expand, n_genes):
            out, names = [], list(zip(*(cells[key] for key in keys)))
            starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(names)]):
                if names[start] != last:
                    if n:
                        out.append((*last, n, total / n))
                    last, n, total = names[start], 0, 0.0
                n, total = n + end - start, total + x[start:end, wanted].sum(axis=0)
            yield pd.DataFrame(out, columns=[*keys, "n", "means"])
        if n:
            yield pd.DataFrame([(*last, n, total / n)], columns=[*keys, "n", "means"])

    means = placed.mapInPandas(average, "split string, perturbation string, metacell int, n long, means array<double>")
    ids = constant_array([values.gene_ids[i] for i in wanted], "int")
    return means.select(*keys, "n", F.posexplode("means").alias("place", "mean")).where("mean != 0").select(
        *keys, F.get(ids, F.col("place")).alias("gene_id"), "mean", F.col("n").alias("n_cells_in_metacell"))


def control_centroid(meta: DataFrame, control: str = CONTROL_LABEL, split: str = "train") -> DataFrame:
    """Per gene: the sum of train control metacell means over the number of control metacells."""
    ctrl = meta.filter((F.col("split") == split) & (F.col("perturbation") == control))
    n_meta = ctrl.select("metacell").distinct().count()
    if n_meta == 0:
        return meta.sparkSession.createDataFrame([], "gene_id int, value double")
    return ctrl.groupBy("gene_id").agg((F.sum("mean") / F.lit(float(n_meta))).alias("value")).filter(
        F.col("value") != 0
    ).select(F.col("gene_id").cast("int"), "value")


def perturbed_centroid(meta: DataFrame, control: str = CONTROL_LABEL, split: str = "train") -> DataFrame:
    """Per gene: the mean over perturbed labels of each label's mean train metacell.

    Empty when the control centroid is empty.
    """
    spark = meta.sparkSession
    if control_centroid(meta, control, split).limit(1).count() == 0:
        return spark.createDataFrame([], "gene_id int, value double")
    pert = meta.filter((F.col("split") == split) & (F.col("perturbation") != control))
    n_meta = pert.groupBy("perturbation").agg(F.count_distinct("metacell").alias("_m"))
    n_labels = n_meta.count()
    if n_labels == 0:
        return spark.createDataFrame([], "gene_id int, value double")
    per_label = pert.groupBy("perturbation", "gene_id").agg(F.sum("mean").alias("_s")).join(
        broadcast_if_small(n_meta), "perturbation"
    ).select("gene_id", (F.col("_s") / F.col("_m")).alias("_lm"))
    return per_label.groupBy("gene_id").agg((F.sum("_lm") / F.lit(float(n_labels))).alias("value")).filter(
        F.col("value") != 0
    ).select(F.col("gene_id").cast("int"), "value")


def shared_shift(meta: DataFrame, control: str = CONTROL_LABEL) -> DataFrame:
    """Per split and label, how far it lies from the train centroids and how much of its shift all labels share.

    ``shift`` and ``residual`` are the distances of the label's mean metacell from the control and the perturbed centroid;
    ``cosine`` compares its shift from the control with that of the average perturbation. Null without a direction.
    """
    own = meta.where(F.col("perturbation") != control)
    sizes = own.groupBy("split", "perturbation").agg(F.count_distinct("metacell").alias("_m"))
    means = own.groupBy("split", "perturbation", "gene_id").agg(F.sum("mean").alias("_s")).join(
        broadcast_if_small(sizes), ["split", "perturbation"]).withColumn("_l", F.col("_s") / F.col("_m"))
    centers = cut_lineage(control_centroid(meta, control).withColumnRenamed("value", "_c").join(
        perturbed_centroid(meta, control).withColumnRenamed("value", "_o"), "gene_id", "full").na.fill(0.0))
    c, o, label = F.col("_c"), F.col("_o"), F.col("_l")
    all_c, all_o, all_co, n_c, n_o = centers.agg(
        F.sum(c * c), F.sum(o * o), F.sum((o - c) * (o - c)), F.count_if(c != 0), F.count_if(o != 0)).first()
    if not n_c or not n_o:
        return sizes.select("split", "perturbation", *[F.lit(None).cast("double").alias(x) for x in ("shift", "residual", "cosine")]).limit(0)
    # A gene that a label lacks adds what the centroids alone give; stored genes then change these sums.
    c_co = centers.agg(F.sum(-c * (o - c))).first()[0]
    met = means.join(F.broadcast(centers), "gene_id", "left").na.fill(0.0, ["_c", "_o"])
    found = met.groupBy("split", "perturbation").agg(
        (F.lit(all_c) + F.sum((label - c) * (label - c) - c * c)).alias("_shift"),
        (F.lit(all_o) + F.sum((label - o) * (label - o) - o * o)).alias("_residual"),
        (F.lit(c_co) + F.sum(label * (o - c))).alias("_dot"))
    shift = F.sqrt(F.greatest(F.lit(0.0), "_shift"))
    return found.select("split", "perturbation", shift.alias("shift"),
                        F.sqrt(F.greatest(F.lit(0.0), "_residual")).alias("residual"),
                        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("_dot", shift * F.lit(all_co ** 0.5)))).alias("cosine"))


# --- restartable aggregation ------------------------------------------------------------

def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("perturbation"), F.lit(n_buckets)).cast("int")


def _laid_out(rows: DataFrame, path: str, n_buckets: int) -> DataFrame:
    """``rows`` stored at ``path`` with a folder for each ``bucket`` of labels, so that one is read without the others."""
    rows = rows.withColumn("bucket", _bucket(n_buckets))
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def commit_bucket(cells: DataFrame, assignment: DataFrame, store: str, bucket: int, n_buckets: int) -> None:
    """Aggregate one bucket of labels into ``store``, unless it is there already.

    The marker of a bucket is written after its data, so a stop between the two recomputes it.
    """
    spark, marker = cells.sparkSession, f"{store}/_committed/bucket={bucket}"
    if path_exists(spark, marker):
        return
    inside = _bucket(n_buckets) == bucket
    aggregate(cells.filter(inside), assignment.filter(inside)).write.mode("overwrite").parquet(
        f"{store}/data/bucket={bucket}")
    spark.createDataFrame([(bucket,)], "bucket int").write.mode("overwrite").json(marker)


def aggregate_resumable(cells: DataFrame, assignment: DataFrame, store: str, n_buckets: int = 16) -> DataFrame:
    """``aggregate``, committed per bucket of labels under ``store``; committed buckets are reused.

    ``store`` must be specific to the source files and parameters (``sources.cache.file_fingerprint``).
    """
    if not all(path_exists(cells.sparkSession, f"{store}/_committed/bucket={b}") for b in range(n_buckets)):
        cells = _laid_out(cells.select(*GROUP, "cell_id", "counts"), f"{store}/placed/cells", n_buckets)
        assignment = _laid_out(assignment, f"{store}/placed/assignment", n_buckets)
        for b in range(n_buckets):
            commit_bucket(*[df.where(F.col("bucket") == b).drop("bucket") for df in (cells, assignment)], store, b, n_buckets)
    return cells.sparkSession.read.parquet(*[f"{store}/data/bucket={b}" for b in range(n_buckets)]).select(
        "split", "perturbation", "metacell", "gene_id", "mean", "n_cells_in_metacell"
    )


def resume_store(spark, name: str, fingerprint: str) -> str:
    """A stable folder below the work root for one fingerprint of a restartable job."""
    return f"{work_root(spark)}/{name}/{fingerprint}"
