"""Clustering and cluster-quality measures over encoded buyers.

* K-Means (``kmeans``): several seeded starts at once; the lowest-cost fit wins.
  Iterations run until the centres stop moving, so every buyer ends nearest its
  own cluster's mean.
* Inertia: exact, from per-cluster counts and population variances; no
  distance is computed per buyer pair.
* Silhouette (``silhouette``): plain Euclidean distances, summed per (buyer, other
  cluster) in bounded blocks. The exact score uses every buyer as a source; the
  estimate uses a fixed set of anchor buyers chosen by a hash of their id,
  independent of the labels.
* Ward (``ward``): a hierarchy over features that sum up close buyers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise import config
from brickwise.operators import kmeans, ward
from brickwise.operators.silhouette import mean_silhouettes

# ---------------------------------------------------------------- K-Means


def fit_kmeans(
    vectors: DataFrame,
    k: int,
    seed: int = config.SEED,
    restarts: int = config.FINAL_RESTARTS,
    max_iter: int = config.KMEANS_MAX_ITER,
) -> KMeansModel:
    """Best of ``restarts`` K-Means fits by the sum of squared distances; see ``kmeans.fit_all``."""
    return kmeans.fit_all(vectors, {k: restarts}, seed, max_iter)[k]


def assign(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """Label each row with its nearest centre (ties to the lower id)."""
    return model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))


# ---------------------------------------------------------------- inertia


def inertia(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Sum of squared distances to cluster means, from the compact encoding.

    Numeric part: count times population variance per cluster and z column.
    Indicator part: per cluster and label, n - sum over categories of
    n_cat^2 / n, which is the squared distance of the 0/1 block to its mean.
    """
    c = F.col(cluster_col)
    z = labelled.select(c.alias("_c"), *[F.col("z")[i].alias(f"z{i}") for i in range(len(config.NUMERIC_FEATURES))])
    numeric = z.groupBy("_c").agg(
        *[(F.count(f"z{i}") * F.var_pop(f"z{i}")).alias(f"v{i}") for i in range(len(config.NUMERIC_FEATURES))]
    )
    numeric_total = numeric.select(sum(F.coalesce(F.col(f"v{i}"), F.lit(0.0)) for i in range(len(config.NUMERIC_FEATURES))).alias("part"))
    slots = labelled.select(c.alias("_c"), F.posexplode("slots").alias("_f", "_slot"))
    per_cat = slots.groupBy("_c", "_f", "_slot").agg(F.count(F.lit(1)).alias("n_cat"))
    per_cat = per_cat.withColumn("seen", F.col("_slot") >= 0)
    per_feature = per_cat.groupBy("_c", "_f").agg(
        F.sum("n_cat").alias("n"),
        F.sum(F.when(F.col("seen"), F.col("n_cat"))).alias("n_seen"),
        F.sum(F.when(F.col("seen"), F.col("n_cat") * F.col("n_cat"))).alias("sq"),
    )
    indicator_total = per_feature.select(
        (F.coalesce(F.col("n_seen"), F.lit(0)) - F.coalesce(F.col("sq"), F.lit(0)) / F.col("n")).alias("part")
    )
    parts = numeric_total.unionByName(indicator_total)
    return parts.agg(F.coalesce(F.sum("part"), F.lit(0.0)).alias("inertia"))


# ---------------------------------------------------------------- silhouette


def _with_rid(labelled: DataFrame) -> DataFrame:
    """Add ``rid``, the client id behind a mark that the NULL id lacks."""
    return labelled.withColumn("rid", F.coalesce(F.concat(F.lit("="), "client_id"), F.lit("")))


def _label_rows(labelled: DataFrame, label_cols: list[str]) -> DataFrame:
    labels = F.array(*[F.col(c).cast("int") for c in label_cols]).alias("labels")
    return labelled.select(labels, "z", "slots").persist(StorageLevel.MEMORY_AND_DISK)


def silhouettes(labelled: DataFrame, label_cols: list[str], block_rows: int = config.SILHOUETTE_BLOCK_ROWS) -> DataFrame:
    """Exact mean silhouette of several labellings of the same rows, in one pass over the distances.

    One row per labelling: ``labelling`` (position in ``label_cols``) and
    ``silhouette``, NULL where fewer than two clusters are non-empty.
    """
    rows = _label_rows(labelled, label_cols)
    scores = list(enumerate(mean_silhouettes(rows, block_rows=block_rows)))
    rows.unpersist()
    return labelled.sparkSession.createDataFrame(scores, "labelling int, silhouette double")


def silhouette(labelled: DataFrame, block_rows: int = config.SILHOUETTE_BLOCK_ROWS) -> DataFrame:
    """Exact mean silhouette with unsquared Euclidean distance; NULL with fewer than two clusters."""
    return silhouettes(labelled, ["cluster"], block_rows).agg(F.max("silhouette").alias("silhouette"))


def anchor_rows(labelled: DataFrame, m: int) -> DataFrame:
    """The m buyers with the smallest hash of their id: a fixed, label-blind sample."""
    rows = _with_rid(labelled)
    return rows.orderBy(F.xxhash64(F.col("rid"), F.lit("anchor")), "rid").limit(m)


def approx_silhouette(
    labelled: DataFrame, m: int = config.SILHOUETTE_ANCHORS, block_rows: int = config.SILHOUETTE_BLOCK_ROWS
) -> DataFrame:
    """Mean silhouette of m anchor buyers, each scored exactly against all buyers."""
    rows = _label_rows(labelled, ["cluster"])
    anchors = anchor_rows(labelled, m).select(F.array(F.col("cluster").cast("int")).alias("labels"), "z", "slots")
    anchors = anchors.persist(StorageLevel.MEMORY_AND_DISK)
    score = (mean_silhouettes(rows, anchors, block_rows) or [None])[0]
    found = labelled.sparkSession.createDataFrame([(score, anchors.count())], "silhouette double, anchors long")
    rows.unpersist()
    anchors.unpersist()
    return found


# ---------------------------------------------------------------- Ward


def ward_segments(vectors: DataFrame, k: int) -> DataFrame:
    """Ward labels (``hierarchical_cluster``) for every row of ``vectors``; see ``ward.ward_labels``."""
    return ward.ward_labels(vectors, [k]).withColumnRenamed(f"ward_{k}", "hierarchical_cluster")
