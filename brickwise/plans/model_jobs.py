"""Model jobs: encoding, K-Means, quality measures, the k sweep and Ward."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwise import config
from brickwise.operators import clustering, encoding, kmeans, segments, ward
from brickwise.plans.feature_jobs import BUYER_TABLE_SQL, buyer_table
from brickwise.plans.report_jobs import RULE_CLUSTERS_SQL
from brickwise.session import scratch_path

# ------------------------------------------------------------ reference SQL

_NUM = config.NUMERIC_FEATURES
_CAT = config.CATEGORICAL_FEATURES

_STATS_SQL = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _NUM)
_Z_SQL = ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in _NUM
)

_Z_PREFIXED_SQL = ", ".join(
    f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS z_{c}" for c in _NUM
)

STANDARDIZE_SQL = f"""
WITH b AS ({BUYER_TABLE_SQL}), st AS (SELECT {_STATS_SQL} FROM b),
z AS (SELECT client_id, {_Z_SQL} FROM b, st)
SELECT client_id, feature, z FROM z UNPIVOT (z FOR feature IN ({', '.join(_NUM)}))
"""

ONE_HOT_SQL = f"""
WITH b AS ({BUYER_TABLE_SQL}),
l AS (SELECT client_id, feature, category FROM b UNPIVOT (category FOR feature IN ({', '.join(_CAT)}))),
v AS (SELECT DISTINCT feature, category FROM l),
s AS (SELECT feature, category, CAST(row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS INTEGER) AS slot FROM v)
SELECT l.client_id, l.feature, l.category, s.slot FROM l JOIN s USING (feature, category)
"""

# Encoded rows of the rule-clustered buyers: z-scores and one slot per label.
_ENCODED_SQL = f"""
WITH c AS ({RULE_CLUSTERS_SQL}), st AS (SELECT {_STATS_SQL} FROM c),
{', '.join(f"v_{f} AS (SELECT {f} AS category, row_number() OVER (ORDER BY {f}) - 1 AS slot FROM (SELECT DISTINCT {f} FROM c) AS d)" for f in _CAT)}
SELECT c.client_id, c.cluster, {_Z_PREFIXED_SQL},
  {', '.join(f"v_{f}.slot AS slot_{f}" for f in _CAT)}
FROM c CROSS JOIN st {' '.join(f"JOIN v_{f} ON c.{f} = v_{f}.category" for f in _CAT)}
"""

INERTIA_SQL = f"""
WITH e AS ({_ENCODED_SQL}),
num AS (
  SELECT sum({' + '.join(f"n * v_{c}" for c in _NUM)}) AS part FROM (
    SELECT count(*) AS n, {', '.join(f"var_pop(z_{c}) AS v_{c}" for c in _NUM)} FROM e GROUP BY cluster
  ) AS g
),
cat AS (
  SELECT sum(n_cat - n_cat * n_cat / n) AS part FROM (
    SELECT cluster, feature, slot, count(*) AS n_cat, sum(count(*)) OVER (PARTITION BY cluster, feature) AS n
    FROM e UNPIVOT (slot FOR feature IN ({', '.join(f'slot_{f}' for f in _CAT)}))
    GROUP BY cluster, feature, slot
  ) AS g
)
SELECT (SELECT part FROM num) + (SELECT part FROM cat) AS inertia
"""

SILHOUETTE_SQL = f"""
WITH e AS ({_ENCODED_SQL}),
p AS (
  SELECT a.client_id AS id, a.cluster AS own, b.cluster AS other,
    sqrt(greatest({' + '.join(f"(a.z_{c} - b.z_{c}) ^ 2" for c in _NUM)}
      + 2 * ({' + '.join(f"CAST(a.slot_{f} <> b.slot_{f} AS INTEGER)" for f in _CAT)}), 0)) AS d
  FROM e AS a JOIN e AS b ON a.client_id IS DISTINCT FROM b.client_id
),
m AS (SELECT id, own, other, avg(d) AS md FROM p GROUP BY id, own, other),
n AS (SELECT cluster, count(*) AS cnt FROM e GROUP BY cluster),
r AS (
  SELECT e.client_id,
    CASE WHEN n.cnt <= 1 THEN 0.0 ELSE
      (SELECT CASE WHEN max(CASE WHEN other = own THEN md END) = 0 AND min(CASE WHEN other <> own THEN md END) = 0
          THEN 0.0
        ELSE (min(CASE WHEN other <> own THEN md END) - max(CASE WHEN other = own THEN md END))
          / greatest(min(CASE WHEN other <> own THEN md END), max(CASE WHEN other = own THEN md END)) END
       FROM m WHERE m.id IS NOT DISTINCT FROM e.client_id) END AS s
  FROM e JOIN n USING (cluster)
)
SELECT avg(s) AS silhouette FROM r
"""


# ------------------------------------------------------------ shared inputs


def encoded_buyers(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF):
    """Buyer table with model vectors, persisted, and the fitted encoder."""
    buyers = buyer_table(spark, folder, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    encoder = encoding.fit_encoder(buyers)
    encoded = encoding.encode(encoder, buyers).persist(StorageLevel.MEMORY_AND_DISK)
    return encoded, encoder


def _rule_labelled(spark: SparkSession, folder: str, as_of: _dt.date) -> DataFrame:
    encoded, _ = encoded_buyers(spark, folder, as_of)
    return segments.rule_clusters(encoded)


def sweep(encoded: DataFrame, k_min: int = config.K_MIN, k_max: int = config.K_MAX,
          restarts: int = config.SWEEP_RESTARTS, seed: int = config.SEED) -> DataFrame:
    """K-Means inertia and exact silhouette for each k in [k_min, k_max]; see ``quality``."""
    starts = sweep_starts(encoded, k_min, k_max, restarts)
    return quality(encoded, kmeans.fit_all(encoded, starts, seed) if starts else {})


def sweep_starts(encoded: DataFrame, k_min: int, k_max: int, restarts: int) -> dict[int, int]:
    """Starts for each k in [k_min, k_max], without k < 2 and k at least the number of buyers."""
    n = encoded.count()
    return {k: restarts for k in range(k_min, k_max + 1) if 2 <= k < n}


def quality(encoded: DataFrame, models: dict[int, KMeansModel]) -> DataFrame:
    """Inertia and exact silhouette of each fit: one row per k; a typed empty table without fits."""
    spark = encoded.sparkSession
    if not models:
        return spark.createDataFrame([], "k int, inertia double, silhouette_score double")
    ks = sorted(models)
    labelled = encoded
    for k in ks:
        labelled = models[k].copy().setPredictionCol(f"_k{k}").transform(labelled)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    scores = {r["labelling"]: r["silhouette"] for r in clustering.silhouettes(labelled, [f"_k{k}" for k in ks]).collect()}
    rows = []
    for i, k in enumerate(ks):
        inertia = clustering.inertia(labelled, cluster_col=f"_k{k}").first()["inertia"]
        score = scores.get(i)
        rows.append((k, float(inertia), None if score is None else float(score)))
    labelled.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double, silhouette_score double")


def pick_best_k(metrics: DataFrame) -> DataFrame:
    """The sweep row with the highest silhouette (ties to the lower k); (4, 0.0) when empty."""
    best = (
        metrics.where(F.col("silhouette_score").isNotNull())
        .orderBy(F.desc("silhouette_score"), "k")
        .limit(1)
        .select("k", "silhouette_score")
    )
    if best.isEmpty():
        return metrics.sparkSession.createDataFrame([(config.N_CLUSTERS, 0.0)], "k int, silhouette_score double")
    return best


# ------------------------------------------------------------ jobs


def standardize(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Population z-scores of the seven numeric features, long form."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    return encoding.standardize_long(encoded)


def one_hot(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Slot of each buyer's category per label, over sorted observed categories."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    return encoding.one_hot_long(encoded)


def feature_vectors(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Each buyer's model vector as an array of doubles."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    return encoding.feature_arrays(encoded)


def kmeans_segments(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF,
                    k: int = config.N_CLUSTERS) -> DataFrame:
    """Four K-Means segments over the model vectors."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    model = clustering.fit_kmeans(encoded, k)
    return clustering.assign(model, encoded).select("client_id", "cluster")


def inertia(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Inertia of the rule-based labelling."""
    return clustering.inertia(_rule_labelled(spark, folder, as_of))


def silhouette(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Exact silhouette of the rule-based labelling."""
    return clustering.silhouette(_rule_labelled(spark, folder, as_of))


def approx_silhouette(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF,
                      anchors: int = config.SILHOUETTE_ANCHORS) -> DataFrame:
    """Anchor-sample silhouette of the rule-based labelling."""
    return clustering.approx_silhouette(_rule_labelled(spark, folder, as_of), anchors)


def k_sweep(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Inertia and silhouette for k from 2 to 8."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    return sweep(encoded)


def best_k(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The k with the highest silhouette in the sweep."""
    return pick_best_k(k_sweep(spark, folder, as_of))


def ward_segments(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF,
                  k: int = config.N_CLUSTERS) -> DataFrame:
    """Ward clusters of the buyer vectors."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    return clustering.ward_segments(encoded, k).select("client_id", "hierarchical_cluster")


def kmeans_ward_agreement(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF,
                          k: int = config.N_CLUSTERS) -> DataFrame:
    """Cross-tabulation of K-Means against Ward clusters."""
    encoded, _ = encoded_buyers(spark, folder, as_of)
    labelled = clustering.assign(clustering.fit_kmeans(encoded, k), encoded)
    both = clustering.ward_segments(labelled, k)
    return both.groupBy("cluster", "hierarchical_cluster").agg(F.count(F.lit(1)).alias("buyers"))


def ward_validation(spark: SparkSession, folder: str, as_of: _dt.date = config.DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """How the Ward hierarchy over all buyers looks at 2 to 8 clusters, and how far it agrees with the K-Means segments.

    Writes every buyer's labels to ``out_dir`` (by default a fresh shared folder) and takes
    all figures from there. One row per k below the number of buyers: the sum of squared
    distances within clusters, the smallest and largest cluster, and the adjusted Rand
    index against the K-Means segments.
    """
    encoded, _ = encoded_buyers(spark, folder, as_of)
    ks = list(sweep_starts(encoded, config.K_MIN, config.K_MAX, 1))
    schema = "k int, within_ss double, smallest long, largest long, agreement double"
    if not ks:
        return spark.createDataFrame([], schema)
    segmented = clustering.assign(clustering.fit_kmeans(encoded, config.N_CLUSTERS), encoded)
    path = f"{out_dir or scratch_path(spark, 'ward_validation')}/labels"
    names = [f"ward_{k}" for k in ks]
    ward.ward_labels(segmented, ks).select("client_id", "cluster", *names, "z", "slots").write.mode("overwrite").parquet(path)
    labels = spark.read.parquet(path)
    rows = []
    for k, name in zip(ks, names):
        sizes = labels.groupBy(name).count().agg(F.min("count"), F.max("count")).first()
        cross = labels.groupBy("cluster", name).agg(F.count(F.lit(1)).alias("n"))
        within = clustering.inertia(labels, name).first()["inertia"]
        rows.append((k, float(within), *sizes, ward.rand_index(cross, "cluster", name)))
    return spark.createDataFrame(rows, schema)
