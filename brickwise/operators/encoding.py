"""Model inputs: z-scores of the numeric features and one-hot slots of the labels.

The encoder is an MLlib ``PipelineModel``, so it can be saved, reloaded
and applied to new buyers:

* a ``SQLTransformer`` holding the population mean and deviation of each
  numeric feature (MLlib's ``StandardScaler`` uses the sample deviation and
  does not centre by default);
* one ``StringIndexer`` per label with alphabetical order and
  ``handleInvalid="keep"``, then a ``OneHotEncoder`` with ``dropLast=True``:
  the dropped slot is the unseen-value bucket, so a label not seen at fit
  time encodes as all zeros;
* a ``VectorAssembler`` producing the model vector: seven z-scores, then the
  indicator blocks in label order.

Vectors stay sparse where that is smaller, which keeps cached vectors small.
Fitting needs one aggregation (means and deviations) and one pass per
StringIndexer; the learned vocabularies and constants are bounded by the
number of distinct labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise import config

NUMERIC = config.NUMERIC_FEATURES
CATEGORICAL = config.CATEGORICAL_FEATURES


def z_col(c: str) -> str:
    return f"{c}_z"


def idx_col(c: str) -> str:
    return f"{c}_idx"


def ohe_col(c: str) -> str:
    return f"{c}_ohe"


def scaling_constants(features: DataFrame) -> dict[str, tuple[float, float]]:
    """Population mean and deviation of each numeric feature (one small aggregate)."""
    aggs = []
    for c in NUMERIC:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = features.agg(*aggs).first()
    out = {}
    for c in NUMERIC:
        mean, dev = row[f"m_{c}"], row[f"s_{c}"]
        if mean is None:
            raise ValueError(f"feature {c} has no values; cannot scale it")
        out[c] = (float(mean), float(dev or 0.0))
    return out


def standardize_statement(constants: dict[str, tuple[float, float]]) -> str:
    """SQL of the scaling stage; a constant feature (deviation 0) scales to 0."""
    parts = []
    for c in NUMERIC:
        mean, dev = constants[c]
        if dev > 0:
            parts.append(f"(CAST({c} AS DOUBLE) - {mean!r}) / {dev!r} AS {z_col(c)}")
        else:
            parts.append(f"CASE WHEN {c} IS NULL THEN NULL ELSE 0.0D END AS {z_col(c)}")
    return f"SELECT *, {', '.join(parts)} FROM __THIS__"


def fit_encoder(features: DataFrame) -> PipelineModel:
    """Fit scaling constants and label vocabularies on the model features."""
    constants = scaling_constants(features)
    scale = SQLTransformer(statement=standardize_statement(constants))
    indexer = StringIndexer(
        inputCols=CATEGORICAL,
        outputCols=[idx_col(c) for c in CATEGORICAL],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    onehot = OneHotEncoder(
        inputCols=[idx_col(c) for c in CATEGORICAL],
        outputCols=[ohe_col(c) for c in CATEGORICAL],
        dropLast=True,
        handleInvalid="error",
    )
    assemble = VectorAssembler(
        inputCols=[z_col(c) for c in NUMERIC] + [ohe_col(c) for c in CATEGORICAL],
        outputCol="features",
        handleInvalid="error",
    )
    return Pipeline(stages=[scale, indexer, onehot, assemble]).fit(features)


def vocabularies(encoder: PipelineModel) -> dict[str, list[str]]:
    """Sorted observed categories per label, as fitted."""
    indexer = encoder.stages[1]
    return dict(zip(CATEGORICAL, indexer.labelsArray))


def encode(encoder: PipelineModel, features: DataFrame) -> DataFrame:
    """Model vectors plus the compact form used by distance jobs.

    ``z``: the seven z-scores; ``slots``: per label the 0-based slot of the
    buyer's category, or -1 for a value not seen at fit time.
    """
    out = encoder.transform(features)
    sizes = {c: len(v) for c, v in vocabularies(encoder).items()}
    slots = [
        F.when(F.col(idx_col(c)) < sizes[c], F.col(idx_col(c)).cast("int")).otherwise(F.lit(-1))
        for c in CATEGORICAL
    ]
    return out.withColumns(
        {"z": F.array(*[F.col(z_col(c)) for c in NUMERIC]), "slots": F.array(*slots)}
    )


def standardize_long(encoded: DataFrame) -> DataFrame:
    """(client_id, feature, z) per buyer and numeric feature."""
    long = encoded.select("client_id", *[F.col(z_col(c)).alias(c) for c in NUMERIC])
    return long.unpivot("client_id", NUMERIC, "feature", "z")


def one_hot_long(encoded: DataFrame) -> DataFrame:
    """(client_id, feature, category, slot) per buyer and label."""
    stacked = encoded.select(
        "client_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(c).alias("category"),
                        F.col(idx_col(c)).cast("int").alias("slot"),
                    )
                    for c in CATEGORICAL
                ]
            )
        ).alias("_f"),
    )
    return stacked.select("client_id", "_f.feature", "_f.category", "_f.slot")


def feature_arrays(encoded: DataFrame) -> DataFrame:
    """(client_id, features) with the model vector as an array of doubles."""
    return encoded.select("client_id", vector_to_array("features").alias("features"))
