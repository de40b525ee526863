"""Conversion propensity: each entering user's chance of reaching the last step.

Examples are users with a first-step row; features are their first-touch
attribute values (null as its own category), one-hot encoded; the label is
having a last-step row. About 20% of users are held out by a hash of the
user id, the rest train a Spark ML logistic regression, and the held-out
users are scored. Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.operators import funnel as fn
from funnelcast.operators.segments import user_facts
from funnelcast.spec import FunnelSpec

HOLDOUT_BUCKETS = 5  # one bucket of five held out: about 20% of users
# Category labels: "=" + value, so the empty string is a category too; null has its own label.
NULL_CATEGORY = "null"


def propensity_examples(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    facts = user_facts(events, spec, attributes).where(F.col(fn.flag(0)))
    return facts.select(
        spec.user_col,
        F.col(fn.flag(spec.n_steps - 1)).cast("double").alias("label"),
        *[F.coalesce(F.concat(F.lit("="), F.col(a).cast("string")), F.lit(NULL_CATEGORY)).alias(f"__f_{a}")
          for a in attributes],
        (F.pmod(F.xxhash64(F.col(spec.user_col)), F.lit(HOLDOUT_BUCKETS)) == 0).alias("__held_out"),
    )


def conversion_propensity(events: DataFrame, spec: FunnelSpec, attributes: Sequence[str]) -> DataFrame:
    """Scores in [0, 1] for the held-out users: (user_id, score, label)."""
    examples = propensity_examples(events, spec, attributes)
    cats = [f"__f_{a}" for a in attributes]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0)]
    model = Pipeline(stages=stages).fit(examples.where(~F.col("__held_out")))
    scored = model.transform(examples.where(F.col("__held_out")))
    return scored.select(spec.user_col, vector_to_array("probability")[1].alias("score"), "label")
