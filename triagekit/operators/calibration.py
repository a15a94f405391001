"""How often a stated confidence turned out right, learned from scored rows and stored for later ones."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learn_calibration(judged: DataFrame, path: str) -> bool:
    """Fit the share of right rows as a never falling function of confidence and store it in ``path``.

    ``judged(confidence, match)`` is first added up per confidence. Rows without a
    confidence do not count; without any other row nothing is stored, and the
    result is false.
    """
    levels = judged.where("confidence IS NOT NULL").groupBy("confidence").agg(
        F.avg(F.col("match").cast("double")).alias("label"), F.count("*").cast("double").alias("rows"))
    if levels.isEmpty():
        return False
    fit = IsotonicRegression(featuresCol="confidence", labelCol="label", weightCol="rows").fit(levels)
    fit.write().save(path)
    return True


def apply_calibration(rows: DataFrame, path: str) -> DataFrame:
    """Add ``probability``, what the function stored in ``path`` gives for ``confidence``.

    A confidence that was not seen in learning has the value of the next lower one
    seen, and below all of them that of the lowest.
    """
    model = IsotonicRegressionModel.load(path)
    steps = [float(p) for p in model.predictions]
    places = Bucketizer(splits=[-math.inf, *(float(b) for b in model.boundaries), math.inf], inputCol="_stated", outputCol="_step")
    placed = places.transform(rows.withColumn("_stated", F.coalesce("confidence", F.lit(0.0))))
    probability = F.element_at(F.lit([steps[0], *steps]), F.col("_step").cast("int") + 1)
    return placed.withColumn("probability", F.when(F.col("confidence").isNotNull(), probability)).drop("_stated", "_step")
