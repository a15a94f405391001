"""A text classifier trained on labelled transcripts and stored for later ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.operators.text_features import words

# Words share this many places; the model holds one weight for each place and class.
FEATURES = 1 << 16


def train_classifier(labelled: DataFrame, label: str, path: str, features: int = FEATURES) -> PipelineModel:
    """Fit complement naive Bayes to ``labelled(text, <label>)`` and store it in ``path``.

    It weighs a word by how rare it is outside a class, which keeps frequent classes
    from winning every doubt. Training adds up word counts in one pass, so it needs no
    more memory than the model, and the order of the rows makes no difference.
    """
    stages = [
        StringIndexer(inputCol=label, outputCol="_class", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=features, binary=True),
        NaiveBayes(labelCol="_class", featuresCol="_features", modelType="complement", smoothing=0.1,
                   predictionCol="_predicted", probabilityCol="_probability"),
    ]
    model = Pipeline(stages=stages).fit(labelled.select(label, words("text").alias("_words")))
    model.write().save(path)
    return model


def apply_classifier(texts: DataFrame, path: str) -> DataFrame:
    """Add ``predicted`` and its probability ``score`` to ``texts(text, ...)`` by the classifier stored in ``path``."""
    classes, *stages = PipelineModel.load(path).stages
    scored = texts.withColumn("_words", words("text"))
    for stage in stages:
        scored = stage.transform(scored)
    place = F.col("_predicted").cast("int") + 1
    return scored.select(
        *texts.columns, F.element_at(F.lit(list(classes.labels)), place).alias("predicted"),
        F.least(F.lit(1.0), F.element_at(vector_to_array("_probability"), place)).alias("score"))
