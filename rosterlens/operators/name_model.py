"""Learning a female/male label from the spelling of a first name.

Features are the last one to four letters and the first one or two letters
of the lower-cased name, hashed into a sparse vector; the classifier is a
regularised logistic regression. Endings carry most of the signal in
first-name dictionaries, and a small feature set keeps the model from
memorising whole names. All
steps are Spark ML stages and SQL expressions, so training and scoring are
distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the name endings used as features.
SUFFIX_SIZES = (1, 2, 3, 4)
#: Lengths of the name beginnings used as features.
PREFIX_SIZES = (1, 2)
#: Size of the hashed feature space.
NUM_FEATURES = 1 << 16


def name_features(name: Column) -> Column:
    """Tagged endings and beginnings of the lower-cased name.

    Endings are taken from ``^`` + name, so a name shorter than the ending
    length yields the whole name marked with its start.
    """
    low = F.lower(name)
    framed = F.concat(F.lit("^"), low)
    endings = [F.concat(F.lit(f"s{k}:"), F.substring(framed, -k, k)) for k in SUFFIX_SIZES]
    beginnings = [F.concat(F.lit(f"p{k}:"), F.substring(low, 1, k)) for k in PREFIX_SIZES]
    return F.array(*endings, *beginnings)


def training_rows(lexicon: DataFrame) -> DataFrame:
    """Lexicon names labelled female or male, with ``y`` = 1.0 for female."""
    return lexicon.where(F.col("label").isin("female", "male")).select(
        "first_name", F.when(F.col("label") == "female", 1.0).otherwise(0.0).alias("y")
    )


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("_grams", name_features(F.col("first_name")))


def fit_name_model(train: DataFrame, reg: float = 0.5) -> PipelineModel:
    """Fit the hashed name features and logistic regression on ``first_name, y`` rows."""
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_x", numFeatures=NUM_FEATURES, binary=True),
        LogisticRegression(featuresCol="_x", labelCol="y", regParam=reg, elasticNetParam=0.0, maxIter=100),
    ])
    return pipeline.fit(_features(train))


def predict_names(model: PipelineModel, names: DataFrame) -> DataFrame:
    """Add ``p_female`` and ``predicted`` (female when ``p_female >= 0.5``)."""
    scored = model.transform(_features(names))
    p = vector_to_array(F.col("probability"))[1]
    return (
        scored.withColumn("p_female", p)
        .withColumn("predicted", F.when(F.col("p_female") >= 0.5, F.lit("female")).otherwise(F.lit("male")))
        .drop("_grams", "_x", "rawPrediction", "probability", "prediction")
    )


def held_out_accuracy(lexicon: DataFrame, share: float = 0.8, seed: int = 42) -> float:
    """Accuracy on a random ``1 - share`` of the labelled lexicon, trained on the rest."""
    rows = training_rows(lexicon)
    train, test = rows.randomSplit([share, 1 - share], seed=seed)
    scored = predict_names(fit_name_model(train), test)
    right = scored.agg(F.avg((F.col("predicted") == F.when(F.col("y") == 1.0, "female").otherwise("male")).cast("double")))
    return float(right.first()[0])
