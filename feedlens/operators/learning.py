"""Models trained with Spark ML: location clustering and a text classifier for categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from feedlens.functions import coordinates_ok


def unit_vectors(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Points on the unit sphere, so distances respect the globe's wrap-around at +-180 degrees."""
    phi, lam = F.radians(lat), F.radians(lon)
    return df.withColumns({"__x": F.cos(phi) * F.cos(lam), "__y": F.cos(phi) * F.sin(lam), "__z": F.sin(phi)})


def location_clusters(geo_feed: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 30) -> DataFrame:
    """Cluster valid coordinates with k-means (k-means|| start, Lloyd iterations on the cluster).

    One row per cluster: centre as latitude/longitude, located rows, distinct
    countries and the mean distance to the centre in kilometres.
    """
    points = unit_vectors(geo_feed.where(coordinates_ok(F.col("latitude"), F.col("longitude"))))
    features = VectorAssembler(inputCols=["__x", "__y", "__z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centres = assigned.groupBy("cluster").agg(
        F.avg("__x").alias("cx"), F.avg("__y").alias("cy"), F.avg("__z").alias("cz"),
        F.count(F.lit(1)).alias("locations"), F.countDistinct("country").alias("countries"))
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    summary = centres.select(
        "cluster", F.degrees(F.asin(F.col("cz") / norm)).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lon"), "locations", "countries",
        "cx", "cy", "cz")
    dist = assigned.join(summary.select("cluster", "cx", "cy", "cz"), "cluster").select(
        "cluster", (6371.0 * F.acos(F.least(F.lit(1.0), (F.col("__x") * F.col("cx") + F.col("__y") * F.col("cy")
                                                          + F.col("__z") * F.col("cz")) / norm))).alias("km"))
    spread = dist.groupBy("cluster").agg(F.avg("km").alias("mean_km"))
    return summary.drop("cx", "cy", "cz").join(spread, "cluster").orderBy("cluster")


def category_label(c) -> F.Column:
    """Category labels folded to one spelling per category (case and edge spaces ignored)."""
    return F.lower(F.trim(c))


def text_of(pins: DataFrame) -> F.Column:
    return F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")),
                       F.regexp_replace(F.coalesce("tag_list", F.lit("")), ",", " "))


@dataclass(frozen=True)
class CategoryModel:
    """A fitted text pipeline and the category label of each class index."""
    pipeline: PipelineModel
    labels: tuple[str, ...]


def category_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    """Tokens of title, description and tags -> hashed term counts -> multinomial naive Bayes.

    Naive Bayes trains in one distributed pass (per-class term sums), and
    with add-one smoothing it falls back to the class prior when the words
    carry little signal.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def train_category_model(labelled: DataFrame, **options) -> CategoryModel:
    """Fit the category pipeline on pins that have a category."""
    data = labelled.select(text_of(labelled).alias("text"), category_label(F.col("category")).alias("label_text"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip").fit(data)
    model = category_pipeline(**options).fit(indexer.transform(data))
    return CategoryModel(model, tuple(indexer.labels))


def predict_categories(model: CategoryModel, pins: DataFrame, keep=("ind", "unique_id")) -> DataFrame:
    """Predicted category (as a label) and its probability for each pin."""
    scored = model.pipeline.transform(pins.select(*keep, text_of(pins).alias("text")))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=list(model.labels))
    return to_label.transform(scored).select(
        *keep, "predicted_category", F.array_max(vector_to_array("probability")).alias("confidence"))


def holdout_split(pins: DataFrame, share: float = 0.2, seed: int = 3):
    """(train, test) split by a hash of ``unique_id``: repeats of one pin never straddle the split."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("unique_id")), F.lit(1000))
    return pins.where(bucket >= int(share * 1000)), pins.where(bucket < int(share * 1000))
