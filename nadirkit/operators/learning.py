"""Object type classification and orbit clustering, trained on the current catalog."""

from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nadirkit.operators.formulas import with_derived_columns
from nadirkit.schemas import OBJECT_TYPES
from nadirkit.session import cached, materialize, run_concurrently

# The other three elements are excluded because they only describe where an object is in its orbit.
TYPE_FEATURES = ("mean_motion", "eccentricity", "inclination", "bstar")
ORBIT_FEATURES = ("mean_motion", "eccentricity", "inclination")

# Every fifth catalog number is held out of training, to measure accuracy.
HOLDOUT_MODULUS = 5

MIN_TRAINING_TASKS = 8
ROWS_PER_TRAINING_TASK = 200_000


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by catalog number, independently of the cluster configuration.

    MLlib's random draws depend on partitioning and row order, so a seed alone is not reproducible.
    """
    n_partitions = max(MIN_TRAINING_TASKS, n_rows // ROWS_PER_TRAINING_TASK)
    return df.repartition(n_partitions, "norad_cat_id").sortWithinPartitions(
        "norad_cat_id"
    )


def classify_types(elements: DataFrame, seed: int = 0) -> DataFrame:
    """Predict each object's type from its orbital elements using a random forest.

    ``split`` is ``train``, ``test`` for the held-out objects, or ``unlabelled`` where the catalog
    has no valid type. If the training set is empty, every prediction defaults to ``active``.
    """
    types_sql = f"array{OBJECT_TYPES}"
    objects = with_derived_columns(
        elements,
        known_type=f"if(object_type IN {OBJECT_TYPES}, object_type, NULL)",
        split=f"""CASE WHEN known_type IS NULL THEN 'unlabelled'
                       WHEN norad_cat_id % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END""",
    )
    columns = ("norad_cat_id", "split", "known_type")
    objects = materialize(objects.select(*columns, *TYPE_FEATURES), "objects")
    objects = objects.withColumn("features", array_to_vector(F.array(*TYPE_FEATURES)))
    labelled_df = objects.filter("split = 'train'")
    if not (n_labelled := labelled_df.count()):
        return objects.selectExpr(*columns, "'active' AS predicted_type")
    training_df = _repartition_deterministically(labelled_df, n_labelled).selectExpr(
        "features", f"double(array_position({types_sql}, known_type) - 1) AS label"
    )
    with cached(training_df):
        classifier = RandomForestClassifier(
            numTrees=20, maxDepth=7, maxBins=64, seed=seed
        )
        model = classifier.fit(training_df)
    predictions = model.transform(objects)
    return predictions.selectExpr(
        *columns, f"{types_sql}[int(prediction)] AS predicted_type"
    )


def _standardize_features(objects: DataFrame) -> list[Column]:
    """Return the non-constant orbit features, scaled to zero mean and unit variance.

    Each is first divided by its maximum absolute value, so outliers cannot overflow the variance.
    """
    ranges = objects.agg(
        *(F.array(F.min(name), F.max(name)) for name in ORBIT_FEATURES)
    ).first()
    features = [
        F.col(name) / max(-low, high)
        for name, (low, high) in zip(ORBIT_FEATURES, ranges)
        if low != high
    ]
    if not features:
        return []
    stats = objects.agg(*(F.array(F.avg(x), F.stddev_pop(x)) for x in features)).first()
    return [
        (x - _round_for_determinism(mean)) / _round_for_determinism(stddev)
        for x, (mean, stddev) in zip(features, stats)
    ]


def _round_for_determinism(value: float) -> float:
    """Round to 12 significant digits to remove floating-point noise from summation order."""
    return float(f"{value:.11e}")


def cluster_orbits(
    elements: DataFrame, k: int = 8, n_init: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each object to the nearest of up to ``k`` orbit centroids found by k-means.

    Keeps the best of ``n_init`` runs, since a single run can converge to a poor local optimum.
    """
    objects = materialize(elements.select("norad_cat_id", *ORBIT_FEATURES), "objects")
    scaled_features = _standardize_features(objects)
    if not scaled_features:
        return objects.selectExpr("*", "0 AS cluster", "0D AS distance")
    points = objects.withColumn("point", F.array(*scaled_features))
    partitioned_df = _repartition_deterministically(points, objects.count())
    training_df = partitioned_df.select(array_to_vector("point").alias("features"))
    estimators = (KMeans(k=k, maxIter=50, seed=seed + run) for run in range(n_init))
    with cached(training_df):
        fit_tasks = (partial(estimator.fit, training_df) for estimator in estimators)
        models = run_concurrently(objects.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: _round_for_determinism(model.summary.trainingCost)
    )
    centroids = sorted(
        [_round_for_determinism(x) for x in centroid]
        for centroid in best_model.clusterCenters()
    )
    distances_sql = ", ".join(
        f"struct(sqrt({' + '.join(f'pow(point[{i}] - {x}D, 2)' for i, x in enumerate(centroid))})"
        f" AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in enumerate(centroids)
    )
    assignments = with_derived_columns(
        points, nearest=f"array_min(array({distances_sql}))"
    )
    return assignments.select(*objects.columns, "nearest.cluster", "nearest.distance")
