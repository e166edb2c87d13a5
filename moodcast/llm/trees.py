"""Tree ensembles of Spark ML as SQL expressions, so that scoring stays inside the query that needs it."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def fit(estimator, rows: DataFrame, features: list[str]):
    """Fit a tree ensemble on numeric columns, the column ``label`` and, if the estimator names one, its weight column."""
    weights = [estimator.getWeightCol()] if estimator.isDefined("weightCol") and estimator.getWeightCol() else []
    return estimator.setFeaturesCol("features").setLabelCol("label").fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("features", "label", *weights))


def score_sql(model, features: list[str]) -> str:
    """SQL for the trees' weighted predictions, with ``features`` as SQL for the model's inputs. A forest's are averaged."""
    weights = list(model.treeWeights)
    total = sum(weights) if type(model).__name__.startswith("RandomForest") else 1.0
    return " + ".join(f"{weight / total!r}D * ({_branch(tree._java_obj.rootNode(), features)})"
                      for tree, weight in zip(model.trees, weights, strict=True))


def _branch(node, features: list[str]) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{float(node.prediction())!r}D"
    split = node.split()
    return (f"CASE WHEN {features[split.featureIndex()]} <= {float(split.threshold())!r}D THEN {_branch(node.leftChild(), features)}"
            f" ELSE {_branch(node.rightChild(), features)} END")
