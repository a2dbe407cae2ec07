"""Fitting, saving and applying logistic regressions whose inputs are SQL expressions.

The expressions are part of the saved model, so scoring needs only the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame


def fit_and_save(rows: DataFrame, label: str, inputs: dict[str, str], path: str) -> None:
    """Fits the boolean or 0/1 column ``label`` to ``inputs`` (name: SQL expression, never null) and saves the model at ``path``.

    The optimiser reads ``rows`` once per step, so they should be materialised.
    Rows without a label are left out; ValueError if none are left.
    """
    rows = rows.where(f"{label} IS NOT NULL").selectExpr("*", f"double({label}) AS _label")
    if rows.isEmpty():
        raise ValueError("there are no labelled rows to train on")
    names = [f"_{name}" for name in inputs]
    columns = ", ".join(f"double({expression}) AS {name}" for name, expression in zip(names, inputs.values()))
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_inputs", withMean=True),
        LogisticRegression(featuresCol="_inputs", labelCol="_label", regParam=1e-4, maxIter=50),
    ]
    Pipeline(stages=stages).fit(rows).write().save(path)


def score(path: str, rows: DataFrame, output: str) -> DataFrame:
    """Adds the probability of the label to ``rows``, by the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias(output))
