"""Fit, save and apply generalised linear models.

Models are fitted by iteratively reweighted least squares (IRLS), which takes a few passes over the
data. Each pass reduces every partition to one small matrix.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.files import HadoopFiles
from tillbook.workspace import stage

# Fallbacks for an empty training set: a probability of 0.5, or a count equal to the exposure.
_DEFAULT_RATES = {"binomial": 0.5, "poisson": 1.0}


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    family: str,
    path: str,
    encoders: Sequence[Transformer] = (),
) -> None:
    """Fit a ``binomial`` or ``poisson`` model of the ``label`` column, and save it at ``path``.

    ``examples`` must contain only non-null numeric and array columns. An optional ``offset`` column
    is added to the linear predictor. ``encoders`` run first and may produce feature columns.

    If the labels are constant or the training set is empty, there is nothing for the features to
    explain, so the saved model predicts a constant rate.
    """
    examples, spark = stage(examples), examples.sparkSession
    exposure_sql = "exp(`offset`)" if "offset" in examples.columns else "1.0D"
    base_rate = F.try_divide(F.sum("label"), F.sum(F.expr(exposure_sql)))
    labels_vary, base_rate = examples.agg(
        F.min("label") < F.max("label"), base_rate
    ).first()
    if labels_vary:
        regression = GeneralizedLinearRegression(family=family, regParam=1e-4, tol=1e-3)
        if "offset" in examples.columns:
            regression.setOffsetCol("offset")
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        model = Pipeline(stages=[*encoders, assembler, regression]).fit(examples)
    else:
        prediction_sql = f"{_DEFAULT_RATES[family] if base_rate is None else base_rate:.17e} * {exposure_sql}"
        fallback = SQLTransformer(
            statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
        )
        model = PipelineModel([fallback])
    HadoopFiles(spark).publish(path, model.save)


def predict(df: DataFrame, path: str) -> DataFrame:
    """Add a ``prediction`` column using the model saved at ``path``."""
    return PipelineModel.load(path).transform(df).select(*df.columns, "prediction")
