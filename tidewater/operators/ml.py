"""Training, saving, evaluating and applying MLlib models.

Feature handling is chosen from column roles rather than written per model:

* numeric columns are assembled with NULL as 0, or as a value given for the
  column; the column itself stays NULL;
* categorical columns are indexed and one-hot encoded; NULL, empty and
  unseen values all score, falling into an extra "unknown" slot;
* text columns, which may hold any number of values, are hashed into a fixed
  number of slots, so neither the model nor the driver grows with them; NULL
  is a value of its own;
* an optional leading ``SQLTransformer`` derives features inside the model,
  so scoring callers pass raw columns only.

Models are fitted with an intercept and no regularization unless asked.
Fitting and scoring run on the executors; only the fitted coefficients and
the metric values come back to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.lineage import written_once

FEATURES = "features"


#: Slots that the values of all text columns of a model share.
TEXT_SLOTS = 1024


def _feature_stages(
    numeric: list[str],
    categorical: list[str],
    derive_sql: str | None,
    text: list[str] | None = None,
    missing: dict[str, float] | None = None,
) -> list:
    stages: list = []
    if derive_sql:
        stages.append(SQLTransformer(statement=derive_sql))
    vectors = []
    if categorical:
        # Prefixing keeps an empty string a valid category name for the encoder.
        prefix = ", ".join(
            f"concat('c:', CAST(`{c}` AS STRING)) AS `__cat_{c}`" for c in categorical
        )
        stages.append(SQLTransformer(statement=f"SELECT *, {prefix} FROM __THIS__"))
        idx = [f"__idx_{c}" for c in categorical]
        vectors = [f"__vec_{c}" for c in categorical]
        stages.append(
            StringIndexer(
                inputCols=[f"__cat_{c}" for c in categorical],
                outputCols=idx,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            )
        )
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vectors, handleInvalid="keep", dropLast=True))
    if text:
        marked = ", ".join(f"coalesce(concat('v:', `{c}`), 'null') AS `__text_{c}`" for c in text)
        stages.append(SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__"))
        stages.append(
            FeatureHasher(inputCols=[f"__text_{c}" for c in text], outputCol="__texts", numFeatures=TEXT_SLOTS)
        )
        vectors = vectors + ["__texts"]
    if numeric:
        known = missing or {}
        filled = ", ".join(
            f"coalesce(CAST(`{c}` AS DOUBLE), DOUBLE('{known.get(c, 0.0)!r}')) AS `__num_{c}`" for c in numeric
        )
        stages.append(SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"))
    inputs = [f"__num_{c}" for c in numeric] + vectors
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="error"))
    return stages


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of a stored table, held by the executors for the solver's many passes."""
    kept = df.cache()
    try:
        yield kept
    finally:
        kept.unpersist()


@contextmanager
def training_frame(df: DataFrame) -> Iterator[DataFrame]:
    """Derived rows, computed once and cached; their files go when the block ends.

    They are written to shared storage first, so the work before them keeps
    its own partitions and a lost executor costs a re-read.
    """
    with written_once(df, "training-rows") as rows, cached(rows) as kept:
        yield kept


def fit_logistic(
    train: DataFrame,
    label: str,
    numeric: list[str],
    categorical: list[str] | None = None,
    derive_sql: str | None = None,
    reg_param: float = 0.0,
    max_iter: int = 100,
    text: list[str] | None = None,
) -> PipelineModel:
    """Fit a binary logistic classifier of ``label`` (0/1) with an intercept."""
    lr = LogisticRegression(
        featuresCol=FEATURES,
        labelCol="__label",
        family="binomial",
        fitIntercept=True,
        regParam=reg_param,
        maxIter=max_iter,
    )
    stages = _feature_stages(numeric, categorical or [], derive_sql, text)
    data = train.filter(F.col(label).isNotNull()).withColumn("__label", F.col(label).cast("double"))
    return Pipeline(stages=stages + [lr]).fit(data)


def fit_linear(
    train: DataFrame,
    label: str,
    numeric: list[str],
    categorical: list[str] | None = None,
    derive_sql: str | None = None,
    reg_param: float = 0.0,
    text: list[str] | None = None,
    missing: dict[str, float] | None = None,
) -> PipelineModel:
    """Fit a least-squares linear regression of ``label`` with an intercept.

    The normal-equation solver is exact for the few dozen features used
    here; Spark falls back to L-BFGS if the system is singular.
    """
    lr = LinearRegression(
        featuresCol=FEATURES,
        labelCol="__label",
        fitIntercept=True,
        regParam=reg_param,
        solver="auto",
    )
    stages = _feature_stages(numeric, categorical or [], derive_sql, text, missing)
    data = train.filter(F.col(label).isNotNull()).withColumn("__label", F.col(label).cast("double"))
    return Pipeline(stages=stages + [lr]).fit(data)


def columns_by_role(df: DataFrame, exclude: list[str]) -> dict[str, list[str]]:
    """The table's columns, but for ``exclude``, as numbers, texts and times; nested columns have no role."""
    roles: dict[str, list[str]] = {"numbers": [], "texts": [], "times": []}
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            roles["numbers"].append(field.name)
        elif isinstance(field.dataType, T.StringType):
            roles["texts"].append(field.name)
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            roles["times"].append(field.name)
    return roles


def table_features(train: DataFrame, columns: dict[str, list[str]]) -> dict:
    """Arguments for :func:`fit_linear` that use ``columns``: missing numbers become the training mean,
    times become weekday and hour categories.
    """
    means = {}
    if columns["numbers"]:
        means = train.agg(*[F.avg(F.col(f"`{c}`").cast("double")).alias(c) for c in columns["numbers"]]).first().asDict()
    parts = [
        (f"__{part}_{c}", f"{part}(CAST(`{c}` AS TIMESTAMP))") for c in columns["times"] for part in ("dayofweek", "hour")
    ]
    derived = ", ".join(["*"] + [f"{expression} AS `{name}`" for name, expression in parts])
    return {
        "numeric": columns["numbers"],
        "text": columns["texts"],
        "categorical": [name for name, _ in parts],
        "derive_sql": f"SELECT {derived} FROM __THIS__",
        "missing": {c: mean for c, mean in means.items() if mean is not None},
    }


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, replacing any model saved at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path + "/metadata")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def _strip_internal(scored: DataFrame, keep_extra: list[str]) -> DataFrame:
    drop = [c for c in scored.columns if c.startswith("__") or c == FEATURES]
    return scored.drop(*[c for c in drop if c not in keep_extra])


def predict_class(model: PipelineModel, df: DataFrame, out_col: str, prob_col: str = "predicted_probability") -> DataFrame:
    """Append the class-1 probability and a 0/1 prediction (1 when probability >= 0.5)."""
    scored = model.transform(df)
    scored = scored.withColumn(prob_col, positive_probability()).withColumn(
        out_col, (F.col(prob_col) >= 0.5).cast("int")
    )
    return _strip_internal(scored, []).drop("rawPrediction", "probability", "prediction")


def predict_value(model: PipelineModel, df: DataFrame, out_col: str) -> DataFrame:
    """Append the regression prediction as ``out_col``."""
    scored = model.transform(df).withColumnRenamed("prediction", out_col)
    return _strip_internal(scored, [])


def roc_auc(model: PipelineModel, df: DataFrame, label: str) -> float:
    """Area under the ROC curve of the class-1 probability against ``label``.

    ``numBins=0`` sorts every distinct score (a distributed sort), so the
    area is exact with tied scores counting one half.
    """
    scored = model.transform(df.withColumn("__label", F.col(label).cast("double")))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="__label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def rmse(model: PipelineModel, df: DataFrame, label: str) -> float | None:
    """Root mean squared error of the model's prediction against ``label``."""
    scored = model.transform(df)
    row = scored.select(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label), 2))).alias("rmse")).first()
    return None if row["rmse"] is None else float(row["rmse"])


def auc_grade(auc: float | None) -> str:
    """Verbal grade of a ROC AUC."""
    if auc is None:
        return "poor"
    if auc > 0.9:
        return "good"
    if auc > 0.8:
        return "fair"
    if auc > 0.7:
        return "decent"
    if auc > 0.6:
        return "not great"
    return "poor"
