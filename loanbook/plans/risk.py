"""Default-risk scores for every loan, learned from closed loans with Spark ML.

Only what is known at origination is a feature: amounts, term, rate, installment, grades, employment,
home ownership, income, verification, purpose, state, debt-to-income, origination FICO, application
type and issue date. Status, payments, balances and the latest credit pull describe the outcome and
would leak it, so they are never used.

The label is 1 for a charged-off loan and 0 for a fully paid one; open loans are unlabelled. Labelled
loans whose numeric id is divisible by 5 form a fixed holdout that is never trained on, so the score's
quality can be measured on it. The model is a logistic regression over one-hot categoricals and
standardised, median-imputed numerics: training is a distributed optimisation over the training
loans, and scoring is a per-row vector product, so both scale with the loan book.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans.payments import CHARGED_OFF, FULLY_PAID

NUMERIC_FEATURES = (
    "loan_amount", "funded_amount", "installment_amount", "interest_rate_pct", "term_months",
    "employment_length_years", "annual_income", "debt_to_income_pct", "fico_at_origination",
    "issue_year", "issue_month",
)
CATEGORICAL_FEATURES = (
    "grade", "sub_grade", "home_ownership", "verification_status", "purpose", "state_code", "application_type",
)
HOLDOUT_MODULUS = 5


def labelled(loans: DataFrame) -> DataFrame:
    """Loans with ``label`` (1 charged off, 0 fully paid, NULL open), ``split`` and the model inputs."""
    status = F.col("loan_status")
    label = (
        F.when(status.endswith(CHARGED_OFF), F.lit(1))
        .when(status.endswith(FULLY_PAID), F.lit(0))
        .cast("int")
    )
    in_holdout = (F.col("loan_id").try_cast("decimal(38,0)") % HOLDOUT_MODULUS) == 0
    split = (
        F.when(label.isNull(), F.lit("unlabelled"))
        .when(F.coalesce(in_holdout, F.lit(False)), F.lit("holdout"))
        .otherwise(F.lit("train"))
    )
    numerics = [
        F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES if c not in ("issue_year", "issue_month")
    ]
    categoricals = [F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("(missing)")).alias(c)
                    for c in CATEGORICAL_FEATURES]
    return loans.select(
        "loan_id", label.alias("label"), split.alias("split"), *numerics, *categoricals,
        F.year("issued_at").cast("double").alias("issue_year"),
        F.month("issued_at").cast("double").alias("issue_month"),
    )


def risk_pipeline() -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True),
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=["numeric", *encoded], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0),
    ])


def default_risk_scores(loans: DataFrame) -> DataFrame:
    """One row per loan: split, label and ``default_score`` (probability of charge-off, in [0, 1])."""
    data = labelled(loans).withColumn("label_d", F.col("label").cast("double"))
    model = risk_pipeline().fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "loan_id", "split", "label",
        vector_to_array(F.col("probability"))[1].alias("default_score"),
    )


def holdout_auc(scores: DataFrame) -> float:
    """ROC AUC of ``default_score`` on the holdout loans."""
    holdout = scores.where(F.col("split") == "holdout").select(
        F.col("default_score").alias("rawPrediction"), F.col("label").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(holdout)
