"""Learning which proposals reviewers accept, to show likely rejections last.

Past verdicts (the winning 'use' or 'reject' per request, item and variant) are
the labels. Each verdict and each new proposal is described by the same features,
all computed with joins from the stock position and the demand:

* the substitute's surplus: net, stock on hand, demand, open orders (log scale);
* whether the substitute has a variant, and whether it is the requested item
  itself (a variant proposal) or a similar item;
* the size of the request, in demand rows.

A logistic regression (Spark ML) is fitted on the verdicts; new proposals get the
probability of acceptance and a display rank per request, highest first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusekit.operators.ranking import rank_within_groups
from reusekit.operators.substitutes import winning_decisions
from reusekit.session import materialize

FEATURES = [
    "log_net", "log_on_hand", "log_demand", "log_open_orders", "no_variant", "same_item", "log_request_rows",
]


def _signed_log(c: F.Column) -> F.Column:
    x = F.coalesce(c.cast("double"), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


def proposal_features(
    rows: DataFrame, position: DataFrame, demand: DataFrame, item_col: str, variant_col: str
) -> DataFrame:
    """Attach the model's features to rows naming a request and a substitute (item, variant).

    The substitute's position is summed over its company rows, matching the
    variant null-safely.
    """
    pos = position.groupBy(F.col("item_code").alias("_pi"), F.col("variant_id").alias("_pv")).agg(
        F.sum("net").alias("_net"), F.sum("on_hand").alias("_on_hand"),
        F.sum("demand").alias("_demand"), F.sum("open_orders").alias("_open"),
    )
    request_rows = demand.groupBy("request_id").agg(F.count(F.lit(1)).alias("_request_rows"))
    requested = demand.select(F.col("request_id").alias("_rr"), F.col("item_code").alias("_req_item")).distinct()
    joined = (
        rows.join(pos, (rows[item_col] == pos["_pi"]) & rows[variant_col].eqNullSafe(pos["_pv"]), "left")
        .join(request_rows, "request_id", "left")
        .join(requested, (F.col("request_id") == F.col("_rr")) & (F.col(item_col) == F.col("_req_item")), "left")
    )
    return joined.select(
        *rows.columns,
        _signed_log(F.col("_net")).alias("log_net"),
        _signed_log(F.col("_on_hand")).alias("log_on_hand"),
        _signed_log(F.col("_demand")).alias("log_demand"),
        _signed_log(F.col("_open")).alias("log_open_orders"),
        F.col(variant_col).isNull().cast("double").alias("no_variant"),
        F.col("_req_item").isNotNull().cast("double").alias("same_item"),
        _signed_log(F.col("_request_rows")).alias("log_request_rows"),
    )


def training_rows(decisions: DataFrame, position: DataFrame, demand: DataFrame) -> DataFrame:
    """Winning verdicts with features and label (1.0 for 'use')."""
    verdicts = winning_decisions(decisions).select(
        "request_id", "item_code", "variant_id", (F.col("verdict") == "use").cast("double").alias("label")
    )
    return proposal_features(verdicts, position, demand, "item_code", "variant_id")


def fit_acceptance_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with `accept_probability`, the model's probability of a 'use' verdict."""
    scored = model.transform(rows)
    return scored.withColumn("accept_probability", vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction", "probability", "prediction"
    )


def review_acceptance_model(
    proposals: DataFrame, decisions: DataFrame, position: DataFrame, demand: DataFrame
) -> DataFrame:
    """Proposals scored by the learned acceptance probability, ranked per request (1 = show first)."""
    # Fitting reads its rows in several passes, and both sides need the position.
    position = materialize(position, "position")
    model = fit_acceptance_model(materialize(training_rows(decisions, position, demand), "verdicts"))
    featured = proposal_features(proposals, position, demand, "sub_item_code", "sub_variant_id")
    scored = score(model, featured)
    rows = scored.select(
        "request_id", "item_code", "variant_id", "description", "kind", "sub_item_code", "sub_variant_id",
        "sub_net", F.col("accept_probability").cast("double").alias("accept_probability"),
    )
    # A request can hold a large share of all proposals, so the rank is computed
    # without sorting any request whole in one task.
    order = [F.col("accept_probability").desc(), F.col("item_code").asc(), F.col("variant_id").asc_nulls_first()]
    return rank_within_groups(rows, ["request_id"], order, "display_rank")
