"""Models over clean transactions: chargeback risk, daily volume forecast, merchant segments.

All three train and score on Spark: MLlib's logistic regression and k-means
run as distributed iterations over the rows, and the forecast is built from
daily aggregates with windows partitioned by channel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.measures import status_is
from paylens.operators.defects import hashed_uniform
from paylens.operators.quality import TIMESTAMP_WINDOW
from paylens.schema import APPROVED, CHARGEBACK, HOME_COUNTRIES
from paylens.workspace import cut_lineage

# ---------------------------------------------------------------------------
# Chargeback risk.


def chargeback_outcomes(typed_lines: DataFrame) -> DataFrame:
    """Per tx_id: 1.0 when any of its lines has status CHARGEBACK, else 0.0.

    A payment usually lands first as approved and later again as a chargeback,
    so the label comes from every line of the key, not from the kept one.
    """
    return typed_lines.groupBy("tx_id").agg(
        F.max(status_is(CHARGEBACK).cast("double")).alias("label")
    ).where(F.col("tx_id").isNotNull())


def _country_bucket() -> Column:
    return F.when(F.col("country").isin(list(HOME_COUNTRIES)), F.col("country")).otherwise(F.lit("OTHER"))


@dataclass
class RiskModel:
    features: PipelineModel
    coefficients: list[float]
    intercept: float
    merchant_rates: DataFrame
    base_rate: float


def _with_features(rows: DataFrame, merchant_rates: DataFrame | None, base_rate: float) -> DataFrame:
    """Model inputs; ``merchant_rates`` is joined in unless ``rows`` already carry a rate."""
    rated = rows
    if merchant_rates is not None:
        rated = rows.join(
            merchant_rates.withColumnRenamed("merchant_id", "_m"), rows["merchant_id"].eqNullSafe(F.col("_m")), "left"
        ).drop("_m")
    return rated.withColumns(
        {
            "country_bucket": _country_bucket(),
            "log_amount": F.log1p(F.greatest(F.col("amount"), F.lit(0.0))),
            "hour_index": F.coalesce(F.hour("tx_timestamp"), F.lit(0)).cast("double"),
            "merchant_rate": F.coalesce(F.col("merchant_rate"), F.lit(base_rate)),
        }
    )


PRIOR_WEIGHT = 50.0


def merchant_chargeback_counts(train: DataFrame) -> DataFrame:
    """Per merchant: training rows and chargebacks among them."""
    return train.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_mn"), F.sum("label").alias("_mcb"))


def smoothed_rate(cb: Column, n: Column, base_rate: float, prior_weight: float = PRIOR_WEIGHT) -> Column:
    """Chargebacks over rows, shrunk towards the base rate by ``prior_weight`` pseudo-rows."""
    return (cb + F.lit(prior_weight * base_rate)) / (n + F.lit(prior_weight))


REGULARISATION_GRID = (0.01, 0.1, 1.0)


#: Steps after which a fit that still changes is reported as failed; they settle within a few dozen.
MAX_STEPS = 1000


class NotSettledError(RuntimeError):
    """A model was still changing when its steps ran out."""


def require_settled(what: str, steps: int, most: int) -> None:
    """Refuse a fit that used up all its steps."""
    if steps >= most:
        raise NotSettledError(f"{what} still changed after {most} steps")


def fit_chargeback_model(train: DataFrame, regs: tuple[float, ...] = REGULARISATION_GRID) -> RiskModel:
    """Logistic regression with its regularisation chosen on a validation split.

    Each strength in ``regs`` is fitted on 80% of ``train`` (by key hash) and
    judged by log-loss on the rest; the best is refitted on all of ``train``.
    With little signal in the data the strongest penalty wins and the model
    falls back towards the base rate instead of fitting noise.
    """
    if len(regs) == 1:
        return _fit_each(train, regs)[0]
    fit_part, check_part = split_by_key(train, 0.8, seed=29)
    losses = []
    for reg, candidate in zip(regs, _fit_each(fit_part, regs)):
        scored = score_chargebacks(candidate, check_part)
        losses.append((scored.agg(log_loss(scored, F.col("p_chargeback"))).first()[0], reg))
    best = min(losses)[1]
    return _fit_each(train, (best,))[0]


def _fit_each(train: DataFrame, regs: tuple[float, ...]) -> list[RiskModel]:
    """Per strength in ``regs``, a logistic regression on channel, country, hour, log amount and merchant history.

    The merchants' history and the feature vectors don't depend on the strength;
    they are computed and stored once for all fits.

    A training row's merchant rate leaves out its own label (leave-one-out), so
    the model cannot learn the label back from the encoding; scoring uses the
    merchant's full training rate.
    """
    base_rate = float(train.agg(F.avg("label")).first()[0] or 0.0)
    counts = cut_lineage(merchant_chargeback_counts(train))
    rates = counts.select("merchant_id", smoothed_rate(F.col("_mcb"), F.col("_mn"), base_rate).alias("merchant_rate"))
    loo = counts.select(F.col("merchant_id").alias("_m"), "_mn", "_mcb")
    train_loo = train.join(loo, train["merchant_id"].eqNullSafe(F.col("_m"))).select(
        *train.columns,
        smoothed_rate(F.col("_mcb") - F.col("label"), F.col("_mn") - F.lit(1), base_rate).alias("merchant_rate"),
    )
    featured = _with_features(train_loo, None, base_rate)
    stages = [
        StringIndexer(inputCols=["channel", "country_bucket"], outputCols=["channel_ix", "country_ix"], handleInvalid="keep"),
        OneHotEncoder(
            inputCols=["channel_ix", "country_ix", "hour_index"], outputCols=["channel_vec", "country_vec", "hour_vec"],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=["channel_vec", "country_vec", "hour_vec", "log_amount", "merchant_rate"], outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(featured)
    points = cut_lineage(features.transform(featured).select("features", "label"))
    models = []
    for reg in regs:
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=MAX_STEPS).fit(points)
        require_settled("the chargeback regression", lr.summary.totalIterations, MAX_STEPS)
        # Keep the feature stages and the learned numbers only: scoring is then a
        # column expression, and no fitted model object (with its training summary)
        # has to travel to the executors.
        weights = [float(w) for w in lr.coefficients.toArray()]
        models.append(RiskModel(features, weights, float(lr.intercept), rates, base_rate))
    return models


def score_chargebacks(model: RiskModel, rows: DataFrame) -> DataFrame:
    """Rows with ``p_chargeback``, the predicted chance of ending in chargeback."""
    featured = model.features.transform(_with_features(rows, model.merchant_rates, model.base_rate))
    weights = F.array(*[F.lit(w) for w in model.coefficients])
    terms = F.zip_with(vector_to_array(F.col("features")), weights, lambda x, w: x * w)
    margin = F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + v) + F.lit(model.intercept)
    return featured.withColumn("p_chargeback", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).drop(
        "features", "channel_ix", "country_ix", "channel_vec", "country_vec", "hour_vec", "country_bucket",
        "log_amount", "hour_index", "merchant_rate",
    )


def split_by_key(rows: DataFrame, train_share: float = 0.8, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split from a hash of tx_id (independent of partitioning)."""
    u = hashed_uniform(F.col("tx_id"), seed, "split")
    return rows.where(u < F.lit(train_share)), rows.where(u >= F.lit(train_share))


def log_loss(scored: DataFrame, p: Column) -> Column:
    """Mean log-loss of predicted probabilities ``p`` against ``label``."""
    q = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.avg(-(F.col("label") * F.log(q) + (F.lit(1.0) - F.col("label")) * F.log(F.lit(1.0) - q)))


def merchant_chargeback_scores(scored: DataFrame) -> DataFrame:
    """Per merchant: transactions, chargebacks so far and expected chargebacks."""
    return scored.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.sum("label").cast("bigint").alias("chargebacks"),
        F.sum("p_chargeback").alias("expected_chargebacks"),
        F.avg("p_chargeback").alias("chargeback_probability"),
    )


# ---------------------------------------------------------------------------
# Daily volume forecast.


def daily_history(clean_dated: DataFrame) -> DataFrame:
    """Count and amount of every channel and day that has transactions, quiet days included."""
    return clean_dated.where("date is not null").groupBy("channel", "date").agg(
        F.count(F.lit(1)).alias("tx"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )


#: Weeks of history at which a weekday's own factor counts half.
WEEKS_TO_TRUST = 26


def last_full_day(landed: DataFrame):
    """The last day on which at least half as many lines landed as on a usual day.

    Late lines go on landing for weeks after a feed's last full day.
    """
    days = landed.groupBy(F.to_date("landed_at").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    usual = days.agg(F.median("lines")).first()[0] or 0
    return days.where(F.col("lines") >= usual / 2).agg(F.max("day")).first()[0]


def typical(c) -> Column:
    """The weighted mean of a group's quartiles: steadier than its median, and as deaf to single odd days."""
    q = F.percentile(c, [0.25, 0.5, 0.75])
    return (q[0] + 2 * q[1] + q[2]) / 4


def forecast_daily(history: DataFrame, last_day: Column, horizon: int = 7, level_days: int = 28) -> DataFrame:
    """The ``horizon`` days after ``last_day`` per channel: recent level times a weekday factor.

    The level is the typical daily count (and amount) of the ``level_days`` days
    up to ``last_day``, or of all days where there are none; a weekday's factor
    is that weekday's median over all history divided by the overall typical count,
    drawn towards 1 as long as it rests on few weeks.
    Quartiles let a holiday, an outage or a mistyped date count as one day.
    """
    recent = F.col("date").between(F.date_sub(last_day, level_days - 1), last_day)
    levels = history.groupBy("channel").agg(
        typical("tx").alias("_all_tx"), typical("amount").alias("_all_amount"),
        F.coalesce(typical(F.when(recent, F.col("tx"))), typical("tx")).alias("_lvl_tx"),
        F.coalesce(typical(F.when(recent, F.col("amount"))), typical("amount")).alias("_lvl_amount"),
    )
    weekdays = history.groupBy("channel", F.weekday("date").alias("_wd")).agg(F.median("tx").alias("_wd_tx"), F.median("amount").alias("_wd_amount"), F.count(F.lit(1)).alias("_weeks"))
    trust = F.col("_weeks") / (F.col("_weeks") + WEEKS_TO_TRUST)
    days = levels.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    days = days.withColumn("date", F.date_add(last_day, F.col("horizon_days"))).withColumn("_wd", F.weekday("date"))
    factor = lambda m: 1 + F.coalesce(trust * (F.try_divide(F.col(f"_wd_{m}"), F.col(f"_all_{m}")) - 1), F.lit(0.0))
    return days.join(weekdays, ["channel", "_wd"], "left").select(
        "channel", "date", "horizon_days",
        (F.col("_lvl_tx") * factor("tx")).alias("forecast_tx"),
        (F.col("_lvl_amount") * factor("amount")).alias("forecast_amount"),
    )


# ---------------------------------------------------------------------------
# Merchant segments.


def merchant_profiles(clean: DataFrame, min_tx: int = 1) -> DataFrame:
    """Per merchant: volume, mean ticket, approval share and dispute share."""
    return (
        clean.groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("total_tx"),
            F.avg("amount").alias("avg_ticket"),
            F.avg(status_is(APPROVED).cast("double")).alias("approval_rate"),
            F.avg(status_is(CHARGEBACK).cast("double")).alias("dispute_rate"),
        )
        .where(F.col("total_tx") >= min_tx)
    )


def segment_merchants(profiles: DataFrame, k: int = 4, seed: int = 7, max_iter: int = MAX_STEPS) -> DataFrame:
    """k-means on standardised (log mean ticket, approval share, dispute share).

    Runs until no centre moves; raises ``NotSettledError`` if ``max_iter`` steps don't suffice.
    """
    feats = profiles.withColumn("log_ticket", F.log1p(F.greatest(F.col("avg_ticket"), F.lit(0.0))))
    assembled = VectorAssembler(inputCols=["log_ticket", "approval_rate", "dispute_rate"], outputCol="raw").transform(feats)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="segment").fit(scaled)
    require_settled("the merchant segments", model.summary.numIter, max_iter)
    return model.transform(scaled).select(
        "merchant_id", F.col("segment").cast("int").alias("segment"), "total_tx", "avg_ticket", "approval_rate", "dispute_rate"
    )

