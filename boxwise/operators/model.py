"""Churn model: standardise, split, fit, score and evaluate.

* ``standardize``: z = (x - mean) / sample deviation over all rows (test rows
  included); a constant feature becomes 0.
* ``stratified_split``: within each class, rows ordered by the MD5 of
  ``'split:<seed>:<customer_id>'`` then by id; rank r of s is a test row when
  100 r <= test_percent * s + 50 (30% rounded half up by default).
* ``fit_logistic``: the unique minimiser of summed log-loss plus half the
  squared weights, intercept unpenalised, by Newton's method with one Spark
  aggregate per iteration.
* Scores are a plain column expression of the fitted coefficients, so scoring
  stays in whole-stage code generation.
* ``exact_auc`` counts, for each churned row, the non-churned rows scoring
  lower (a tie counts one half) from per-score counts and bucket offsets.
  ``binned_auc`` groups scores into equal-width bins over the observed range:
  one small aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession, Window, functions as F

from boxwise.functions.display import effect_label
from boxwise.functions.ordering import hash_key
from boxwise.schemas import FEATURES

Z_PREFIX = "z_"


def scaling(df: DataFrame, cols: list[str] = FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each column (None where undefined)."""
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (stats[f"m{i}"], stats[f"s{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str] = FEATURES, prefix: str = Z_PREFIX,
                scales: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Add ``<prefix><col>`` z-scores for ``cols``; ``scales`` of other rows replace their own."""
    scales = scales or scaling(df, cols)
    return df.select("*", *[z_score(F.col(c), *map(F.lit, scales[c])).alias(prefix + c) for c in cols])


def z_score(value: Column, mean: Column, deviation: Column) -> Column:
    """0 where the deviation is 0 or undefined."""
    return F.when(deviation > 0, (value - mean) / deviation).otherwise(F.lit(0.0))


SPLIT_BUCKET_HEX = 4
AUC_BUCKETS = 1 << 16


def stratified_split(df: DataFrame, label: str = "churned", key: str = "customer_id",
                     test_percent: int = 30, seed: int = 42) -> DataFrame:
    """Add ``is_test`` so each class puts ``test_percent``% (half up) in the test part.

    The rank of a row within its class is its rank inside its hash bucket
    (the first hex digits of its key, 65,536 uniform buckets) plus the rows
    of its class in earlier buckets.  Bucket counts form a table of at most
    2 x 65,536 rows, whose running sums are broadcast back.
    """
    keyed = df.select(key, label, hash_key("split", seed, F.col(key)).alias("_h")) \
        .withColumn("_b", F.substring("_h", 1, SPLIT_BUCKET_HEX))
    counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(label)).alias("_size"))
    inside = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = (keyed.withColumn("_r", F.row_number().over(inside))
              .join(F.broadcast(offsets), [label, "_b"]))
    marked = ranked.select(
        key, ((F.col("_before") + F.col("_r")) * 100
              <= F.col("_size") * test_percent + 50).alias("is_test"))
    return df.join(marked, key)


class ModelFitError(ValueError):
    """Raised when the training rows cannot support a fit."""


def risk(logit: Column) -> Column:
    """Probability strictly between 0 and 1: logits beyond what doubles can tell apart are cut (NULL stays)."""
    cut = F.when(logit.isNotNull(), F.greatest(F.lit(-700.0), F.least(F.lit(36.0), logit)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-cut))


@dataclass(frozen=True)
class LogisticFit:
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    n_train: int

    def logit(self, prefix: str = Z_PREFIX) -> Column:
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(w) * F.col(prefix + name)
        return expr

    def probability(self, prefix: str = Z_PREFIX) -> Column:
        return risk(self.logit(prefix))

    @classmethod
    def from_coefficients(cls, coef: DataFrame) -> "LogisticFit":
        """Rebuild a fit from its stored ``term``/``weight`` rows (six numbers)."""
        rows = {r.term: r.weight for r in coef.collect()}
        features = tuple(t for t in FEATURES if t in rows)
        return cls(features, tuple(rows[t] for t in features), rows["intercept"], 0)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(w)) for n, w in zip(self.features, self.weights)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "term string, weight double")


class _Newton:
    """One fit in progress: the weights to try next and the best so far."""

    def __init__(self, k: int, positives: int, negatives: int):
        self.w = np.zeros(k)
        self.w[-1] = np.log(positives / negatives)
        self.n_train = positives + negatives
        self.best_w, self.best_loss, self.settled = None, None, False

    def advance(self, sums: Row, tol: float) -> None:
        """Take a Newton step from the sums at ``w``, or halve the last one if it raised the loss."""
        w, k = self.w, len(self.w)
        loss = sums["loss"] + 0.5 * float(np.dot(w[:-1], w[:-1]))
        # Sums over many rows differ in their last digits; only a larger rise counts.
        if self.best_loss is not None and loss > self.best_loss * (1 + 1e-11):
            self.w = (w + self.best_w) / 2.0
            return
        grad = np.array([sums[f"g{i}"] for i in range(k)])
        hess = np.array([[sums[f"h{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
        grad[:-1] += w[:-1]
        hess[np.arange(k - 1), np.arange(k - 1)] += 1.0
        step = np.linalg.solve(hess, grad)
        self.best_w, self.best_loss, self.w = w, loss, w - step
        self.settled = bool(np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(self.w))))


def fit_logistic(train: DataFrame, features: list[str] = FEATURES, label: str = "churned",
                 prefix: str = Z_PREFIX, tol: float = 1e-9, max_iter: int = 50) -> LogisticFit:
    """L2-penalised logistic regression (penalty 1/2 |w|^2 on the summed loss) over all rows."""
    fits = fit_logistic_groups(train.withColumn("_model", F.lit(0)), "_model", features, label, prefix, tol, max_iter)
    if 0 not in fits:
        raise ModelFitError("a class has fewer than 2 training rows")
    return fits[0]


def fit_logistic_groups(train: DataFrame, group: str, features: list[str] = FEATURES, label: str = "churned",
                        prefix: str = Z_PREFIX, tol: float = 1e-9, max_iter: int = 50) -> dict[int, LogisticFit]:
    """One penalised logistic regression per value of ``group``, all fitted in the same passes.

    Newton's method: every iteration is one Spark aggregate that returns the
    loss, the gradient and the (k+1)x(k+1) Hessian of each group; the driver
    solves the small systems.  With a handful of features this converges in
    a few passes over the data, far fewer than a first-order solver needs.
    A step that raises the loss is halved.  It starts from zero weights and
    the intercept at the log-odds of the training churn rate, and stops after
    a step below ``tol``: convergence is quadratic, so the weights are then
    exact to far below that.  Groups with fewer than two rows of a class have no fit.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in train.groupBy(group, label).agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r[group], {})[r[label]] = r["n"]
    k = len(features) + 1
    runs = {g: _Newton(k, n[1], n[0]) for g, n in counts.items() if min(n.get(0, 0), n.get(1, 0)) >= 2}
    # The iterations re-read only these columns; keep them cached meanwhile.
    rows = train.select(group, F.array(*[F.col(prefix + f).cast("double") for f in features], F.lit(1.0)).alias("_x"),
                        F.col(label).cast("double").alias("_y")).persist()
    try:
        for _ in range(max_iter):
            going = {g: run for g, run in runs.items() if not run.settled}
            if not going:
                break
            tried = train.sparkSession.createDataFrame(
                [(g, run.w.tolist()) for g, run in going.items()], f"{group} int, _w array<double>")
            for sums in _loss_gradient_hessian(rows.join(F.broadcast(tried), group), group, k):
                going[sums[group]].advance(sums, tol)
        if not all(run.settled for run in runs.values()):
            raise ModelFitError(f"the fit has not settled after {max_iter} steps")
    finally:
        rows.unpersist()
    return {g: LogisticFit(tuple(features), tuple(run.w[:-1].tolist()), float(run.w[-1]), run.n_train)
            for g, run in runs.items()}


def _loss_gradient_hessian(rows: DataFrame, group: str, k: int) -> list[Row]:
    """Summed loss, gradient and Hessian of each group at its weights ``_w``, from one aggregate.

    The per-row probability, residual, curvature weight and loss are computed
    once in a projection; the aggregate then only sums their products with
    the features.
    """
    xs = [F.col(f"_x{i}") for i in range(k)]
    logit = sum((F.col("_w")[i] * F.col("_x")[i] for i in range(k - 1)), F.col("_w")[k - 1])
    terms = rows.select(group, "_y", logit.alias("_m"), *[F.col("_x")[i].alias(f"_x{i}") for i in range(k)]).select(
        group, "_y", *xs, (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_m")))).alias("_p"),
        (F.log1p(F.exp(-F.abs(F.col("_m")))) + F.greatest(F.col("_m"), F.lit(0.0))
         - F.col("_y") * F.col("_m")).alias("_loss")).select(
        group, *xs, "_loss", (F.col("_p") - F.col("_y")).alias("_r"), (F.col("_p") * (1.0 - F.col("_p"))).alias("_v"))
    return terms.groupBy(group).agg(
        F.sum("_loss").alias("loss"),
        *[F.sum(F.col("_r") * xs[i]).alias(f"g{i}") for i in range(k)],
        *[F.sum(F.col("_v") * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]).collect()


def score(df: DataFrame, fit: LogisticFit, prefix: str = Z_PREFIX) -> DataFrame:
    """Add ``churn_risk`` and ``prediction`` (1 when the risk is above 0.5)."""
    risk = fit.probability(prefix)
    return df.withColumn("churn_risk", risk).withColumn(
        "prediction", (F.col("churn_risk") > 0.5).cast("int"))


def exact_auc(scored: DataFrame, label: str = "churned", score_col: str = "churn_risk") -> DataFrame:
    """One row: n_test, n_churned and the exact ROC AUC (NULL if a class is missing)."""
    return _auc(_score_ranks(scored.withColumn("_all", F.lit(0)), "_all", label, score_col).groupBy())


def exact_auc_groups(scored: DataFrame, group: str, label: str = "churned",
                     score_col: str = "churn_risk") -> DataFrame:
    """The same per value of ``group``; rows without a score do not count."""
    return _auc(_score_ranks(scored, group, label, score_col).groupBy(group))


def _score_ranks(scored: DataFrame, group: str, label: str, score_col: str) -> DataFrame:
    """Per distinct score of a group: churned rows, other rows, and other rows scoring lower.

    Rows are first grouped by exact score, so ties collapse map-side.  The
    distinct scores are bucketed over their group's observed range; the
    non-churned count below a score is the count in earlier buckets (at most
    65,536 rows a group) plus a running sum inside its bucket.
    """
    rows = scored.where(F.col(score_col).isNotNull()).select(
        group, F.col(label).cast("long").alias("_y"), F.col(score_col).cast("double").alias("_s"))
    per_score = rows.groupBy(group, "_s").agg(F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg"))
    bounds = rows.groupBy(group).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    place = F.try_divide(F.col("_s") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    bucketed = per_score.join(bounds, group).withColumn(
        "_b", F.coalesce(F.least(F.floor(place * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1)), F.lit(0)))
    earlier = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(group, "_b").agg(F.sum("_neg").alias("_bneg"))
               .select(group, "_b", F.coalesce(F.sum("_bneg").over(earlier), F.lit(0)).alias("_off")))
    inside = Window.partitionBy(group, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.withColumn("_in", F.coalesce(F.sum("_neg").over(inside), F.lit(0))).join(offsets, [group, "_b"])
            .select(group, "_pos", "_neg", (F.col("_off") + F.col("_in")).alias("_below")))


def _auc(ranks: GroupedData) -> DataFrame:
    """Sum over churned rows of (others scoring lower + half of those scoring the same) / (churned x others)."""
    p, n = F.sum("_pos"), F.sum("_neg")
    wins = F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0))
    return ranks.agg(F.coalesce(p + n, F.lit(0)).alias("n_test"), F.coalesce(p, F.lit(0)).alias("n_churned"),
                     F.try_divide(wins, p * n).alias("auc"))


def binned_auc(scored: DataFrame, label: str = "churned", score_col: str = "churn_risk",
               bins: int = 4096) -> DataFrame:
    """Approximate AUC from score bins over the observed range; exact counts.

    Pairs that fall in one bin count one half, so the error is at most the
    share of cross-class pairs sharing a bin.
    """
    rows = scored.select(F.col(label).cast("long").alias("_y"), F.col(score_col).alias("_s"))
    bounds = rows.agg(F.min("_s").alias("lo"), F.max("_s").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    width = F.when(hi > lo, (hi - lo) / bins)
    b = F.coalesce(F.least(F.floor((F.col("_s") - lo) / width), F.lit(bins - 1)), F.lit(0))
    per_bin = rows.groupBy(b.alias("_b")).agg(
        F.sum("_y").alias("_pos"), F.sum(1 - F.col("_y")).alias("_neg"))
    below = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``bins`` rows: the ordered window over them is bounded.
    cum = per_bin.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    totals = cum.agg(
        F.coalesce(F.sum(F.col("_pos") + F.col("_neg")), F.lit(0)).alias("n_test"),
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("n_churned"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_wins"))
    p, n = F.col("n_churned"), F.col("n_test") - F.col("n_churned")
    return totals.select(F.col("n_test").cast("bigint"), F.col("n_churned").cast("bigint"),
                         F.when((p > 0) & (n > 0), F.col("_wins") / (p * n)).alias("auc"))


def accuracy(scored: DataFrame, label: str = "churned") -> DataFrame:
    """One row: n_test and the share of rows whose prediction equals the label."""
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("prediction") == F.col(label)).cast("int")).alias("accuracy"))


def model_weights(fit: LogisticFit, spark: SparkSession) -> DataFrame:
    """The feature weights ranked from largest, with the direction of their effect."""
    coef = fit.coefficients(spark).where(F.col("term") != "intercept")
    order = Window.orderBy(F.col("weight").desc(), F.col("term"))
    return coef.select(
        F.col("term").alias("feature"), "weight",
        F.row_number().over(order).alias("rank"),
        effect_label(F.col("weight")).alias("effect"))


def top_at_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k highest risks (ties by customer_id) with their unscaled behaviour."""
    top = scored.orderBy(F.col("churn_risk").desc(), F.col("customer_id")).limit(k)
    order = Window.orderBy(F.col("churn_risk").desc(), F.col("customer_id"))
    return top.select(F.row_number().over(order).alias("rank"), "customer_id", "churn_risk",
                      "weeks_since_last_order", "orders_last_8w", "late_last_8w")
