"""How many boxes each customer will still order, and whether they are a customer at all.

After the first order week, each week a customer either leaves for good, with a
probability of their own, or orders with another.  Both probabilities vary
between customers as Beta distributions (the BG/BB model of Fader, Hardie and
Shang, 2010).  All that a customer's orders say is how many weeks they could
have ordered in, in how many they did, and when last.  Customers are therefore
counted by these three numbers; the counts, no more than a calendar allows,
are all that the fit needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

PARAMETERS = ["order_a", "order_b", "leave_a", "leave_b"]
PATTERN = ["chances", "order_weeks", "last_chance"]


def order_patterns(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """``customer_id`` with the weeks since the first order, the order weeks among them, and the last of these (0: none)."""
    last = orders.agg(F.max("week")).scalar()
    weeks = (orders.where("customer_id is not null and week is not null").groupBy("customer_id")
             .agg(F.min("week").alias("first"), F.max("week").alias("latest"), F.count_distinct("week").alias("weeks")))
    return weeks.join(lookup.select("customer_id"), "customer_id").select(
        "customer_id", (last - F.col("first")).alias("chances"), (F.col("weeks") - 1).cast("int").alias("order_weeks"),
        (F.col("latest") - F.col("first")).alias("last_chance"))


class Lives:
    """The chances of every pattern under given parameters.

    A pattern ends in one of several lives: the customer left after their last
    order, one week later and so on, or has not left yet (the last column).
    """

    def __init__(self, patterns: np.ndarray):
        n, x, t = patterns.T
        seen = t[:, None] + np.arange(int((n - t).max(initial=0)) + 1)  # weeks before leaving
        self.possible, self.alive = seen <= n[:, None], seen == n[:, None]
        self.bought, self.passed = np.broadcast_to(x[:, None], seen.shape), np.where(self.possible, seen - x[:, None], 0)
        self.stayed = np.where(self.possible, seen, 0)

    def logs(self, p: np.ndarray, buy: int = 0, stay: int = 0) -> np.ndarray:
        """Log chance of each life, with ``buy`` more orders and ``stay`` more weeks as a customer."""
        size = int(self.stayed.max(initial=0)) + 2 + buy + stay
        a, b, ab, c, d, cd = (np.concatenate([[0.0], np.cumsum(np.log(start + np.arange(size)))])
                              for start in (p[0], p[1], p[0] + p[1], p[2], p[3], p[2] + p[3]))
        left = np.where(self.alive, 0, 1)
        found = (a[self.bought + buy] + b[self.passed] - ab[self.bought + buy + self.passed]
                 + c[left] + d[self.stayed + stay] - cd[self.stayed + stay + left])
        return np.where(self.possible, found, -np.inf)

    def total(self, p: np.ndarray) -> np.ndarray:
        """Log chance of each pattern."""
        return np.logaddexp.reduce(self.logs(p), axis=1)


def fit_lives(patterns: np.ndarray, customers: np.ndarray, max_iter: int = 200) -> np.ndarray:
    """The four parameters that make the counted patterns likeliest.

    Newton steps on the parameters' logarithms, kept within bounds that stand
    for customers who are all alike.
    """
    lives, weights = Lives(patterns), customers / max(customers.sum(), 1)

    def loss(q: np.ndarray) -> float:
        return -float(weights @ lives.total(np.exp(q)))

    def slopes(q: np.ndarray, h: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
        """First and second derivatives by differences."""
        steps = h * np.eye(4)
        centre, up, down = loss(q), [loss(q + s) for s in steps], [loss(q - s) for s in steps]
        bend = np.diag([(u - 2 * centre + d) / h ** 2 for u, d in zip(up, down)])
        for i in range(4):
            for j in range(i):
                corner = loss(q + steps[i] + steps[j]) - loss(q + steps[i] - steps[j]) \
                    - loss(q - steps[i] + steps[j]) + loss(q - steps[i] - steps[j])
                bend[i, j] = bend[j, i] = corner / (4 * h ** 2)
        return np.array([(u - d) / (2 * h) for u, d in zip(up, down)]), bend

    q, now = np.zeros(4), loss(np.zeros(4))
    for _ in range(max_iter):
        slope, bend = slopes(q)
        values, axes = np.linalg.eigh(bend)
        # Along flat or wrongly bent directions the step follows the slope.
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(values), 1e-7))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        while np.abs(step).max() > 1e-9 and not loss(np.clip(q - step, -12, 12)) < now:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        q = np.clip(q - step, -12, 12)
        now = loss(q)
    return np.exp(q)


def outlook(patterns: np.ndarray, parameters: np.ndarray, weeks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pattern: chance of still being a customer, and expected order weeks among the next ``weeks``."""
    lives = Lives(patterns)
    total = lives.total(parameters)

    def share(buy: int, stay: int) -> np.ndarray:
        return np.exp(lives.logs(parameters, buy, stay)[lives.alive] - total)

    return share(0, 0), sum(share(1, ahead) for ahead in range(1, weeks + 1))


def expected_future_orders(patterns: DataFrame, weeks: int = 6) -> tuple[DataFrame, DataFrame]:
    """(``customer_id``, ``active_probability``, ``expected_orders``) of all customers, and the fitted parameters."""
    spark = patterns.sparkSession
    counted = np.array(patterns.groupBy(*PATTERN).count().collect(), dtype=np.int64).reshape(-1, 4)
    counted = counted[np.lexsort(counted.T)]
    kinds, parameters = counted[:, :3], fit_lives(counted[:, :3], counted[:, 3])
    known = [(*map(int, kind), float(active), float(more)) for kind, active, more in zip(kinds, *outlook(kinds, parameters, weeks))]
    table = spark.createDataFrame(known, ", ".join(f"{c} int" for c in PATTERN) + ", active_probability double, expected_orders double")
    scored = patterns.join(F.broadcast(table), PATTERN).select("customer_id", "active_probability", "expected_orders")
    return scored, spark.createDataFrame([(n, float(v)) for n, v in zip(PARAMETERS, parameters)], "parameter string, value double")
