"""boxwise: subscription-box analytics as Spark jobs.

From a subscribers table and a box_orders table (plus a raw order feed and a
brand-to-country map) the package computes revenue and delivery metrics,
point-in-time churn features and labels, a logistic-regression churn model with
its evaluation, two-proportion discount tests, cohort retention, subscriber
flow and moving-average demand forecasts.  Every operator is a function from
DataFrames to DataFrames; Catalyst plans the work and only small results
(counts, model coefficients) ever reach the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
