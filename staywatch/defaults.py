"""Business defaults shared by all jobs. Each can be overridden by a parameter where it is used."""

from datetime import date

# Reference date for computing the days since a client's last order.
REPORTING_DATE = date(2019, 9, 22)

# A client has churned once the time since its last order exceeds this multiple of its longest gap between orders.
CHURN_THRESHOLD = 1.5

# A client with no orders for this many days after a cutoff date counts as actually churned.
INACTIVITY_DAYS = 180

# Random seed for splits, shuffles and weight initialization.
SEED = 42
