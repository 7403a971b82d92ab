"""Commission settlement on Spark.

Settles retail goods sold on commission from a feed of stock movements:
nets units and cost per item and location, generates and closes paired
virtual-warehouse transfers, values every position at landed cost, posts
ledger rows and publishes feed, history and lineage.  Every step is a
plain DataFrame function, so one run handles all locations at once and
Catalyst plans the whole job.
"""

from commsettle.config import RunConfig

__all__ = ["RunConfig"]
