"""Recurrent-customer analytics for card transactions, on Spark.

A *customer* is a payment instrument (``piid``), a *business* is a ``buid`` and a *pair* is a
``(buid, piid)`` key. A month's *lookback* window is the twelve full calendar months before it. A
customer who buys at a business in a month is *recurrent* if they also bought there in the lookback
window. The recurrence *ratio* (``rcr``) is the share of the month's customers who are recurrent.
"""

from regulars.functions.months import Month
from regulars.storage.store import Store

__all__ = ["Month", "Store"]
