"""Storage-independent DataFrame transformations that implement the library's core logic.

Every operator is designed for data skew. A single feeder, company, id or set of duplicates may
account for a third of all rows, so groups are pre-aggregated before shuffling, joins use
:func:`gridtally.operators.joins.lookup_join`, and window functions run only on aggregated groups.
"""
