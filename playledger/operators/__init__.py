"""DataFrame-to-DataFrame transformations, independent of storage paths.

Data may be skewed: one customer, title, session, query or day can hold a third of all rows. Groups
are therefore pre-aggregated before shuffling, and window partitions have a documented size bound.
"""
