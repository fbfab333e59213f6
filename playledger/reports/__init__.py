"""Dashboard metrics and analyses over accepted events.

The functions take `views` and `searches`, the accepted rows of the two feeds, so they work on both
a store's silver tables and source tables. `queries` runs each report on a source table directory.
"""
