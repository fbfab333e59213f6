"""Models trained on accepted events: recommendations, predictions, segments and topics.

Events are aggregated before any model is fitted. Predictive models train only on data up to a
`cutoff` date, so later days can serve as a holdout set for evaluation against a baseline.
"""
