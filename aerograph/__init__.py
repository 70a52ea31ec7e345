"""Property-graph analytics on Spark DataFrames.

A graph is a pair of DataFrames: vertices keyed by ``id`` and directed edges with
``id``, ``src`` and ``dst``.  Pattern matching, subgraphs, containment aggregates,
route searches, GraphML ingestion and text reports are all expressed as ordinary
DataFrame plans so that Catalyst can prune, push down and pick join strategies.
"""

from aerograph.operators.graph import PropertyGraph, all_distinct

__all__ = ["PropertyGraph", "all_distinct"]
