"""Shortest-path and edge betweenness analytics on Spark DataFrames."""

__version__ = "0.1.0"
