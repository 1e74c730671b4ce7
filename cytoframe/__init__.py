"""cytoframe: flow-cytometry analytics on Spark DataFrames.

The library turns landed cytometry measurements into researcher counts,
k-means models of cell populations, trimmed refits and quality reports.
Every job is a Spark plan over the tables it is given; the only data that
reaches the Spark driver is a k-means model (k rows) or a small summary.
"""

__version__ = "0.1.0"
