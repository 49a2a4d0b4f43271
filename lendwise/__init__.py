"""lendwise: Spark-native analytics for consumer-loan application data.

The library reads loan applications and the raw text extracts around them
(ticker lists, label and weekday extracts, neighbour-classifier vectors),
and computes counts, default rates, histograms, rankings, deduplicated and
versioned tables, neighbour predictions and model hold-out scores.  Every
job is a DataFrame plan that Spark's optimizer schedules across a cluster.
"""

__version__ = "0.1.0"
