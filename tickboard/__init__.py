"""tickboard: windowed market-quote analytics on Spark.

Flattens JSON quote envelopes into price ticks, ranks symbols by mean price over
hopping windows, finds the highest-priced quote per tumbling window, and runs the
same transformations on bounded tables and on Structured Streaming sources.
"""

__version__ = "0.1.0"
