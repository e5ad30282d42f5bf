"""railbird: poker record analytics on Spark.

Turns captured hand histories, tournament results and a recorded table feed
into typed tables, keeps them current incrementally or as a stream, and
answers per-player questions (style rates, profit curves, leaderboards,
tournament search, feed coverage) for every player at once.

Subpackages:
    sources    readers for the text archive, the load manifest and packets
    functions  reusable column expressions (stake labels, name features, ...)
    operators  DataFrame-in, DataFrame-out building blocks
    plans      end-to-end jobs: loads, rebuilds, incremental merges, reports
    streaming  Structured Streaming forms of the capture and load jobs
"""

__version__ = "0.1.0"
