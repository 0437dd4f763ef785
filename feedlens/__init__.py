"""feedlens: Spark jobs for social-post feeds.

Posting events arrive as three record types -- posts ("pins"), locations and
users -- linked by an integer key. feedlens lands, cleans, streams and reports
on them with the DataFrame API only, so the same code runs on a laptop and on a
large cluster:

* ``feedlens.sources``   -- reading and writing feeds, topics, tables, streams
* ``feedlens.functions`` -- column expressions (parsing, formatting, banding)
* ``feedlens.operators`` -- DataFrame-to-DataFrame building blocks
* ``feedlens.plans``     -- batch reports and data-quality jobs
* ``feedlens.streaming`` -- Structured Streaming ingest and stateful jobs
"""

__version__ = "0.1.0"
