"""postpulse: sentiment analytics over archived social-media posts, built on Spark.

The library turns archives of nested JSON posts into clean English posts,
scores post text and author bios against a word lexicon, and reports
sentiment and activity by hashtag, month, US region and author. It also
compares the lexicon scorer with a rule-based valence scorer and fits
clustering and regression models on per-author profiles.

Layout:
    sources/    reading tables and text formats, writing results
    functions/  column expressions (tokens, tags, UTC calendar keys, JSON checks)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read named tables from a folder
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
