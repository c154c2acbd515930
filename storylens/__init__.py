"""storylens: news-story stance and engagement analytics on Spark.

Turns ranked story feeds, story item records and crawled web pages into
article text, labels each article's stance toward AI with a pluggable
scorer, reports engagement by label, by day, by host and by author,
publishes per-day metrics and per-URL articles as keyed snapshots, and
keeps the per-day metrics current from a stream of story updates.
"""

__version__ = "0.1.0"
