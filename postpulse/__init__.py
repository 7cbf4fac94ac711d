"""postpulse: social-post analytics on Spark.

Parses raw feed messages, filters posts by tracked phrase and language,
cleans and scores their text against a sentiment lexicon, summarises the
scores by country with map geography, counts hashtags and words, keeps a
partitioned archive of whole posts, and runs the same jobs as Structured
Streaming queries.  Every job is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
