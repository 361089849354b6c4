"""warta: news-article analytics on Spark.

Turns crawled index and article pages into de-duplicated article records,
cleans and tokenizes their text, labels sentiment from word lists, builds
TF-IDF features, clusters articles with k-means, scores and projects the
clusters, and reports on the article store.  Everything is expressed as
DataFrame transformations, Spark ML stages and Structured Streaming queries.

Importing the package has no side effects.
"""

__version__ = "0.1.0"
