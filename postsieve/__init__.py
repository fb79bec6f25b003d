"""postsieve: a PySpark engine for cleaning and scoring social-media posts.

Posts from tweets and Reddit are turned into one record schema, published to
topics, cleaned (links, hashtags, mentions, slang, stop words), scored for hate
speech with a linear TF-IDF model, and written to a post table. Every step is a
DataFrame transformation that runs the same way in batch and in Structured
Streaming; input and output stay at the edges (``sources`` and ``streaming``).
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
