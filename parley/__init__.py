"""parley: chat-export analytics on Spark.

Turns plain-text conversation exports into one typed message table and
computes activity, vocabulary, emoji and sentiment statistics over any number
of chats, per participant, per chat or for the whole corpus.  Every operator
takes and returns a DataFrame and is built from Spark's own functions, so the
work is planned by Catalyst and runs wherever the session runs.
"""

__version__ = "0.1.0"
