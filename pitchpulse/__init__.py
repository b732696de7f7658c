"""Social-media attention analytics for football teams and players, built on Spark.

The package turns tables of tweets, tweet-to-entity links and sentiment labels
into per-entity attention reports (mentions, sentiment, engagement, interest and
hype scores) over cutoff-aligned time windows, reconciles them with league
rosters, snapshots watchlists and audits the results. Every job is a lazy
DataFrame plan; nothing is collected to the driver except small parameter lists.
"""

__version__ = "0.1.0"
