"""Spark analytics for a children's library reading programme.

Devices at library branches report when a child checks in to a reading session and when
they check out of it. This package turns those events into a star schema, monthly scores
and leaderboards, daily reports, data quality checks and a few machine learning models.
"""

__version__ = "0.1.0"
