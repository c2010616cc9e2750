"""marquee: Spark jobs that clean, profile, reconcile and load messy film data.

Scraped infobox records (ragged JSON), a film catalog exported as CSV and a
user ratings log are turned into one typed ``movies`` table, per-film rating
counts and a typed ratings table.  Every step is a DataFrame-to-DataFrame
operator built from native Spark expressions, so the work is planned by
Catalyst and runs distributed; the film-specific rules live in
``marquee.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
