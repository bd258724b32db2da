"""venuelens: listing analytics as Spark DataFrame jobs.

The library turns paged search responses about local venues into an
append-only sighting history, keeps the newest version of each listing,
cleans owner-typed city names, scores popularity, expands opening hours into
a fact table, gates every layer with data-quality checks and answers faceted,
ranked searches over the result.

Every operator is a function from DataFrames to a DataFrame; the jobs in
:mod:`venuelens.plans.jobs` wire them to table locations.
"""

__version__ = "0.1.0"
