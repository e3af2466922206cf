"""Record linkage and property-graph construction on Spark DataFrames.

The package turns administrative registries (tax, civil ID cards, companies,
partnerships, jobs, vehicles, traffic fines and legal cases) into

* staged tables with content IDs,
* one merged person table,
* vertex and edge tables of a property graph (including candidate kinship
  edges inferred from names and birth dates),
* bulk-import CSV and long-form property exports, and
* denormalised search documents with a term index.

Every operator is a function from DataFrames to DataFrames; only readers,
writers and the job plans in :mod:`linkgraph.plans` trigger Spark actions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
