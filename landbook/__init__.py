"""landbook: property-sale ETL and analytics on Spark.

The library turns price-paid sale records into a property dimension and a
transaction fact table.  Sales are grouped into properties by an address key,
each property gets an ID numbered within its outward code, and the numbering
continues across incremental monthly loads through a counters table.  Around
the loads sit data-quality checks, store maintenance jobs, price statistics
and streaming versions of the monthly feed jobs.

Everything is expressed as DataFrame operations so that Catalyst plans the
work; Python runs inside tasks only for small per-group numeric solves.
"""

__version__ = "0.1.0"
