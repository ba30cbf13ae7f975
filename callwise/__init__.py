"""callwise: customer features, segments and reason-coded call lists on Spark.

The library turns a bank's customer master, account book and checking ledger
into one behavioural feature row per customer, places every customer in one
segment, attaches auditable reason codes, scores them and produces a ranked
call list, together with the reports that explain and validate it.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst can prune, push down and fuse it; the jobs in
``callwise.plans`` wire them to tables on storage.
"""

__version__ = "0.1.0"
