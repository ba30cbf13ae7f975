"""Jobs: each reads the input tables from a data directory, runs one piece of
the outreach chain on Spark and returns its result as a DataFrame. Jobs that
maintain a table write it under the cluster's shared folder and return the
written table."""
