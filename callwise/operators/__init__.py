"""DataFrame -> DataFrame operators of the outreach chain and its reports."""
