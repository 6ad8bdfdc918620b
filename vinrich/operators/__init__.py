"""DataFrame operators of the enrichment flow and its reports."""
