"""DataFrame-to-DataFrame steps of loads, checks, audits and reports."""
