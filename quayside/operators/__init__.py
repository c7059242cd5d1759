"""DataFrame operators: facts, reports, audits, dimensions, links and analytics."""
