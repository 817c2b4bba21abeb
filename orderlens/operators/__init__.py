"""DataFrame -> DataFrame operators: versions, reports, star schema, quality, merges, history."""
