"""Reports on the consolidated businesses: coverage, companies, prospects, geography and estimates."""
