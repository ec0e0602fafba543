"""Sources that fetch from web APIs and extract records from responses, landed files and generators."""
