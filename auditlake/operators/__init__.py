"""DataFrame jobs: log normalisation, reports, tailing and document-store upkeep."""
