"""DataFrame-to-DataFrame jobs: filters, classification, reports, serving."""
