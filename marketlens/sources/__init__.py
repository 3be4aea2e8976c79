"""Table schemas, typed scans and the payment export feed."""
