"""DataFrame-to-DataFrame steps: ingest, history, imputation, encodings, models, metrics."""
