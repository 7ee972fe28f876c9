"""End-to-end jobs: curation, features, training, forecasting and refresh."""
