"""End-to-end plans: the ingest, preprocess and analysis stages and their chain."""
