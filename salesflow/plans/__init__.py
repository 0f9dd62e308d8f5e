"""Multi-step jobs that write tables and files: ingest, staging, publishing and model fitting."""
