"""End-to-end jobs: ingest, forecast refresh and the nightly pipeline that runs both."""
