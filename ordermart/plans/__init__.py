"""End-to-end jobs: daily ingest into the lake and raw layer, star-schema build, tests, replay."""
