"""End-to-end jobs: read, transform, publish. Each reads its inputs once and
writes through Spark's committers; publication state decides what to skip."""
