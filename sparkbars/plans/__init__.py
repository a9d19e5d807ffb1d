"""End-to-end jobs: each reads its inputs once, computes one plan and writes."""
