"""Incremental jobs: sale files cleaned as they arrive, and surface updates."""
