"""Data sources and storage: feeds, snapshots, catalogs and result tables."""
