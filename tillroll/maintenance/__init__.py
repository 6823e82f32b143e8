"""Table maintenance: merges, backfills, compaction and consistency checks."""
