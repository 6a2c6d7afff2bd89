"""Writers: versioned serving tables, day-partitioned exports, quarantine, topic."""
