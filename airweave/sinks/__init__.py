"""Writers: partitioned table stores, upserts, reject tables and index export."""
