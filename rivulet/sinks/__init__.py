"""Writers: text, sharded and encrypted files, topic-shaped records, upserts, JDBC."""
