"""Writers: delimited files, JSON lines, relational tables and graph collections."""
