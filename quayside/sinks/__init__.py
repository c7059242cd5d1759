"""Writers: partitioned fact tables, CSV appends, the link log and JDBC tables."""
