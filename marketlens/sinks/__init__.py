"""Writers: documents, JDBC appends and versioned state snapshots."""
