"""Writers: versioned tables, the message log, CSV exports and database copies."""
