"""Writers: CSV exports and snapshots, versioned tables, warehouse refreshes."""
