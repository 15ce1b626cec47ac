"""Writers for documents, snapshots, change reports and tables that are updated in batches."""
