"""Writers for the library's outputs: message tables, the shared results
feed, text archives and audit logs."""
