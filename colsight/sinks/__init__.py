"""Writers for JSON documents, reports and tables that support upserts."""
