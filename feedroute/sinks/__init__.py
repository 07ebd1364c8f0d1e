"""Writers for routed records: delimited text and other formats, per route."""
