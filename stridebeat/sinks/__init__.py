"""Writers: catalog tables, load modes, keyed tables and file exports."""
