"""Writers: JSON folders, warehouse partition overwrites, delimited text tables, CTAS."""
