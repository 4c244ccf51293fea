"""Writers for partitioned tables, keyed changelogs of streams, accounting files and text reports."""
