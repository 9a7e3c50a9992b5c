"""Writers: tables, text logs, feeds, keyed upserts and topic publishing."""
